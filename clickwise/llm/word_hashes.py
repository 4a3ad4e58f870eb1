"""64-bit hashes of words and of word sequences, for whole batches of texts at once.

A word's hash is a polynomial in its bytes modulo 2**64, read off running sums over all bytes and
shifted back by the inverse power of its start, then mixed. No word is ever cut out of the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
# ASCII signs, which some comparisons of wording leave out.
SIGN = np.array([chr(c).isascii() and not chr(c).isalnum() for c in range(256)]) & ~SPACE


@lru_cache(2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1) modulo 2**64."""
    return _powers(base, 1 << max(count - 1, 1).bit_length())[:count]


@lru_cache(1)
def _letters() -> np.ndarray:
    """A random number for each byte, alike for upper and lower case."""
    return np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops. Words end at ASCII white space and at text ends."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes, A-Z taken as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray, without_signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and the offset of each text's first word.

    Without signs, a word's ASCII signs do not count and words of signs only are left out.
    """
    if without_signs:
        kept = ~SIGN[data]
        offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
        data = data[kept]
    starts, stops = word_edges(data, offsets)
    return hash_spans(data, starts, stops), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the run of so many words that starts at each word; the last few have none."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i : i + count]
    return mix(total)
