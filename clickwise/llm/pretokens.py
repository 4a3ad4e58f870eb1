"""Cut text into the pieces that byte-level BPE merges within, by array operations alone.

The cut follows the usual split rule of public byte-level vocabularies: the contractions
``'s 't 're 've 'm 'll 'd``; runs of letters, of digits or of other signs, each with at most one
blank before it; and runs of white space, which leave their last character to what follows.

Every character is a transition function on a few cutting states: its Unicode class, with two
characters of look-ahead folded in, says how each state goes on. Composing functions is
associative and only a few dozen distinct ones ever arise, so they are numbered once and a prefix
scan over those numbers, done in blocks, gives the state before every character of a batch at the
same time. A piece starts wherever a state cannot be continued. No regular expression is run.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

LETTER, DIGIT, SIGN, SHORT_CONTRACTION, LONG_CONTRACTION, SPACE_INSIDE, BLANK_BEFORE, SPACE_BEFORE = range(8)
CLOSED, IN_LETTERS, IN_DIGITS, IN_SIGNS, IN_SPACE, AFTER_BLANK, ONE_TO_GO, TWO_TO_GO = range(8)
FIRST = 8  # added to the symbol of a text's first character, which starts anew
BLOCK = 64

# Unicode White_Space; str.isspace() also counts four control characters that are none.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


@lru_cache(1)
def character_classes() -> np.ndarray:
    """LETTER, DIGIT, SIGN or SPACE_INSIDE for every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8
    )
    table[[ord(c) for c in WHITE_SPACE]] = SPACE_INSIDE
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a piece."""
    if symbol >= FIRST:
        return _step(CLOSED, symbol - FIRST)[0], True
    if state == TWO_TO_GO:
        return ONE_TO_GO, False
    if state == ONE_TO_GO:
        return CLOSED, False
    if symbol == SPACE_INSIDE:
        return IN_SPACE, state != IN_SPACE
    if symbol == BLANK_BEFORE:
        return AFTER_BLANK, True
    if symbol == SPACE_BEFORE:
        return CLOSED, True
    run = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS}.get(symbol, IN_SIGNS)
    if state in (run, AFTER_BLANK):
        return run, False
    if symbol == SHORT_CONTRACTION:
        return ONE_TO_GO, True
    if symbol == LONG_CONTRACTION:
        return TWO_TO_GO, True
    return run, True


@lru_cache(1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all functions that arise: by symbol, composed, applied to a state; and starts."""
    single = [tuple(_step(s, c)[0] for s in range(8)) for c in range(2 * FIRST)]
    number = {f: i for i, f in enumerate(dict.fromkeys(single))}
    todo = list(number)
    for f in todo:
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(number)
                todo.append(both)
    composed = np.array([[number[tuple(g[s] for s in f)] for g in number] for f in number], np.uint16)
    starts = np.array([[_step(s, c)[1] for c in range(2 * FIRST)] for s in range(8)])
    return (
        np.array([number[f] for f in single], np.uint16),
        composed,
        np.array(list(number), np.uint8),
        starts,
    )


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The cutting state before each character, by a scan over composed functions."""
    by_symbol, composed, applied, _ = _functions()
    kinds, table = len(composed), composed.ravel()

    def totals(parts: np.ndarray) -> np.ndarray:
        """State reached before each part, all parts composed from the left."""
        if len(parts) <= BLOCK:
            states, state = np.empty(len(parts), np.uint8), CLOSED
            for i, f in enumerate(parts):
                states[i] = state
                state = applied[f, state]
            return states
        blocks = -(-len(parts) // BLOCK)
        grid = np.zeros(blocks * BLOCK, np.uint16)
        grid[: len(parts)] = parts
        grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK).T)
        for i in range(1, BLOCK):
            grid[i] = table[grid[i - 1].astype(np.int32) * kinds + grid[i]]
        entry = totals(grid[-1])
        states = np.empty((BLOCK, blocks), np.uint8)
        states[0] = entry
        states[1:] = applied.ravel()[grid[:-1].astype(np.int32) * 8 + entry]
        return states.T.ravel()[: len(parts)]

    return totals(by_symbol[symbols])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces start in UTF-8 texts laid end to end at the given offsets."""
    if not len(data):
        return np.empty(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = None if len(points) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    first = first if lead is None else np.searchsorted(lead, first)
    last = np.append(first[1:], len(points)) - 1

    symbols = character_classes()[points]
    space = symbols == SPACE_INSIDE
    before = np.empty(len(points), bool)
    before[:-1] = ~space[1:]
    before[last] = False
    before &= space
    symbols[before] = SPACE_BEFORE
    symbols[before & (points == 0x20)] = BLANK_BEFORE

    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        room = last[np.searchsorted(last, quotes)] - quotes
        padded = np.append(points, [0, 0])
        one = np.where(room >= 1, padded[quotes + 1], 0)
        two = np.where(room >= 2, padded[quotes + 2], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
        long |= (one == ord("l")) & (two == ord("l"))
        symbols[quotes[short]] = SHORT_CONTRACTION
        symbols[quotes[long]] = LONG_CONTRACTION
    symbols[first] += FIRST

    starts = np.flatnonzero(_functions()[3].ravel()[_states_before(symbols).astype(np.intp) * 16 + symbols])
    return starts if lead is None else lead[starts]


def pieces(data: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The pieces themselves; 0xFF, which no UTF-8 text holds, marks the cuts for one split."""
    if not len(data):
        return []
    marked = np.full(len(data) + len(starts), 0xFF, np.uint8)
    kept = np.ones(len(marked), bool)
    kept[starts + np.arange(len(starts))] = False
    marked[kept] = data
    return marked.tobytes().split(b"\xff")[1:]
