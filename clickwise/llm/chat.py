"""Chat conversations as training text with a loss mask aligned to tokens.

A conversation is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn. Inside roles
and texts every ``<``, any backslashes, ``|`` gains one backslash, so no control string can be
forged and the change can be undone. The whole rendering is encoded once, and every token keeps its
byte offsets in it. Control strings are tokens of their own, so no token reaches over the edge of a
text; the turns' spans, sorted as they are, are matched with the tokens' spans by binary search.

Turns are ordered by turn number, then role and text, nulls first; repeated rows are repeated
turns. A null role or text is empty. An empty table gives no conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import list_column
from clickwise.llm.token_files import library_encoder

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
VOCABULARY = "byte_bpe_50k.json"
FORMATTED = "conv_id long, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"
TOGETHER = 256  # conversations encoded in one call


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string can occur; null becomes empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    return pc.replace_substring_regex(filled, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = [turn.removeprefix(START).split(BODY) for turn in text.split(END)[:-1]]
    return [(unescape(role), unescape(body)) for role, body in turns]


def tokens_within(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted, separate spans."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    span = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (span >= 0) & (ends <= spans[span, 1]) & (ends > starts)


def masked_texts(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The stretches of text under the mask, unescaped, in order."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return []
    content = text.encode()
    gap = np.flatnonzero(starts[1:] > ends[:-1])
    firsts, lasts = np.append(0, gap + 1), np.append(gap, len(starts) - 1)
    return [unescape(content[starts[a] : ends[b]].decode()) for a, b in zip(firsts, lasts)]


def _joined(*parts: pa.Array | str) -> tuple[pa.Buffer | None, np.ndarray]:
    """The bytes of all rows, each its parts end to end, and the length of each row."""
    parts = [pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts]
    rows = pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string()))
    return rows.buffers()[2], pc.binary_length(rows).to_numpy()


def _sums(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def _format(turns: pa.ListArray, tokenizer_path: str, learned_role: str) -> list[pa.Array]:
    """Text, ids, starts, ends and loss of conversations given as lists of turns."""
    encoder, sizes = library_encoder(tokenizer_path)
    all_turns, first_turn = turns.flatten(), _sums(pc.list_value_length(turns).to_numpy())
    given_roles = all_turns.field("role")
    roles, texts = escape(given_roles), escape(all_turns.field("text"))

    rendered, turn_lengths = _joined(START, roles, BODY, texts, END)
    turn_ends = np.cumsum(turn_lengths, dtype=np.int64)
    text_ends = turn_ends - len(END)
    spans = np.stack((text_ends - pc.binary_length(texts).to_numpy(), text_ends), axis=1)

    # What stands between control strings is encoded in one call; then their ids are put in.
    content, _ = _joined(roles, texts)
    between = np.stack([pc.binary_length(part).to_numpy() for part in (roles, texts)], axis=1)
    data = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    ids, firsts = encoder(data, _sums(between.ravel()))
    places = np.stack((firsts[:-1:2], firsts[1::2], firsts[2::2]), axis=1).ravel()
    ids = np.insert(ids, places, np.tile(len(sizes) + np.arange(3), len(all_turns)))
    sizes = np.append(sizes, [len(START), len(BODY), len(END)])[ids]
    ends = np.cumsum(sizes)
    starts = ends - sizes

    learned = pc.fill_null(pc.equal(given_roles, learned_role), False).to_numpy(zero_copy_only=False)
    loss = tokens_within(starts, ends, spans[learned])
    text_offsets = _sums(turn_lengths)[first_turn]
    token_offsets = np.searchsorted(starts, text_offsets)
    shift = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    whole = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(text_offsets), rendered)
    return [
        whole.cast(pa.string()),
        list_column(ids.astype(np.int32), token_offsets, pa.int32()),
        list_column((starts - shift).astype(np.int32), token_offsets, pa.int32()),
        list_column((ends - shift).astype(np.int32), token_offsets, pa.int32()),
        list_column(loss, token_offsets, pa.bool_()),
    ]


def format_conversations(df: DataFrame, tokenizer_path: str, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: text, token ids, their byte spans in it, and which bear loss."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                part = batch.slice(first, TOGETHER)
                columns = _format(part.column("turns"), tokenizer_path, learned_role)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), *columns],
                    names=["conv_id", "text", "ids", "starts", "ends", "loss"],
                )

    turns = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(encode, FORMATTED)


def summarise(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the text that bears loss."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples():
                turns = parse(row.text)
                learned = "".join(masked_texts(row.text, row.starts, row.ends, row.loss.astype(bool)))
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append(
                    (row.conv_id, len(turns), _digest(told), len(learned), _digest(learned), len(row.text))
                )
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    columns = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return formatted.mapInPandas(read, columns)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_digests(conversations: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Format every conversation and report what the formatted output holds."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return summarise(format_conversations(conversations, path))
