"""Byte-level BPE encoding and decoding of whole text columns.

Pieces are located by array operations (``pretokens``); each distinct piece is merged once per
worker and cached, and the ids of a batch are gathered from that cache. Every token keeps its byte
offset in the text, with which decoding puts the tokens' bytes in place without a running join.

Null and empty texts give no tokens and decode to no bytes. Texts of any length are encoded whole.
Repeated rows are encoded alike; other columns, whatever their names, pass through unchanged
unless they are called like an output column, which replaces them.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.llm.arrow_text import list_column, text_chunks
from clickwise.llm.pretokens import piece_starts, pieces

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 400_000  # distinct pieces a worker keeps; all are forgotten when there are more


@lru_cache(2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the adjacent pair of lowest rank, leftmost first, until none is known."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 64:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    known = ranks.get
    pairs = [known(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = known(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = known(parts[i - 1] + parts[i], none)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As merge_piece, with a heap of pairs, so that a run of a million signs stays near linear."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if j < 0 or j >= n or end[j] != stop:
            continue
        end[i], end[j] = stop, -1
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
            heapq.heappush(heap, (r, h, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class _Numbers(dict):
    """Numbers pieces in the order in which they are first seen."""

    def __missing__(self, piece: bytes) -> int:
        self[piece] = number = len(self)
        return number


class PieceEncoder:
    """Encodes batches of texts from a cache of the ids of whole pieces."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], cached: int = CACHED_PIECES):
        self.encode, self.cached = encode, cached
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.ends = _Numbers(), array("I"), array("q", [0])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offset of each text's first id."""
        if len(self.numbers) > self.cached:
            self._forget()
        starts = piece_starts(data, offsets)
        known = len(self.numbers)
        cut = pieces(data, starts)
        row = np.fromiter(map(self.numbers.__getitem__, cut), np.int64, len(cut))
        if len(self.numbers) > known:
            for ids in self.encode(list(islice(self.numbers, known, None))):
                self.ids.extend(ids)
                self.ends.append(len(self.ids))
        ends = np.array(self.ends)
        sizes = ends[row + 1] - ends[row]
        stops = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(ends[row] - stops[:-1], sizes) + np.arange(stops[-1])
        found = np.array(self.ids, np.uint32)[source] if len(source) else np.empty(0, np.uint32)
        return found, stops[np.searchsorted(starts, offsets)]


@lru_cache(2)
def _rank_encoder(path: str) -> PieceEncoder:
    ranks = read_ranks(path)
    return PieceEncoder(lambda new: [merge_piece(piece, ranks) for piece in new])


@lru_cache(2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and the offset of each id's bytes."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _schema(df: DataFrame, **added: T.DataType) -> T.StructType:
    kept = [f for f in df.schema.fields if f.name not in added]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])


def encode_text(df: DataFrame, path: str, column: str = "text") -> DataFrame:
    """Replace the text column by ``ids`` and ``offsets``, the byte at which each token starts."""
    rest = df.drop("ids", "offsets") if column not in ("ids", "offsets") else df
    schema = _schema(rest.drop(column), ids=T.ArrayType(T.IntegerType()), offsets=T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _rank_encoder(path)
        lengths = np.diff(_token_bytes(path)[1])
        for rows, data, texts in text_chunks(batches, column):
            ids, firsts = encoder(data, texts)
            sizes = lengths[ids]
            starts = np.cumsum(sizes) - sizes - np.repeat(texts[:-1], np.diff(firsts))
            rows = rows.drop_columns([column])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, list_column(ids.view(np.int32), firsts, pa.int32()), list_column(starts, firsts, pa.int32())],
                names=[*rows.schema.names, "ids", "offsets"],
            )

    return rest.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, each token's put at its offset."""
    rest = df.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, begins = _token_bytes(path)
        for batch in batches:
            lists, places = batch.column("ids"), batch.column("offsets")
            for row in _row_groups(lists):
                ids = lists[row].flatten().to_numpy(zero_copy_only=False)
                starts = places[row].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.diff(lists[row].offsets.to_numpy()) if len(lists[row]) else np.empty(0, int)
                sizes = begins[ids + 1] - begins[ids]
                last = np.cumsum(counts) - 1
                lengths = np.where(counts > 0, starts[last] + sizes[last], 0) if len(ids) else counts * 0
                texts = np.concatenate(([0], np.cumsum(lengths)))
                starts += np.repeat(texts[:-1], counts)
                # Tokens lie end to end, so each byte's source is its own place plus a shift by token.
                source = np.repeat(begins[ids] - starts, sizes) + np.arange(texts[-1])
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(counts), [None, pa.py_buffer(texts.astype(np.int32)), pa.py_buffer(content[source])]
                )
                part = batch.slice(row.start, row.stop - row.start)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    return rest.mapInArrow(decode, _schema(rest, decoded=T.BinaryType()))


def _row_groups(lists: pa.ListArray, tokens: int = 1_000_000) -> Iterator[slice]:
    """Slices of rows with about so many tokens, or one longer row."""
    ends, first = lists.offsets.to_numpy(), 0
    while first < len(lists):
        last = int(np.searchsorted(ends, ends[first] + tokens, side="right")) - 1
        last = min(max(last, first + 1), len(lists))
        yield slice(first, last)
        first = last


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; per document its token count and digests of ids and bytes."""
    decoded = decode_ids(encode_text(documents.select("doc_id", "text"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_as_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, as counts and digests, with their round trip back to bytes."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path())
