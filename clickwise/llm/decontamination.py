"""Find benchmark passages in documents, also when their parts were put in another order.

A passage and a document are compared by greedy string tiling: the longest run of words that both
still have unmarked is marked in both, again and again, until no run of ``LEAST_RUN`` words is left.
Run lengths are searched with Karp-Rabin hashes read off running sums. A document leaks a passage if
the marked runs cover enough of the passage's words.

Only pairs that share a run of ``LEAST_RUN`` words can score, so those seeds are joined first. A bit
table of fixed size, made from the benchmark's seeds, lets each task drop nearly all documents' seeds
before anything is shuffled; the join that follows is exact whatever the table lets through.

Words are compared without case and ASCII signs. Passages with fewer words than a run are skipped:
a few common words are no evidence. Null and empty texts hold nothing. Documents without an id are
not reported. Repeated rows are reported once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import list_column, text_chunks
from clickwise.llm.cell_tables import merged_table
from clickwise.llm.word_hashes import BASE, INVERSE, hash_runs, hash_words, powers
from clickwise.session import materialize

LEAST_RUN = 5
LEAST_COVERAGE = 0.5
TABLE_BITS = 25  # the seed table has 2**25 bits, which is 4 MB
WORDS = "id long, words array<long>, seeds array<long>"


def run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of so many words, from running sums over the words."""
    count = len(sums) - length
    return (sums[length:] - sums[:count]) * powers(INVERSE, len(sums))[:count] if count > 0 else sums[:0]


def running_sums(words: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)))


def tile(passage: np.ndarray, document: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Marked runs as (start in passage, start in document, length), the longest first."""
    sums = running_sums(passage), running_sums(document)
    marked = np.zeros(len(passage), bool), np.zeros(len(document), bool)
    tiles: list[tuple[int, int, int]] = []

    def free_runs(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate(([0], np.cumsum(marked[side])))
        hashes = run_hashes(sums[side], length)
        starts = np.flatnonzero(taken[length:] == taken[: len(taken) - length]) if len(hashes) else np.empty(0, np.int64)
        return starts, hashes[starts]

    def common(length: int) -> list[tuple[int, int]]:
        (a, of_a), (b, of_b) = free_runs(0, length), free_runs(1, length)
        hit = np.isin(of_b, of_a)
        places: dict[int, list[int]] = {}
        for start, value in zip(a.tolist(), of_a.tolist()):
            places.setdefault(value, []).append(start)
        return [(i, j) for j, value in zip(b[hit].tolist(), of_b[hit].tolist()) for i in places[value]]

    longest = min(len(passage), len(document))
    while longest >= least:
        # A common run holds common runs of every shorter length, so the longest is found by halving.
        low, high, found = least - 1, longest, []
        while low < high:
            middle = (low + high + 1) // 2
            if matches := common(middle):
                low, found = middle, matches
            else:
                high = middle - 1
        if low < least:
            break
        for i, j in found:
            if not marked[0][i : i + low].any() and not marked[1][j : j + low].any():
                marked[0][i : i + low] = marked[1][j : j + low] = True
                tiles.append((i, j, low))
        longest = low
    return tiles


def _bits(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def words_and_seeds(df: DataFrame, table: np.ndarray | None, least: int = LEAST_RUN) -> DataFrame:
    """Word hashes and distinct seeds of rows (id, text); with a table, only rows and seeds it lets through."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, texts in text_chunks(batches, "text"):
            hashes, firsts = hash_words(data, texts, without_signs=True)
            runs = hash_runs(hashes, least)
            passes = np.ones(len(runs), bool)
            if table is not None:
                bits = _bits(runs)
                passes = (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1
            hits = np.flatnonzero(passes)
            spans = np.searchsorted(hits, firsts[:-1]), np.searchsorted(hits, np.maximum(firsts[1:] - least + 1, firsts[:-1]))
            kept = np.flatnonzero(spans[1] > spans[0])
            seeds = [np.unique(runs[hits[spans[0][i] : spans[1][i]]]) for i in kept]
            words = [hashes[firsts[i] : firsts[i + 1]] for i in kept]
            if len(kept):
                lists = [
                    list_column(np.concatenate(part).view(np.int64), np.cumsum([0, *map(len, part)]), pa.int64())
                    for part in (words, seeds)
                ]
                yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(kept)), *lists], names=["id", "words", "seeds"])

    return df.select("id", "text").mapInArrow(read, WORDS)


def seed_table(seeds: DataFrame) -> np.ndarray:
    """One bit for each of the seeds, in a table of fixed size."""

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(2**TABLE_BITS, bool)
        for batch in batches:
            table[_bits(batch.column("seed").to_numpy().view(np.uint64))] = True
        return np.packbits(table, bitorder="little")

    return merged_table(seeds, fill, np.bitwise_or, 2**TABLE_BITS // 8, np.uint8)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, least: int = LEAST_RUN, coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """(doc_id, item_id, coverage, runs) for each document (doc_id, text) that leaks an item (item_id, text)."""
    items = materialize(words_and_seeds(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"), None, least))
    item_seeds = items.select(F.explode("seeds").alias("seed"), F.col("id").alias("item_id"))
    table = seed_table(item_seeds.select("seed"))
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    likely = materialize(words_and_seeds(texts, table, least))

    pairs = likely.select(F.explode("seeds").alias("seed"), F.col("id").alias("doc_id")).join(item_seeds, "seed")
    pairs = pairs.select("doc_id", "item_id").distinct()
    pairs = pairs.join(items.select(F.col("id").alias("item_id"), F.col("words").alias("passage")), "item_id")
    pairs = pairs.join(likely.select(F.col("id").alias("doc_id"), "words"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, passage, words in zip(*(batch.column(c) for c in ("doc_id", "item_id", "passage", "words"))):
                passage, words = (x.values.to_numpy().view(np.uint64) for x in (passage, words))
                tiles = tile(passage, words, least)
                rows.append((doc_id.as_py(), item_id.as_py(), sum(t[2] for t in tiles) / len(passage), len(tiles)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                names=["doc_id", "item_id", "coverage", "runs"],
            )

    tiled = pairs.select("doc_id", "item_id", "passage", "words").mapInArrow(compare, "doc_id long, item_id long, coverage double, runs int")
    best = tiled.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "runs")).alias("best"))
    return best.select("doc_id", "item_id", "best.*").where(F.col("coverage") >= coverage)


def leaking_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the passages."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(documents, benchmark)
