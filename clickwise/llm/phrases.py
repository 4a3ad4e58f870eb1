"""Phrases that occur together more often than their words would by chance, by language.

Phrases of two and three words are mined as Toivonen proposed. A sample of the texts proposes words
and word pairs that may be frequent. One pass over all texts then counts every word, every pair of
proposed words and every triple of proposed pairs: the proposed phrases and their negative border. If
one beyond the proposals turns out frequent, the phrases that it opens up are counted in another pass,
until nothing new is frequent. All counts are exact; the sample only decides in which pass a phrase
is counted. Proposals travel as bit tables of fixed size, and what these let through too much is
counted too.

A phrase lies within a piece of text without punctuation or line ends. Its score is how often it
occurs, squared, over the product of how often its two parts do, at the cut where that is lowest.
Phrases that mostly occur within a longer frequent one are left out.

Null texts are empty, a null language is ``und``, repeated rows count as often as they come, and
other columns are not looked at. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import text_chunks
from clickwise.llm.cell_tables import merged_table
from clickwise.llm.word_hashes import LOWER, hash_runs, hash_spans, mix, word_edges
from clickwise.session import materialize

LEAST_COUNT = 10
LEAST_SHARE = 50  # a phrase goes if a longer one makes up this percentage of its occurrences
BEST = 2000
SAMPLE_TEXTS = 10_000
SAMPLE_COUNT = 2  # how often the sample must hold what it proposes
TABLE_BITS = 25
CHUNK_BYTES = 4_000_000
PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
COUNTED = "w1 long, w2 long, w3 long, lang string, word string, n long"


class Proposals:
    """Words and word pairs that may be frequent, as bits at places given by their hashes."""

    def __init__(self, words: np.ndarray | None = None, pairs: np.ndarray | None = None):
        none = np.zeros(2**TABLE_BITS // 8, np.uint8)
        self.words, self.pairs = none if words is None else words, none if pairs is None else pairs

    @staticmethod
    def _place(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    @classmethod
    def holds(cls, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        place = cls._place(hashes)
        return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    def with_frequent(self, counted: DataFrame) -> Proposals:
        """These and all words and pairs among the counted rows."""

        def table(rows: DataFrame) -> np.ndarray:
            def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
                bits = np.zeros(2**TABLE_BITS, bool)
                for batch in batches:
                    w1, w2 = (batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2"))
                    bits[self._place(np.where(w2 == 0, w1, pair_hash(w1, w2)))] = True
                return np.packbits(bits, bitorder="little")

            return merged_table(rows.select("w1", "w2"), fill, np.bitwise_or, 2**TABLE_BITS // 8, np.uint8)

        words, pairs = counted.where("w2 = 0"), counted.where("w2 <> 0 AND w3 = 0")
        return Proposals(self.words | table(words), self.pairs | table(pairs))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Proposals) and all(
            np.array_equal(a, b) for a, b in ((self.words, other.words), (self.pairs, other.pairs))
        )


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return hash_runs(np.stack([first, second], 1).ravel(), 2)[::2] if len(first) else first


def count_phrases(df: DataFrame, proposed: Proposals | None, counted: Proposals | None) -> DataFrame:
    """Counts of words (w2 = w3 = 0), pairs (w3 = 0) and triples of the texts, not yet added up over tasks.

    Pairs of proposed words and triples of proposed pairs are counted, all pairs and no triples if
    there are no proposals. What was ``counted`` before, by its proposals, is left out, and words with
    it. The row without a word holds the number of all words of its language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, texts in text_chunks(batches, "text", CHUNK_BYTES):
            langs = rows.column("lang").dictionary_encode()
            names = langs.dictionary.to_pylist()
            marks = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
            lang = langs.indices.to_numpy()
            gaps = PIECE_END[data]
            starts, stops = word_edges(np.where(gaps, np.uint8(0x20), data), texts)
            text = np.repeat(np.arange(len(lang)), np.diff(np.searchsorted(starts, texts)))
            # The language is part of a word's hash, so equal words of two languages stay apart.
            words = mix(hash_spans(data, starts, stops) ^ marks[lang[text]])
            piece = np.cumsum(gaps)[starts] if len(starts) else starts
            joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
            pairs = hash_runs(words, 2)

            if counted is None:
                _, first, n = np.unique(words, return_index=True, return_counts=True)
                spelled = _cut(LOWER[data], starts[first], stops[first])
                total = np.bincount(lang[text], minlength=len(names))
                yield _rows(
                    [np.append(words[first], marks)], np.append(n, total),
                    pa.chunked_array([langs.dictionary.take(pa.array(lang[text[first]])), langs.dictionary]).combine_chunks(),
                    pa.chunked_array([spelled, pa.nulls(len(names), pa.string())]).combine_chunks(),
                )
            wanted = joined.copy()
            if proposed is not None:
                wanted &= _both(Proposals.holds(proposed.words, words))
            if counted is not None:
                wanted &= ~_both(Proposals.holds(counted.words, words))
            yield _phrases(words, pairs, np.flatnonzero(wanted), 2)
            if proposed is not None:
                wanted = _both(joined & Proposals.holds(proposed.pairs, pairs))
                if counted is not None:
                    wanted &= ~_both(Proposals.holds(counted.pairs, pairs))
                yield _phrases(words, hash_runs(words, 3), np.flatnonzero(wanted), 3)

    return df.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(count, COUNTED)


def _both(which: np.ndarray) -> np.ndarray:
    """For each place whether it and the next one are marked."""
    return which[:-1] & which[1:]


def _cut(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The spans of the bytes as strings."""
    ends = np.concatenate(([0], np.cumsum(stops - starts)))
    data = data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], stops - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _phrases(words: np.ndarray, hashes: np.ndarray, places: np.ndarray, length: int) -> pa.RecordBatch:
    _, first, n = np.unique(hashes[places], return_index=True, return_counts=True)
    none = pa.nulls(len(first), pa.string())
    return _rows([words[places[first] + i] for i in range(length)], n, none, none)


def _rows(words: list[np.ndarray], n: np.ndarray, lang: pa.Array, word: pa.Array) -> pa.RecordBatch:
    words = [w.view(np.int64) for w in words] + [np.zeros(len(n), np.int64)] * (3 - len(words))
    columns = [*(pa.array(w) for w in words), lang, word, pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["w1", "w2", "w3", "lang", "word", "n"])


def _added_up(counts: DataFrame, least: int) -> DataFrame:
    # Tasks have counted before; another count on their side would only cost memory.
    added = counts.repartition("w1", "w2", "w3").groupBy("w1", "w2", "w3", "lang", "word")
    return materialize(added.agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(df: DataFrame, least: int = LEAST_COUNT, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Exact counts of all words, pairs and triples that occur at least so often in their language."""
    share = min(1.0, sample_texts / max(df.count(), 1))
    sample = df.where(F.rand(5) < share)
    proposed, counted = Proposals().with_frequent(_added_up(count_phrases(sample, None, None), SAMPLE_COUNT)), None
    frequent = _added_up(count_phrases(df, proposed, None), least)
    while (wider := proposed.with_frequent(frequent)) != proposed:
        proposed, counted = wider, proposed
        frequent = frequent.unionByName(_added_up(count_phrases(df, proposed, counted), least))
    return frequent


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left right)), with products of more than 64 bits."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def find_phrases(
    df: DataFrame, least: int = LEAST_COUNT, share: int = LEAST_SHARE, best: int = BEST, sample_texts: int = SAMPLE_TEXTS
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's best phrases in rows (text, lang)."""
    frequent = frequent_phrases(df, least, sample_texts)
    totals = frequent.where("w2 = 0 AND word IS NULL").select("lang", F.col("n").alias("total"))
    words = frequent.where("w2 = 0 AND word IS NOT NULL").select("w1", "lang", "word", F.col("n").alias("f"))
    second = words.select(F.col("w1").alias("w2"), F.col("word").alias("word2"), F.col("f").alias("f2"))
    third = words.select(F.col("w1").alias("w3"), F.col("word").alias("word3"), F.col("f").alias("f3"))
    pairs = frequent.where("w2 <> 0 AND w3 = 0").select("w1", "w2", F.col("n").alias("a"))
    pairs = pairs.join(words, "w1").join(second, "w2").withColumn("phrase", F.concat_ws(" ", "word", "word2"))
    pairs = materialize(pairs.select("w1", "w2", "lang", "phrase", "a", F.col("f").alias("l"), F.col("f2").alias("r")))
    triples = materialize(frequent.where("w3 <> 0").select("w1", "w2", "w3", F.col("n").alias("a")))

    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("last_two"), F.col("l").alias("f2"))
    heads = pairs.select("w1", "w2", "lang", "phrase", F.col("a").alias("first_two"), F.col("l").alias("f1"))
    triples_cut = triples.join(heads, ["w1", "w2"]).join(ends, ["w2", "w3"]).join(third, "w3").select(
        "lang", F.concat_ws(" ", "phrase", "word3").alias("phrase"), "a",
        _score(F.col("a"), F.col("f1"), F.col("last_two")).alias("early"),
        _score(F.col("a"), F.col("first_two"), F.col("f3")).alias("late"), "f1", "last_two", "first_two", "f3",
    )
    first_cut = F.col("early") <= F.col("late")
    long = triples_cut.select(
        "lang", "phrase", "a", F.when(first_cut, F.col("f1")).otherwise(F.col("first_two")).alias("l"),
        F.when(first_cut, F.col("last_two")).otherwise(F.col("f3")).alias("r"), F.least("early", "late").alias("score"),
    )
    within = triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    within = within.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    short = pairs.join(within, ["w1", "w2"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * share)
    short = short.select("lang", "phrase", "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = short.unionByName(long).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return find_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang"))
