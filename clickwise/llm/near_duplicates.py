"""Near-duplicate texts by min-max hashing: candidates from bands of a signature, links from whole sets.

Each text is a set of word shingles. Every permutation of the shingles gives the signature two values,
the smallest and the largest one of the set, so half as many permutations are needed. The values are
cut into bands; texts with an equal band are candidates. At a similarity of 80 %, one pair in about a
million has no band in common. Candidates are linked if their whole sets are similar enough.

Texts with equal sets are one from the start. Each of the others first meets one partner: the smallest id
behind its bands that it shares most of them with. The links found make up components. Then the
other candidate pairs are looked at that lie in two components, so a crowd of copies is never listed
pair by pair. Two sketches rule out most of them before any set is read. Shingles are dealt to 1,024
cells, of which each text keeps whether the count is odd: texts differ in at least as many shingles as
in such cells, which for short texts is nearly exact. For long ones, four bits of each signature value
estimate the similarity; pairs within five standard deviations of the limit, or above it, are compared.

Texts without words have an empty set and link with nothing. Null texts are empty. Rows without a key
are returned without a component, and kept. Repeated rows count as copies of one another. Of each
component the text with the smallest key is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import list_column, text_chunks
from clickwise.llm.components import connected_components
from clickwise.llm.word_hashes import hash_runs, hash_words, mix
from clickwise.session import materialize

WORDS = 2
PERCENT = 80
BAND_VALUES = 6
BANDS = 44  # half of them from the smallest values, half from the largest
VALUES = BANDS * BAND_VALUES
VALUE_BITS = 4  # of each signature value, to estimate similarities with
SKETCH_LONGS = -(-VALUES * VALUE_BITS // 64)
CELL_LONGS = 16  # one bit for each of 1,024 cells
LISTED = 1_000_000  # so many ids may be sent to every task


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The set of shingle hashes of each text; a text with fewer words is one shingle."""
    hashes, firsts = hash_words(data, offsets)
    runs = hash_runs(hashes, words)
    spans = zip(firsts[:-1].tolist(), firsts[1:].tolist())
    return [
        np.unique(runs[first : last - words + 1]) if last - first >= words else hash_runs(hashes[first:last], max(last - first, 1))
        for first, last in spans
    ]


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of band hashes and of sketches for each set, none of which may be empty.

    A sketch is a few bits of all signature values, then the odd cells.
    """
    firsts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    draw = np.random.default_rng(12)
    bands, bits = np.zeros((BANDS, len(sets)), np.uint64), np.zeros((SKETCH_LONGS, len(sets)), np.uint64)
    for i in range(BANDS // 2 * BAND_VALUES):
        shift, factor = draw.integers(0, 2**32, 2, np.uint32)
        permuted = (shingles ^ shift) * (factor | np.uint32(1))
        permuted ^= permuted >> np.uint32(15)
        band = i // BAND_VALUES
        for number, place, ends in ((2 * i, band, np.minimum), (2 * i + 1, band + BANDS // 2, np.maximum)):
            values = mix(ends.reduceat(permuted, firsts) + np.uint64(number << 32))
            bands[place] = mix(bands[place] + values)
            at = number * VALUE_BITS
            bits[at // 64] |= (values >> np.uint64(64 - VALUE_BITS)) << np.uint64(at % 64)
    return bands.T, np.hstack([bits.T, odd_cells(sets)])


def odd_cells(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a row of bits: whether an odd number of its shingles lies in each cell."""
    bits = np.zeros((len(sets), CELL_LONGS), np.uint64)
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (shingles >> np.uint64(6)) % np.uint64(CELL_LONGS)
    np.bitwise_xor.at(bits, (rows, place.astype(np.int64)), np.uint64(1) << (shingles & np.uint64(63)))
    return bits


def different_bits(a: Column, b: Column, first: int, last: int) -> Column:
    return reduce(add, (F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(first, last)))


def may_be_similar(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """Whether two texts, with so many shingles together, can reach the similarity by their sketches.

    Each cell that is odd in just one text holds a shingle that the other lacks. Of the signatures,
    equal values agree in all bits, others in half of them.
    """
    apart = different_bits(a, b, SKETCH_LONGS, SKETCH_LONGS + CELL_LONGS)
    share = percent / 100
    deviation = sqrt(share * (1 - share) / VALUES + (1 - share) / (VALUES * VALUE_BITS)) / 2
    estimate = different_bits(a, b, 0, SKETCH_LONGS) <= VALUES * VALUE_BITS * ((1 - share) / 2 + 5 * deviation)
    return (apart * (100 + percent) <= sizes * (100 - percent)) & estimate


def sign_texts(df: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row (id, text) its id, its set's size and 128-bit fingerprint, and its signature's bands and sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, texts in text_chunks(batches, "text"):
            sets = shingle_sets(data, texts, words)
            sizes = np.array([len(s) for s in sets])
            filled = [s for s in sets if len(s)]
            parts = signatures(filled) if filled else (np.empty(0, np.uint64),) * 2
            prints = [[s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)] for s in sets]
            columns = [pa.array(column) for column in np.array(prints, np.uint64).view(np.int64).T]
            lists = [
                list_column(part.ravel().view(np.int64), np.cumsum([0, *np.where(sizes, width, 0)]), pa.int64())
                for part, width in zip(parts, (BANDS, SKETCH_LONGS + CELL_LONGS))
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes.astype(np.int64)), *columns, *lists], names=["id", "n", "set1", "set2", "bands", "bits"]
            )

    return df.select("id", "text").mapInArrow(sign, "id long, n long, set1 long, set2 long, bands array<long>, bits array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of ids whose whole sets are similar enough."""
    pairs = materialize(pairs)
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if wanted.count() <= LISTED:
        wanted = F.broadcast(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            sets = shingle_sets(data, offsets, words)
            values = list_column(np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)]), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("id"), values], names=["id", "shingles"])

    sets = texts.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(read, "id long, shingles array<long>")
    sets = materialize(sets.dropDuplicates(["id"]))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(both * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent).select("a", "b")


def find_duplicates(df: DataFrame, key: str = "doc_id", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row; a component is named by its smallest key."""
    texts = df.select(F.col(key).cast("long").alias("id"), "text")
    signed = materialize(sign_texts(texts, words))
    same = ["n", "set1", "set2"]
    filled = signed.where("n > 0 AND id IS NOT NULL")
    distinct = filled.groupBy(*same).agg(F.min("id").alias("id")).select("id")
    single = filled.join(distinct, "id", "left_semi").dropDuplicates(["id"])
    banded = single.select("id", "n", F.explode("bands").alias("band"))
    behind = banded.groupBy("band").agg(F.min(F.struct("id", "n")).alias("least"), F.count("*").alias("texts"))
    shared = materialize(banded.join(behind.where("texts > 1").select("band", "least"), "band"))

    def fits(a: str, b: str) -> Column:
        return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)

    met = shared.where((F.col("least.id") != F.col("id")) & fits("least.n", "n"))
    met = met.groupBy("id", F.col("least.id").alias("a")).agg(F.count("*").alias("bands"))
    partner = met.groupBy("id").agg(F.max_by("a", F.struct("bands", -F.col("a"))).alias("a"))
    first = materialize(similar_pairs(partner.select("a", F.col("id").alias("b")), texts, words, percent))

    known = connected_components(first)
    placed = shared.select("id", "n", "band").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(placed)
    # Behind each band, the texts of its largest component need not meet one another.
    main = placed.groupBy("band", "component").count().groupBy("band").agg(
        F.max_by("component", "count").alias("main"), F.count("*").alias("components")
    )
    rows = placed.join(main.where("components > 1").select("band", "main"), "band")
    rows = materialize(rows.join(single.select("id", "bits"), "id"))
    apart = rows.where("component <> main").select("band", *(F.col(c).alias(f"{c}_a") for c in ("id", "n", "component", "bits")))
    others = apart.join(rows, "band").where(
        (F.col("component_a") != F.col("component"))
        & ((F.col("component") == F.col("main")) | (F.col("id_a") < F.col("id")))
        & fits("n_a", "n")
        & may_be_similar(F.col("bits_a"), F.col("bits"), F.col("n_a") + F.col("n"), percent)
    )
    others = others.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()
    found = connected_components(first.unionByName(similar_pairs(others, texts, words, percent)))

    names = filled.groupBy(*same).agg(F.min("id").alias("first")).join(
        found.select(F.col("id").alias("first"), "component"), "first", "left"
    )
    named = signed.drop("bands", "bits").join(names, same, "left").withColumn("component", F.coalesce("component", "first", "id"))
    return named.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of all documents that share 80 % of their word pairs, the one to keep."""
    return find_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
