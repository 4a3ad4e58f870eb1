"""Link texts whose sets of word shingles have a high Jaccard similarity, exactly, at any scale.

Two sets can only be that similar if they share one of their rarest shingles: those in the prefix
of each set, taken in one global order from rare to frequent. So the join runs over prefixes.

1. Every shingle is counted in a table of fixed size, which sets the order.
2. Texts with equal sets become one; of these, sets of equal size and prefix become one group.
3. Groups that share a prefix shingle are candidates. A pair must also fit in size and share as
   many prefix shingles as its similarity demands.
4. Surviving group pairs are expanded to their members, whose whole sets are compared.

Links are wanted for what they connect, so a crowd of similar texts needs no list of all its pairs.
At first each group meets just one leader among those of about its size behind the same shingle.
The links found make up components. Then all other candidate pairs are compared, apart from those
within a component. No link between components is missed, and nothing is capped.

Texts without words have an empty set and link with nothing. Null texts are empty. Rows without a
key are returned without a component. Repeated rows count as copies of one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import list_column, text_chunks
from clickwise.llm.cell_tables import merged_table
from clickwise.llm.components import connected_components
from clickwise.llm.word_hashes import hash_runs, hash_words, mix
from clickwise.session import discard, materialize, release_shuffles

WORDS = 5
PERCENT = 80
CELL_BITS = 20  # shingles are counted in 2**20 cells
CROWD = 100  # groups behind one shingle from which on their pairs are taken once, not counted
MARK_BITS = 23  # texts to look at again are marked in 2**23 bits
PRINTS = ["set1", "set2", "prefix1", "prefix2"]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text; a shorter text is one shingle."""
    hashes, firsts = hash_words(data, offsets)
    runs = hash_runs(hashes, words)
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if last - first >= words:
            yield np.unique(runs[first : last - words + 1])
        else:
            yield hash_runs(hashes[first:last], last - first) if last > first else hashes[:0]


def count_shingles(df: DataFrame, words: int = WORDS) -> np.ndarray:
    """In how many texts the shingles of each cell occur, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        cells = np.zeros(2**CELL_BITS, np.int64)
        for _, data, texts in text_chunks(batches, "text"):
            found = np.concatenate([*shingle_sets(data, texts, words), np.empty(0, np.uint64)])
            cells += np.bincount(cell_of(found), minlength=len(cells))
        return cells

    return merged_table(df.select("text"), count, np.add, 2**CELL_BITS, np.uint32)


def cell_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def prefix_length(size, percent: int = PERCENT):
    """How many of a set's rarest shingles must be looked at; for numbers and for columns."""
    least = (size * percent + 99) / 100
    return size - (F.floor(least) if isinstance(size, Column) else int(least)) + 1


def summarise_sets(df: DataFrame, cells: np.ndarray, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row its key, the size and fingerprint of its set, and the set's prefix, rarest first."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, texts in text_chunks(batches, "text"):
            sizes, prints, prefixes = [], [], []
            for found in shingle_sets(data, texts, words):
                order = np.argsort(cells[cell_of(found)], kind="stable")
                prefix = found[order[: prefix_length(len(found), percent)]] if len(found) else found
                sizes.append(len(found))
                prints.append(fingerprint(found) + fingerprint(prefix))
                prefixes.append(prefix)
            lists = list_column(np.concatenate(prefixes).view(np.int64), np.cumsum([0, *map(len, prefixes)]), pa.int64())
            columns = [pa.array(column) for column in np.array(prints, np.uint64).view(np.int64).T]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes, pa.int64()), *columns, lists], names=["id", "n", *PRINTS, "prefix"]
            )

    prints = ", ".join(f"{name} long" for name in PRINTS)
    return df.select("id", "text").mapInArrow(summarise, f"id long, n long, {prints}, prefix array<long>")


def fingerprint(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """128 bits that stand for a set, whatever its order."""
    return shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)


def whole_sets(df: DataFrame, wanted: DataFrame, words: int = WORDS) -> DataFrame:
    """(id, shingles) of the rows with a wanted id, and of a few more.

    The wanted ids are marked in a bit table of fixed size, so texts need not be shuffled to find them.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(2**MARK_BITS, bool)
        for batch in batches:
            table[mark_of(batch.column("id").to_numpy())] = True
        return np.packbits(table, bitorder="little")

    table = merged_table(wanted.select("id"), mark, np.bitwise_or, 2**MARK_BITS // 8, np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = mark_of(batch.column("id").to_numpy())
            batch = batch.filter(pa.array((table[marks >> 3] >> (marks & 7)) & 1 == 1))
            for rows, data, texts in text_chunks(iter([batch]), "text"):
                sets = list(shingle_sets(data, texts, words))
                values = list_column(np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)]), pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column("id"), values], names=["id", "shingles"])

    return df.where("id IS NOT NULL").select("id", "text").mapInArrow(read, "id long, shingles array<long>")


def mark_of(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def link_texts(df: DataFrame, key: str = "doc_id", words: int = WORDS, percent: int = PERCENT, crowd: int = CROWD) -> DataFrame:
    """(key, n_shingles, component_id) for every row; a component is named by its smallest key."""
    texts = df.select(F.col(key).cast("long").alias("id"), "text")
    sets = materialize(summarise_sets(texts, count_shingles(texts, words), words, percent))

    # Equal sets, then equal sizes and prefixes. Each group is named by its smallest id.
    equal, alike = ["n", "set1", "set2"], ["n", "prefix1", "prefix2"]
    filled = sets.where("n > 0 AND id IS NOT NULL")
    distinct = filled.groupBy("n", *PRINTS).agg(F.min("id").alias("id"))
    groups = distinct.groupBy(*alike).agg(F.min("id").alias("group"), F.count("*").alias("members"))
    named = groups.select(F.col("group").alias("id"))
    tokens = filled.select("id", "n", "prefix").join(named, "id", "left_semi")
    tokens = tokens.select(F.col("id").alias("group"), "n", F.explode("prefix").alias("token"))
    repeated = tokens.groupBy("token").count().where("count > 1").select("token")
    shared = materialize(tokens.join(repeated, "token"))
    wanted = shared.select("group").distinct().withColumn("met", F.lit(True))
    members = distinct.join(groups, alike).join(wanted, "group", "left").where("met OR members > 1")
    members = materialize(members.select("id", "group", "n"))
    # Prefixes are not read again, and take more room than everything else about the sets.
    summaries = materialize(sets.drop("prefix"))
    discard(sets)
    contents = materialize(whole_sets(texts, members, words))
    del sets, filled, distinct, groups, named, tokens, repeated, wanted
    release_shuffles(df.sparkSession)

    def fits(a: str, b: str) -> Column:
        return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)

    def enough(common: Column, na: Column, nb: Column) -> Column:
        """Whether sets with so many common prefix shingles can still be similar."""
        rest = F.greatest(*(n - prefix_length(n, percent) for n in (na, nb)))
        return (common + rest) * (100 + percent) >= (na + nb) * percent

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs of ids whose whole sets are similar enough."""
        for side in ("a", "b"):
            pairs = pairs.join(contents.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        both = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.where(both * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent).select("a", "b")

    # First, each group meets one leader of about its size behind every shingle. Size bands are laid
    # twice, the second time shifted by half, so that no two close sizes are parted both times.
    scale = F.log("n") / log(100 / percent)
    banded = shared.withColumn("half", F.explode(F.array(F.lit(0.0), F.lit(0.5)))).withColumn("band", F.floor(scale + F.col("half")))
    behind = ["token", "half", "band"]
    leaders = banded.groupBy(*behind).agg(F.min(F.struct("group", "n")).alias("leader"))
    led = banded.join(leaders, behind).select(
        F.col("leader.group").alias("a"), F.col("leader.n").alias("na"), F.col("group").alias("b"), F.col("n").alias("nb"), "half"
    )
    within = members.where("id <> group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    led = led.where("a <> b").groupBy("a", "na", "b", "nb", "half").agg(F.count("*").alias("common"))
    led = led.where(enough(F.col("common"), F.col("na"), F.col("nb"))).select("a", "b").distinct()
    first = materialize(linked(led.unionByName(within)))
    known = connected_components(first)
    del banded, leaders, led
    release_shuffles(df.sparkSession)

    # Then all candidates from different components.
    placed = members.join(known, "id", "left").select("id", "group", "n", F.coalesce("component", "id").alias("component"))
    placed = materialize(placed)
    spans = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    met = materialize(shared.join(spans, "group"))
    discard(shared)
    main = met.groupBy("token", "low").agg(F.count("*").alias("n"), F.max("high").alias("high"))
    main = main.groupBy("token").agg(
        F.max_by("low", "n").alias("main"), F.min("low").alias("low"), F.max("high").alias("high"), (F.sum("n") > crowd).alias("crowded")
    )
    release_shuffles(df.sparkSession)
    apart = (F.col("low") != F.col("main")) | (F.col("high") != F.col("main"))
    rows = met.join(main.where("low < high").select("token", "main", "crowded"), "token").withColumn("apart", apart)
    rows = materialize(rows)
    discard(met)
    counts = rows.groupBy("group").agg(
        F.count_if("crowded").alias("crowds"), F.count_if(~F.col("crowded")).alias("others"),
        F.collect_set(F.when(F.col("crowded"), F.col("token"))).alias("behind"),
    )

    def meet(rows: DataFrame, *more: str) -> DataFrame:
        """Pairs of groups behind the same shingle that fit in size and may lie in different components."""
        carried = ["group", "n", "low", "high", *more]
        left = rows.where("apart").select("token", *(F.col(c).alias(f"{c}_a") for c in carried))
        return left.join(rows.select("token", "apart", *carried), "token").where(
            ((F.col("group_a") < F.col("group")) | (~F.col("apart") & (F.col("group_a") != F.col("group"))))
            & fits("n_a", "n")
            & (F.least("low_a", "low") < F.greatest("high_a", "high"))
        )

    # Behind most shingles there are few groups, and a pair's common ones are counted. Where a crowd
    # shares a shingle, its pairs are taken just once: behind the smallest crowded shingle they share.
    # Which of two groups comes first differs from shingle to shingle, so pairs are put in order.
    pair = [F.least("group_a", "group").alias("a"), F.greatest("group_a", "group").alias("b")]
    few = meet(rows.where("NOT crowded").join(counts.select("group", "crowds"), "group"), "crowds")
    sizes = [F.least("n_a", "n").alias("na"), F.greatest("n_a", "n").alias("nb")]
    few = few.groupBy(*pair, *sizes, F.least("crowds_a", "crowds").alias("crowds")).agg(F.count("*").alias("common"))
    few = few.where(enough(F.col("common") + F.col("crowds"), F.col("na"), F.col("nb")))
    common = F.array_intersect("behind_a", "behind")
    many = meet(rows.where("crowded").join(counts.select("group", "others", "behind"), "group"), "others", "behind").where(
        (F.array_min(common) == F.col("token"))
        & enough(F.size(common) + F.least("others_a", "others"), F.col("n_a"), F.col("n"))
    )
    pairs = few.select("a", "b").unionByName(many.select(*pair)).distinct()
    pairs = pairs.unionByName(spans.where("low < high").select(F.col("group").alias("a"), F.col("group").alias("b")))
    for side in ("a", "b"):
        expanded = placed.select(F.col("group").alias(side), F.col("id").alias(f"id_{side}"), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(expanded, side)
    pairs = pairs.where("in_a <> in_b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    found = connected_components(first.unionByName(linked(pairs)))
    discard(rows, contents, members, placed, first)
    del few, many, pairs, met, shared, counts, expanded
    release_shuffles(df.sparkSession)

    names = summaries.where("n > 0 AND id IS NOT NULL").groupBy(*equal).agg(F.min("id").alias("first")).join(
        found.select(F.col("id").alias("first"), "component"), "first", "left"
    )
    named = summaries.join(names, equal, "left")
    return named.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id")
    )


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all documents that share at least 80 % of their five-word shingles."""
    return link_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
