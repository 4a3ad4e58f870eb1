"""Keep documents that read like their language: counting rules and distribution divergence.

Counting rules reject documents of under 20 words and those in which over 30 % of the words lie in
eight-word windows that occur twice or more. Of the others, each document's histogram of character
classes and its histogram of common words are compared with those of every language, summed over
all documents of that language. A document whose Jensen-Shannon distance from its nearest language
passes a limit is rejected. Short documents have ragged histograms, so each comparison has a least
length under which it is not made. A text without any common word is as far as can be from every
language, apart from those that hardly use these words.

Everything is a DataFrame expression. Repeated windows are found inside the row, by sorting the
hashes of its windows, so nothing is shuffled but one small histogram row per language and task.

Null and empty texts have no words and fail. Documents without a language still compare with the
languages of others; if no document has one, only the counting rules hold. Repeated rows are judged
alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.session import materialize

SPACES = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Character classes that are counted one by one. A histogram also has white space, the further bytes
# of characters beyond ASCII, and the rest, which is mostly small letters.
CLASSES = [SYMBOLS, "A-Z", "0-9", r".,;:!?'\"()\-"]

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it with as on be at by this are from "
    "de la le et les des en un du une que est pour qui dans par sur au pas avec "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als "
    "el y los se del las con no su para es al"
).split()

CLASS_LIMIT, CLASS_LEAST_CHARS = 0.33, 300
WORD_LIMIT, WORD_LEAST_WORDS = 0.75, 50


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def bound(value: Column, use) -> Column:
    """use(value) with the value computed once, even where use reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows whose content occurs at least twice."""

    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= window, F.sequence(F.lit(0), F.size(hashes) - window))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(
            placed,
            lambda p: F.filter(
                p, lambda x, k: (F.get(p, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(p, k + 1)["h"].eqNullSafe(x["h"]))
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            starts,
            none,
            lambda a, i: F.struct(
                (i + window).alias("end"), (a["total"] + i + window - F.greatest(a["end"], i)).alias("total")
            ),
            lambda a: a["total"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.coalesce(bound(bound(hashes, windows), count), F.lit(0)).cast("long")


def characters(text: Column, class_: str) -> Column:
    """How many characters are of the class."""
    return F.length(F.regexp_replace(text, f"[^{class_}]+", ""))


def count_each(words: Column) -> Column:
    """A histogram of common words, as (count, bin) entries of those that occur."""
    bins = F.array(*map(F.lit, COMMON_WORDS))

    def entry(word: Column) -> Column:
        count = F.size(words) - F.size(F.array_remove(words, word))
        return F.struct(count.cast("double").alias("count"), (F.array_position(bins, word) - 1).cast("int").alias("bin"))

    return F.transform(F.array_distinct(words), entry)


def document_counts(df: DataFrame, *more: str) -> DataFrame:
    """Per row of (doc_id, text, lang): the counts that the rules and the histograms need, and more columns."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    rows = df.select("doc_id", "lang", text.alias("text"), words_of(F.col("text")).alias("words"), lines.alias("lines"), *more)
    written = [form for word in COMMON_WORDS for form in (word, word.capitalize(), word.upper())]
    common = F.transform(F.filter("words", lambda w: w.isin(written)), F.lower)
    classes = F.array(*(characters(F.col("text"), c) for c in CLASSES))
    counted = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        (F.octet_length("text") - F.length("text")).alias("further_bytes"),
        classes.alias("classes"),
        bound(common, count_each).alias("common"),
        *more,
    )
    counted_one_by_one = sum((F.col("classes")[i] for i in range(len(CLASSES))), F.lit(0))
    rest = F.greatest(F.col("word_chars").cast("int") - counted_one_by_one - F.col("further_bytes"), F.lit(0))
    others = F.array((F.col("n_chars") - F.col("word_chars")).cast("int"), "further_bytes", rest)
    return counted.withColumns({"n_symbols": F.col("classes")[0].cast("long"), "classes": filled_bins(F.concat("classes", others))}).drop("further_bytes")


def language_references(counts: DataFrame) -> dict[str, tuple[list[float], list[float], bool]]:
    """Each language's distributions of character classes and of common words, over all documents.

    The last value tells whether the language uses the common words: at least one in as many words
    as a text must have to be compared by them.
    """
    references: dict[str, tuple[list[float], list[float]]] = {}
    n_words = F.struct(F.col("n_words").cast("double").alias("count"), F.lit(len(COMMON_WORDS)).alias("bin"))
    for part, entries in enumerate((F.col("classes"), F.concat("common", F.array(n_words)))):
        entries = counts.where("lang IS NOT NULL").select("lang", F.inline(entries))
        for row in entries.groupBy("lang", "bin").agg(F.sum("count").alias("count")).collect():
            both = references.setdefault(row["lang"], ([0.0] * (len(CLASSES) + 3), [0.0] * (len(COMMON_WORDS) + 1)))
            both[part][row["bin"]] = row["count"]

    def shares(values: list[float]) -> list[float]:
        return [v / max(sum(values), 1.0) for v in values]

    return {
        lang: (shares(classes), shares(common), sum(common) * WORD_LEAST_WORDS >= n_words > 0)
        for lang, (classes, (*common, n_words)) in references.items()
    }


def divergence(counts: Column, reference: list[float], of_none: float = 1.0) -> Column:
    """Jensen-Shannon distance, 0 to 1, from a distribution to a histogram of (count, bin) entries.

    Bins without a count add just their share of the reference, so only the others are gone through.
    An empty histogram is no distribution; its distance is of_none.
    """
    shares = F.array(*(F.lit(max(q, 1e-12)) for q in reference))

    def distance(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x["count"])

        def add(sum_: Column, x: Column) -> Column:
            p, q = x["count"] / total, F.get(shares, x["bin"])
            return sum_ + p * (1 + F.log2(p / (p + q))) + q * F.log2(q / (p + q))

        filled = F.sqrt(F.greatest(F.aggregate(counts, F.lit(1.0), add) / 2, F.lit(0.0)))
        return F.when(F.size(counts) > 0, filled).otherwise(F.lit(of_none))

    return bound(counts, distance)


def filled_bins(counts: Column) -> Column:
    """The bins of a histogram that hold something."""
    entries = F.transform(counts, lambda c, i: F.struct(c.cast("double").alias("count"), i.alias("bin")))
    return F.filter(entries, lambda x: x["count"] > 0)


def judge_documents(df: DataFrame, *more: str) -> DataFrame:
    """Counts, distances and the verdict ``kept`` for every row of (doc_id, text, lang), and more of its columns."""
    counts = materialize(document_counts(df, *more))
    references = language_references(counts)

    def nearest(distances: list[Column]) -> Column:
        return reduce(lambda a, b: F.least(a, b), distances, F.lit(1.0)) if distances else F.lit(0.0)

    by_class = [divergence(F.col("classes"), classes) for classes, _, _ in references.values()]
    by_word = [divergence(F.col("common"), common, float(used)) for _, common, used in references.values()]

    few, many = F.col("n_words") < LEAST_WORDS, 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    measured = counts.withColumns(
        {"base_failed": few | many, "class_distance": nearest(by_class), "word_distance": nearest(by_word)}
    )
    odd = (F.col("n_chars") >= CLASS_LEAST_CHARS) & (F.col("class_distance") > CLASS_LIMIT)
    odd |= (F.col("n_words") >= WORD_LEAST_WORDS) & (F.col("word_distance") > WORD_LIMIT)
    return measured.withColumn("kept", ~F.col("base_failed") & ~odd)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document."""
    judged = judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
