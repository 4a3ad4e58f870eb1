"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones. A trigram's vector is the product of
its letters' vectors, each rotated by its place; a text's vector is the sum of its trigrams'. Word
edges count as a letter. A language's prototype is the sum of its training texts' vectors, scaled
to equal length, and a text gets the language whose prototype has the largest cosine with it.

Prototypes are learned from at most about ``PER_LANGUAGE`` texts of each language, picked by a hash
of their id, so training costs the same on any corpus; every text is then compared.

Null texts and texts without a letter, and all texts if nothing was labelled, are ``und`` with score
0. Rows with a null language are not learned from. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise.llm.arrow_text import text_chunks
from clickwise.llm.pretokens import LETTER, character_classes

DIMENSIONS = 1024
PER_LANGUAGE = 4000
TRAINING_TASKS = 12
UNKNOWN = "und"
TABLE_CELLS = 2**24  # the largest table of texts and their trigrams, so 64 MB


@lru_cache(1)
def _folded_letters() -> np.ndarray:
    """The lower-case form of every letter, and 0 for all other code points."""
    lower = np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x110000)), np.int32)
    return np.where(character_classes() == LETTER, lower, 0)


@lru_cache(50_000)
def _letter(point: int) -> np.ndarray:
    return np.random.default_rng(point).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Trigrams found, a row of three code points each, and their counts by text.

    None if that table would be too large and several texts share it.
    """
    texts = len(offsets) - 1
    if not len(data):
        return np.empty((0, 3), np.int64), np.empty((texts, 0), np.float32)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lead = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    letters = _folded_letters()[points]
    alphabet, place = np.unique(letters[letters > 0]), np.zeros(0x110000, np.int64)
    place[alphabet] = np.arange(1, len(alphabet) + 1)
    # A word edge stands before, between and after all texts.
    text = np.repeat(np.arange(texts), np.diff(lead))
    row = np.zeros(len(letters) + texts + 1, np.int64)
    at = np.arange(len(letters)) + text + 1
    row[at] = place[letters]
    at = at[letters > 0]
    size = len(alphabet) + 1
    key = (row[at - 1] * size + row[at]) * size + row[at + 1]
    if size**3 <= 2**24:
        seen = np.zeros(size**3, bool)
        seen[key] = True
        found = np.flatnonzero(seen)
        number = np.zeros(size**3, np.int64)
        number[found] = np.arange(len(found))
        gram = number[key]
    else:
        found, gram = np.unique(key, return_inverse=True)
    if texts > 1 and texts * len(found) > TABLE_CELLS:
        return None
    counts = np.bincount(text[letters > 0] * len(found) + gram, minlength=texts * len(found))
    alphabet = np.append(0, alphabet)
    grams = np.stack([alphabet[found // size**2], alphabet[found // size % size], alphabet[found % size]], 1)
    return grams, counts.reshape(texts, len(found)).astype(np.float32)


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts' vectors at length one; a text without letters has only zeros."""
    table = _trigrams(data, offsets)
    if table is None:
        middle = len(offsets) // 2
        cut = offsets[middle]
        return np.concatenate((text_vectors(data[:cut], offsets[: middle + 1]), text_vectors(data[cut:], offsets[middle:] - cut)))
    grams, counts = table
    vectors = np.zeros((len(counts), DIMENSIONS), np.float32)
    points = np.unique(grams)
    letters = np.stack([_letter(int(p)) for p in points]) if len(points) else np.empty((0, DIMENSIONS), np.int8)
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    for start in range(0, len(grams), 4096):
        a, b, c = np.searchsorted(points, grams[start : start + 4096]).T
        vectors += counts[:, start : start + 4096] @ (first[a] * second[b] * letters[c]).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, key: str = "doc_id", per_language: int = PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Prototypes by language from (key, text, lang) rows, of which a bounded number is read."""
    labelled = labelled.where("lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / count)).otherwise(share)
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, data, texts in text_chunks(batches, "text"):
            vectors, langs = text_vectors(data, texts), np.array(rows.column("lang").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(sums, pa.string()), "total": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
        )

    sample = labelled.where(draw < share).select("text", "lang").repartition(TRAINING_TASKS)
    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(bundle, "lang string, total array<double>").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["total"])
    return {lang: (v / n).astype(np.float32) for lang, v in sorted(totals.items()) if (n := np.linalg.norm(v))}


def predict_languages(df: DataFrame, prototypes: dict[str, np.ndarray], keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype; ``text`` goes unless kept."""
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)], 1)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, texts in text_chunks(batches, "text"):
            cosines = text_vectors(data, texts) @ matrix
            best = np.where(cosines.any(axis=1), cosines[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
            rows = rows if keep_text else rows.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(names[best], pa.string()), pa.array(score)], names=[*rows.schema.names, "lang_pred", "score"]
            )

    rest = df.drop("lang_pred", "score")
    schema = StructType([f for f in rest.schema.fields if keep_text or f.name != "text"])
    return rest.mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double"))


def is_held_out(key: Column) -> Column:
    """A fixed quarter of all documents, by checksum of the id, that is never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def predicted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; those held out tell how good the predictions are."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    prototypes = learn_prototypes(documents.where(~held_out).select("doc_id", "text", "lang"))
    return predict_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), prototypes)
