"""Ranked search of many queries over all texts, term by term with a limited set of accumulators.

Every text chunk is inverted for the query terms alone. Each query then takes its terms from rare to
frequent and adds what they give to accumulators, one per text met. As soon as the terms left could not
lift a new text to the present k-th best score, no accumulator is opened any more; those that exist
are brought up to date exactly. The k-th best score of the chunks that a task has already searched
counts too, so most chunks open few accumulators. Tasks return their k best texts of each query.

Scores are integers: a term weighs more the fewer texts hold it, and counts less the longer the text.
Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z taken as a-z.

Queries are searched in blocks of bounded size, each with its own passes over the texts. Null and empty
texts hold no terms and are never found; a query without terms finds nothing. Texts without an id
count for the statistics but are not ranked. Repeated rows of texts are ranked one by one; of queries
with the same id, the terms are put together. Equal scores are ordered by id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import text_chunks
from clickwise.llm.word_hashes import hash_words
from clickwise.session import materialize

BEST = 10
BLOCK_TERMS = 200_000  # query terms, with repeats over queries, that are searched together
LENGTH_SHARE = 90  # percent of the length norm that depends on the text's length
# Bytes that belong to terms; all others are read as spaces.
TERM_BYTES = np.array([c if c >= 128 or chr(c).isalnum() else 0x20 for c in range(256)], np.uint8)
HITS = "item_id long, doc_id long, score long"


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and the offset of each text's first one."""
    return hash_words(TERM_BYTES[data], offsets)


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term) for every distinct term of each query (item_id, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, texts in text_chunks(batches, "text"):
            terms, firsts = term_hashes(data, texts)
            ids = rows.column("item_id").take(pa.array(np.repeat(np.arange(len(rows)), np.diff(firsts))))
            yield pa.RecordBatch.from_arrays([ids, pa.array(terms.view(np.int64))], names=["item_id", "term"])

    return queries.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(read, "item_id long, term long").distinct()


@dataclass
class QueryBlock:
    """Queries that are searched together, and what weighs their terms."""

    vocabulary: np.ndarray  # sorted distinct terms
    queries: dict[int | None, np.ndarray]  # places of each query's terms in the vocabulary
    weights: np.ndarray | None = None
    texts: int = 0
    terms: int = 0

    def postings(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(term, text) sorted by both, with a row for every occurrence, and the number of terms of each text."""
        found, firsts = term_hashes(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        place = np.searchsorted(self.vocabulary, found)
        place[place == len(self.vocabulary)] = 0
        hit = self.vocabulary[place] == found if len(self.vocabulary) else np.zeros(len(found), bool)
        key = np.sort(place[hit] * (len(offsets) - 1) + text[hit])
        return key // max(len(offsets) - 1, 1), key % max(len(offsets) - 1, 1), np.diff(firsts)


def with_weights(block: QueryBlock, documents: DataFrame) -> QueryBlock:
    """Count all texts, all their terms and the texts that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, terms = np.zeros(len(block.vocabulary), np.int64), 0, 0
        for _, data, offsets in text_chunks(batches, "text"):
            term, text, lengths = block.postings(data, offsets)
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            held += np.bincount(term[new], minlength=len(held))
            texts, terms = texts + int((lengths > 0).sum()), terms + int(lengths.sum())
        places = np.flatnonzero(held)
        values = np.concatenate((held[places], [texts, terms]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((places, [-1, -2]))), pa.array(values)], names=["place", "n"])

    counts = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = {row["place"]: row["n"] for row in counts.collect()}  # a row for each query term at most
    texts, terms = found.get(-1, 0), found.get(-2, 0)
    weights = [floor(1000 * log((2 * texts + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(block.vocabulary))]
    return QueryBlock(block.vocabulary, block.queries, np.array(weights, np.int64), texts, terms)


def best_of(scores: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """Places of the highest scores, equal ones by smallest id."""
    if len(scores) > best:
        least = np.partition(scores, len(scores) - best)[len(scores) - best]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:best]]


def accumulate(
    postings: list[tuple[np.ndarray, np.ndarray]], texts: int, best: int, to_beat: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The texts that may be among the best and their exact scores.

    Each term gives (texts that hold it, what it adds to them), rarest term first. ``to_beat`` is a
    score that ``best`` other texts have reached.
    """
    highest = [int(gain.max()) if len(gain) else 0 for _, gain in postings]
    left = np.append(np.cumsum(highest[::-1])[::-1], 0)
    scores, opened, survivors = np.zeros(texts, np.int64), np.zeros(texts, bool), None
    for i, (holders, gain) in enumerate(postings):
        if survivors is None:
            reached = to_beat
            if i and left[i] > to_beat and opened.sum() >= best:
                partial = scores[opened]
                reached = max(to_beat, int(np.partition(partial, len(partial) - best)[len(partial) - best]))
            if left[i] < reached:
                survivors = np.flatnonzero(opened)
        if survivors is None:
            scores[holders] += gain
            opened[holders] = True
        elif len(survivors):
            place = np.minimum(np.searchsorted(holders, survivors), max(len(holders) - 1, 0))
            held = holders[place] == survivors if len(holders) else np.zeros(len(survivors), bool)
            scores[survivors[held]] += gain[place[held]]
    found = np.flatnonzero(opened) if survivors is None else survivors
    return found, scores[found]


def search_block(block: QueryBlock, documents: DataFrame, best: int) -> DataFrame:
    """The best texts that each task finds for each query."""
    rare_first = {item: terms[np.argsort(-block.weights[terms], kind="stable")] for item, terms in block.queries.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in rare_first}  # scores and ids
        for rows, data, offsets in text_chunks(batches, "text"):
            ids = rows.column("doc_id").to_numpy()
            term, text, lengths = block.postings(data, offsets)
            first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))[: len(term)])
            times = np.diff(np.append(first, len(term)))
            term, text = term[first], text[first]
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * block.texts // max(block.terms, 1)
            gain = block.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[text]))
            spans = np.searchsorted(term, np.arange(len(block.vocabulary) + 1))
            for item, places in rare_first.items():
                lists = [(text[spans[p] : spans[p + 1]], gain[spans[p] : spans[p + 1]]) for p in places if spans[p] < spans[p + 1]]
                scores, names = kept[item]
                found, new = accumulate(lists, len(ids), best, int(scores[-1]) if len(scores) == best else 0)
                found, new = found[new > 0], new[new > 0]
                scores, names = np.concatenate((scores, new)), np.concatenate((names, ids[found]))
                top = best_of(scores, names, best)
                kept[item] = scores[top], names[top]
        for item, (scores, names) in kept.items():
            if len(scores):
                columns = [pa.array([item] * len(scores), pa.int64()), pa.array(names), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    ranked = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ranked.mapInArrow(search, HITS)


def query_blocks(queries: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[QueryBlock]:
    """The queries in blocks of about so many terms, read one block at a time."""
    terms = materialize(query_terms(queries))
    blocks = max(-(-terms.count() // block_terms), 1)
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    for i in range(blocks):
        rows = terms.where(number == i).toPandas()
        hashes = rows["term"].to_numpy(np.int64).view(np.uint64)
        vocabulary, place = np.unique(hashes, return_inverse=True)
        items = [None if item != item or item is None else int(item) for item in rows["item_id"]]
        found: dict[int | None, list[int]] = {}
        for item, p in zip(items, place.tolist()):
            found.setdefault(item, []).append(p)
        yield QueryBlock(vocabulary, {item: np.array(p) for item, p in found.items()})


def search_texts(documents: DataFrame, queries: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the best texts (doc_id, text) for each query (item_id, text)."""
    found = [search_block(with_weights(block, documents), documents, best) for block in query_blocks(queries, block_terms)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def found_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_texts(documents, benchmark)
