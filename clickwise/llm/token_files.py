"""Token ids as flat binary files in document order, and their reader.

The documents are range-partitioned and sorted by id. Each task writes one shard:

* ``<shard>.ids``: all ids as little-endian unsigned integers, 16 bits wide if the vocabulary
  allows, else 32;
* ``<shard>.docs``: per document its id, then, after all of those, the offset at which its tokens
  start in the shard and the shard's end, all as 64-bit integers.

The driver sees one small row per shard. Its prefix sums over the shards' token counts give the
position of each shard in the whole corpus; ``shards.json`` lists them. A retried task writes under
a new name, and only the attempt that Spark accepted is listed. Readers map the files into memory.

Null and empty texts hold just the end token. Documents without an id come first and are read back
without one; repeated ids keep one entry per row.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrow_text import text_chunks
from clickwise.llm.byte_bpe import PieceEncoder
from clickwise.llm.shared_files import mapped, reader, writing
from clickwise.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
NO_ID = -(2**63)


@lru_cache(2)
def library_encoder(path: str) -> tuple[PieceEncoder, np.ndarray]:
    """The tokenizers library behind a cache of pieces, and how many bytes each id stands for.

    The library never merges across the pieces of its own split rule, so a text's ids are those of
    its pieces in order, and each distinct piece needs to be encoded once only.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(new: list[bytes]) -> Iterator[list[int]]:
        texts = [piece.decode() for piece in new]
        return (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)  # the vocabulary writes every byte as one character
    return PieceEncoder(encode), sizes


def write_token_files(df: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the tokens of (doc_id, text) rows, each closed by end_id, in ascending doc_id order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = library_encoder(tokenizer_path)
        kind = np.dtype("<u2" if max(len(sizes), end_id + 1) <= 2**16 else "<u4")
        shard, keys, counts = uuid.uuid4().hex, [], []
        with writing(folder, f"{shard}.ids") as out:
            for rows, data, texts in text_chunks(batches, "text"):
                ids, firsts = encoder(data, texts)
                out.write(np.insert(ids.astype(kind), firsts[1:], end_id).tobytes())
                keys.append(rows.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
                counts.append(np.diff(firsts) + 1)
        if not keys:
            return
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        with writing(folder, f"{shard}.docs") as out:
            out.write(np.concatenate((keys, [0], np.cumsum(counts))).astype("<i8").tobytes())
        row = {"shard": shard, "kind": kind.str, "first_id": int(keys[0]), "documents": len(keys), "tokens": int(counts.sum())}
        yield pa.RecordBatch.from_pylist([row])

    ordered = df.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    )
    shards = ordered.sortWithinPartitions("doc_id").mapInArrow(
        write, "shard string, kind string, first_id long, documents long, tokens long"
    )
    listed, start = [], 0
    for row in sorted(shards.collect(), key=lambda r: r.first_id):  # one row per partition
        listed.append(row.asDict() | {"start": start})
        start += row.tokens
    with writing(folder, "shards.json") as out:
        out.write(json.dumps(listed).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start in the whole corpus, n_tokens, and ids as 32-bit little-endian bytes."""
    with reader(folder, "shards.json") as content:
        shards = json.loads(content.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, docs = mapped(folder, f"{shard['shard']}.ids", shard["kind"]), mapped(folder, f"{shard['shard']}.docs", "<i8")
            keys, ends = docs[: shard["documents"]], docs[shard["documents"] :]
            first = 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + 1_000_000, side="right")) - 1)
                cut = ends[first : last + 1]
                bounds = ((cut - cut[0]) * 4).astype(np.int32)
                wide = ids[cut[0] : cut[-1]].astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[first:last], mask=keys[first:last] == NO_ID),
                        pa.array(shard["start"] + cut[:-1]),
                        pa.array(np.diff(cut)),
                        pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(bounds), pa.py_buffer(wide)]),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )
                first = last

    schema = "shard string, kind string, documents long, start long"
    rows = [(s["shard"], s["kind"], s["documents"], s["start"]) for s in shards]
    return spark.createDataFrame(rows, schema).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def written_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files on shared storage and report what the files hold."""
    folder = scratch_path(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, path)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
