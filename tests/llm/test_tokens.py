"""Tokens, chats and archives: exact round trips and comparison with the public libraries."""

import base64
import hashlib
import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwise.llm import byte_bpe, chat, shared_files, token_files, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts made up to hit every kind of cut: contractions, runs of white space, other scripts, long runs.
TEXTS = [
    None, "", " ", "it's we'll  they've 'so'\n\n  end ", "!!'s a'sb 'rex", "中文　字 1２3 é\x1c\x85", "x" * 3000,
    "\t\n tab", "same text", "same text", "<|endoftext|>", "😀 ok'", "'",
]


def _rows(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = byte_bpe.vocabulary_path()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    odd = _rows(spark).withColumn("offsets", F.lit("a clashing name"))
    rows = byte_bpe.decode_ids(byte_bpe.encode_text(odd, path), path).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in rows} == {
        i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)
    }
    assert byte_bpe.encode_text(odd.limit(0), path).count() == 0


def test_token_files_read_back_in_document_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    token_files.write_token_files(_rows(spark), str(tmp_path), path)
    rows = token_files.read_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert zlib.crc32(bytes(rows[0].ids)) == zlib.crc32(b"\x02\0\0\0")


def test_chats_come_back_and_only_answers_bear_loss(spark):
    # Made-up turns; some forge control strings, one has no role and one no text.
    turns = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant no"), (1, 1, "assistant", " <|im_sep|> <\\| \n"), (1, 2, "assistant", "again é"),
        (2, 0, None, "a"), (2, 1, "assistant", None),
    ]
    rows = chat.summarise(
        chat.format_conversations(
            spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
            os.path.join(os.environ["TOKENIZER_DIR"], chat.VOCABULARY),
        )
    ).collect()
    for row in rows:
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        told = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(told.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert len(rows) == 2


def test_archives_are_found_through_their_index(spark, tmp_path):
    pages = [(1, "http://b.org/x y", "same"), (2, "http://a.org/", "same"), (3, None, None), (4, "http://a.org/\n", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path))
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert rows == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "response", None), 4: (2, "response", None)}
    for page_id, key in [(r.page_id, r.key) for r in df.select("page_id", warc.capture_key(F.col("url")).alias("key")).collect()]:
        assert [h["WARC-Record-ID"] for h, _ in warc.look_up(str(tmp_path), key)] == [f"<urn:page:{page_id}>"]
    assert warc.look_up(str(tmp_path), "org,c)/") == []


def test_archives_equal_a_plain_count_of_payloads(spark, tmp_path):
    texts = [None, "", "a", "é" * 3000, "<p>x</p>"]
    pages = [(i, f"http://h{i % 7}.org/{i % 50}", texts[i * i % 5] if i % 3 else f"own {i}") for i in range(2500)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    warc.write_archives(df, str(tmp_path), least_bytes=1)
    kept = {html: page_id for page_id, _, html in pages if html}
    expected = set()
    for page_id, url, html in pages:
        payload, original = (html or "").encode(), kept.get(html, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind, refers = ("response", None) if original == page_id else ("revisit", original)
        expected.add((page_id, url, len(payload), digest, kind, refers))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(rows) == len(pages) and {tuple(row) for row in rows} == expected
    assert len(warc.look_up(str(tmp_path), "org,h3)/3")) == sum(url == "http://h3.org/3" for _, url, _ in pages)


def test_empty_table_makes_an_empty_archive(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 0 and warc.look_up(str(tmp_path), "org,a)/") == []


def test_storage_schemes_are_those_of_spark():
    uris = ["s3a://bucket/a", "s3n://bucket/a", "hdfs://name:8020/a", "gs://bucket/a", "/mnt/a"]
    assert [shared_files.arrow_uri(uri) for uri in uris] == ["s3://bucket/a", "s3://bucket/a", *uris[2:]]
    for local in ("/mnt/a", "file:/mnt/a", "file:///mnt/a"):
        assert shared_files.file_system(local)[1] == "/mnt/a"
