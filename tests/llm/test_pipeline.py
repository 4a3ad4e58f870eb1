"""Every stage of the corpus pipeline on small tables made up for the tests, with odd rows among them."""

import os

import pytest

import corpus_pipeline
from clickwise.llm.byte_bpe import decode_ids, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
LINES = [
    "The children went to the river in the morning and looked for stones under the old bridge.",
    "In the evening the teacher wrote a letter to the people of the village about the winter.",
    "A market is held in the square on the first day of the month, and it is full of noise.",
    "There was a garden behind the house, with a wall that kept the wind away from the trees.",
    "On the way to the mountain they met a man who had lost his hat and his dog in the snow.",
    "The kitchen window was open, so that the smell of bread could be noticed in the street.",
]


def _table(spark, texts):
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), 0.5) for i, text in texts], SCHEMA)


def _good(first, count=4):
    return "\n".join(LINES[(first + i) % len(LINES)] for i in range(count))


@pytest.fixture
def stages():
    return dict(corpus_pipeline.STAGES)


def _ids(df):
    assert df.columns == [column.split()[0] for column in SCHEMA.split(", ")]
    return sorted((row.doc_id for row in df.collect()), key=str)


def test_quality_rejects_rows_and_not_ids(spark, stages):
    texts = [(1, _good(0)), (1, _good(0)), (2, "too short"), (3, None), (4, ""), (None, _good(1)), (None, "# # #")]
    assert _ids(stages["quality rules"](spark, _table(spark, texts), "")) == [1, 1, None]


def test_language_rejects_what_has_no_letters(spark, stages):
    texts = [(1, _good(0)), (2, "12 34 56"), (3, None), (None, _good(1)), (None, "77"), (5, _good(2)), (5, _good(2))]
    assert _ids(stages["language"](spark, _table(spark, texts), "")) == [1, 5, 5, None]


def test_one_of_similar_texts_stays(spark, stages):
    texts = [(4, _good(0)), (3, _good(0) + " Then."), (9, _good(3, 2)), (9, _good(3, 2)), (None, _good(0)), (7, None), (8, "")]
    assert _ids(stages["similar texts"](spark, _table(spark, texts), "")) == [3, 7, 8, 9, None]


def test_texts_with_a_benchmark_passage_go(spark, stages, tmp_path):
    passage = "the benchmark asks how many boats can cross the lake before the storm comes from the north"
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, _good(0)), (2, f"{_good(1)} {passage.upper()} {_good(2)}"), (3, None), (None, _good(1))]
    assert _ids(stages["benchmark leaks"](spark, _table(spark, texts), str(tmp_path))) == [1, 3, None]


def test_tokens_give_the_texts_back(spark, stages):
    texts = {1: _good(0), 2: "", 3: "Ærø 你好\n\n"}
    encoded = stages["tokens"](spark, _table(spark, list(texts.items())), "")
    decoded = decode_ids(encoded, vocabulary_path()).collect()
    assert {row.doc_id: bytes(row.decoded).decode() for row in decoded} == texts


def test_every_stage_takes_an_empty_table(spark, stages, small_dir):
    assert os.path.exists(f"{small_dir}/benchmark.parquet")
    for name, stage in stages.items():
        assert stage(spark, _table(spark, [(1, "x")]).limit(0), small_dir).count() == 0, name
