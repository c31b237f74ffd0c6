"""Tests that each pipeline stage drops or redacts the expected rows and preserves clean documents.

The documents, benchmark and credential are synthetic.
"""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.datasets import SCHEMAS
from tickdock.llm.stages import keep_clear_languages
from tickdock.session import materialize

BENCHMARK_ITEM = random_text(20, "item")
TEXTS = {
    1: random_text(300, "clean"),
    2: random_text(300, "copied"),
    3: random_text(300, "copied"),
    4: random_text(290, "copied"),
    5: f"{random_text(100, 5)} {BENCHMARK_ITEM}",
    6: f"{random_text(100, 6)} password=made-up-for-the-test end",
    7: "1234 5678",
    8: random_text(40_000, "long"),
}


def documents(spark, rows, lang="xx"):
    full_rows = [
        (doc_id, text, lang if doc_id != 1 else None, None, len(text or ""))
        for doc_id, text in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"])


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (None, None)], SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *TEXTS.items()]), "score", "ids", "start"
    )
    docs, before, affected_ids = (
        input_df,
        Counter([*EDGE_CASE_ROWS, *TEXTS.items()]),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        after = Counter(map(tuple, docs.select("doc_id", "text").collect()))
        affected_ids[name] = Counter(
            doc_id for doc_id, _ in (before - after).elements()
        )
        before = after
    assert affected_ids == {
        "language_id": Counter([-1, -2, -3, None, 7]),
        "near_duplicates": Counter([-5, 3, 4]),
        "decontamination": Counter([5]),
        "secret_scan": Counter([6]),
    }
    assert (6, f"{random_text(100, 6)} [SECRET] end") in before
    assert docs.filter(col("n_chars") != length("text")).isEmpty()

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert_rows_equal(
        pieces_df.filter("start = 0").select("doc_id", "doc_tokens"),
        [(doc_id, len(token_ids(text)) + 1) for doc_id, text in before],
    )


def test_drops_document_without_dominant_language(spark):
    text_by_lang = {
        "aa": "kati moru " * 50,
        "bb": "schein ung " * 50,
        "cc": "дани кост " * 50,
    }
    rows = [
        *((text, lang) for lang, text in text_by_lang.items()),
        ("".join(text_by_lang.values()), None),
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert_rows_equal(keep_clear_languages(spark, docs, ""), rows[:3])


def test_drops_document_in_script_absent_from_training_data(spark):
    rows = [
        (random_text(5000, 1), "xx"),
        (random_text(200, 2), None),
        ("η γάτα κοιμάται στον κήπο " * 9, None),
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert_rows_equal(keep_clear_languages(spark, docs, ""), rows[:2])


def test_drops_only_texts_without_letters_when_corpus_is_unlabelled(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)], lang=None)
    assert [row.doc_id for row in keep_clear_languages(spark, docs, "").collect()] == [
        1
    ]


def test_empty_corpus_produces_no_pieces(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
