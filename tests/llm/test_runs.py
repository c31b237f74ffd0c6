"""Tests that an interrupted run resumes after its last completed stage, using synthetic data."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.llm.corpus import documents
from tests.support.comparing import assert_rows_equal
from tickdock.llm.runs import CorpusRun

ROWS = [(1, "one"), (2, "two"), (3, None)]


@pytest.fixture
def corpus(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "corpus/documents.parquet"))
    return str(tmp_path / "corpus")


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing(spark, docs, data_dir):
    return docs.filter(assert_true(col("doc_id") < 2, "stopped").isNull())


def test_resume_after_write_failure_reruns_only_failed_stage(spark, corpus, target):
    with pytest.raises(PySparkException, match="stopped"):
        CorpusRun(spark, corpus, target).through(
            [("a", make_filter_stage("doc_id < 3")), ("b", failing)]
        )

    resumed = CorpusRun(spark, corpus, target)
    assert_rows_equal(
        resumed.through([("a", failing), ("b", make_filter_stage("doc_id > 1"))]),
        [(2, "two")],
    )
    assert [(stage.name, stage.rows) for stage in resumed.finished()] == [
        ("a", 2),
        ("b", 1),
    ]
    assert_rows_equal(resumed.through([("a", failing)]), ROWS[:2])


def test_rejects_work_dir_with_different_stages_or_inputs(spark, corpus, target):
    run = CorpusRun(spark, corpus, target)
    assert run.through([("a", make_filter_stage("false"))]).columns == [
        "doc_id",
        "text",
    ]
    with pytest.raises(ValueError, match="other stages"):
        run.through([("b", make_filter_stage("true"))])

    documents(spark, ROWS).write.mode("append").parquet(f"{corpus}/documents.parquet")
    with pytest.raises(ValueError, match="other inputs"):
        run.through([("a", make_filter_stage("false"))])
