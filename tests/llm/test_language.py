"""Tests for identifying languages and their proportions in synthetic and held-out documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.datasets import read_corpus
from tickdock.llm.language import LanguageModel
from tickdock.llm.mixtures import PhraseLikelihoods, select_mixtures
from tickdock.llm.reports import predicted_languages

SYLLABLES = {"aa": "ka ti mo ru ne", "bb": "sch ein ung ör te", "cc": "да ни ко ст ль"}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 300, seed), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    return LanguageModel.fit(
        labelled(spark, [*rows, (None, "aa"), ("123", "dd"), ("text", None)])
    )


def test_estimates_proportions_and_ignores_single_foreign_word(spark, model):
    texts = [
        f"{generate_text('aa', 100)} {generate_text('bb', 300)} {generate_text('cc', 600)}".upper(),
        f"{generate_text('aa', 200)} einung {generate_text('aa', 200)}",
        f"{generate_text('aa', 50_000)} {generate_text('bb', 150_000)}",
    ]
    mixed, monolingual, long_doc = (
        model.identify(documents(spark, enumerate(texts))).sort("doc_id").collect()
    )
    assert dict(mixed.languages) == pytest.approx(
        {"cc": 0.6, "bb": 0.3, "aa": 0.1}, abs=0.01
    )
    assert (mixed.lang_pred, mixed.score) == ("cc", pytest.approx(0.6, abs=0.01))
    assert (dict(monolingual.languages), monolingual.score) == (
        {"aa": 1.0},
        pytest.approx(1),
    )
    assert (long_doc.lang_pred, long_doc.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_unknown_language_text_counts_as_undetermined(spark, model):
    greek = "η γάτα κοιμάται στον κήπο " * 60
    chinese = "今天天气很好，我们去公园散步。" * 20
    texts = [
        greek,
        chinese,
        f"{generate_text('bb', 100)} {greek}",
        f"{generate_text('cc', 900)} {greek}",
    ]
    *unknown_rows, mostly_unknown, partly_unknown = model.identify(
        documents(spark, enumerate(texts))
    ).collect()
    for row in unknown_rows:
        assert row.lang_pred in SYLLABLES and row.score < 0.01
        assert row.languages[0] == ("und", pytest.approx(1))
    assert (mostly_unknown.lang_pred, mostly_unknown.score) == (
        "bb",
        pytest.approx(0.25, abs=0.01),
    )
    assert dict(partly_unknown.languages) == pytest.approx(
        {"cc": 0.75, "und": 0.25}, abs=0.01
    )


def test_edge_case_predictions_are_independent_of_partitioning(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 ½ 🙂 \u0301"), (2, "t"), (3, "te")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang")

    def predict(df):
        return model.identify(df).select("doc_id", "text", "lang_pred", "score")

    single_partition_rows = predict(docs.coalesce(1)).collect()
    assert_rows_equal(predict(docs.repartition(7)), single_partition_rows)
    assert len(single_partition_rows) == len(rows)
    for _, text, language, score in single_partition_rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in SYLLABLES and 0 < score <= 1)
            if has_letter
            else language == "und"
        )


def test_penalty_controls_second_language_and_ties_resolve_to_first():
    log_likelihoods = np.array(
        [[0.0] * 8 + [-6.0] * 2 + [0.0], [-6.0] * 8 + [0.0] * 2 + [0.0]]
    )
    likelihoods = PhraseLikelihoods.from_logarithms(log_likelihoods, np.array([10, 1]))
    lenient = select_mixtures(likelihoods, 1)
    strict = select_mixtures(likelihoods, 10)
    assert lenient.shares[:, 0] == pytest.approx([0.8, 0.2], abs=0.01)
    assert strict.shares.T.tolist() == [[1, 0], [1, 0]]
    assert strict.certainty[1] == 0.5


def test_handles_empty_input_and_training_data(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    predictions_df = LanguageModel.fit(labelled(spark, [])).identify(
        documents(spark, [(1, "words")])
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_rejects_oversized_model_before_counting(spark):
    with pytest.raises(ValueError):
        LanguageModel.fit(
            labelled(spark, [("a", language) for language in "abc"]), bucket_bits=24
        )


def test_predicts_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = dict(read_stored_rows(medium_data, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_label = when(col("doc_id").isin(held_out_ids), "xx").otherwise(
        col("lang")
    )
    docs = read_corpus(spark, medium_data, "documents").withColumn(
        "lang", corrupted_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert {row.lang_pred for row in predictions} == set(labels.values())
    num_correct = sum(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    )
    assert num_correct > 0.98 * len(held_out_ids)
