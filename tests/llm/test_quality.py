"""Tests that quality metrics match a Python reference and that the rules flag low-quality text."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_single_native_scan,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    words,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.quality import QualityRule, apply_quality_rules
from tickdock.llm.reports import quality_verdicts

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("ab#🙂  \n\n\r\x85", k=size)) for size in range(150)
    ]
    # Use enough trigrams to cause hash collisions.
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(fuzz_texts),
        (900, random_text(200_000, 1)),
        (901, "la " * 50_000),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "N_WORDS", "kept")
    )
    assert_rows_equal(
        result_df.select("doc_id", *BASE_METRICS),
        [(n, *reference_counts(text)) for n, text in rows],
    )
    assert "with.dot" in result_df.columns


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [
        f"of the {random_text(3, n)} and {random_text(3, -n - 1)}" for n in range(10)
    ]
    clean = "\n".join(lines)
    violations = {
        "too_short": lines[0],
        "repetitive": " ".join(lines[:5] * 2),
        "word_length": " the ".join(word * 4 for word in words(40, 1)),
        "symbols": clean.replace(" and ", "## and "),
        "few_letters": f"{clean} {' '.join(map(str, range(100, 130)))}",
        "shouting": clean.upper(),
        "few_stop_words": random_text(80, 1),
        "repeated_lines": clean + "\nmenu" * 7,
        "bullet_lines": "\n".join(f"•{line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    result_df = apply_quality_rules(
        documents(spark, enumerate([clean, *violations.values()]))
    ).orderBy("doc_id")
    verdicts = [(row.broken_rules, row.kept) for row in result_df.collect()]
    assert verdicts == [([], True), *(([name], False) for name in violations)]


def test_custom_rule_accepts_boundary_values_and_zero_denominator(spark):
    rules = [QualityRule("odd", "n_symbols", per="n_words", least=0.25, most=0.5)]
    docs = documents(spark, enumerate(["a b c d #", "a b c #", "a #", "#", None]))
    valid_df = apply_quality_rules(docs, rules).filter("kept")
    assert sorted(row.doc_id for row in valid_df.collect()) == [1, 2, 4]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_report_uses_single_native_scan_and_matches_labels(spark, medium_data):
    verdicts = quality_verdicts(spark, medium_data)
    assert_single_native_scan(verdicts)
    rows = read_stored_rows(medium_data, "documents", "doc_id", "text")
    expected_counts = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_rows_equal(
        verdicts.select("doc_id", *BASE_METRICS, "base_failed"),
        [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected_counts],
    )
    predictions = dict(
        verdicts.filter(col("n_words") >= 50).select("doc_id", "kept").collect()
    )
    labels = dict(read_stored_rows(medium_data, "labels", "doc_id", "quality"))
    matches = [
        predictions[doc_id] == labels[doc_id]
        for doc_id in predictions.keys() & labels.keys()
    ]
    assert sum(matches) > 0.98 * len(matches)
