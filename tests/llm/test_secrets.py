"""Tests for pattern-based and entropy-based secret detection. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_single_native_scan,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.reports import secret_spans
from tickdock.llm.secrets import (
    ENTROPY,
    CharacterClass,
    SecretScanner,
    max_window_entropy,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
BASE32 = string.ascii_uppercase + "234567"
BASE64 = string.ascii_letters + string.digits + "+/"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(alphabet, size, seed):
    return "".join(random.Random(seed).choices(alphabet, k=size))


def find_high_entropy_secrets(spark, texts, scanner=SecretScanner()):
    rows = scanner.scan(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [r.text[s.start : s.end] for s in r.secrets if s.kind == ENTROPY] for r in rows
    ]


def test_pattern_spans_match_reference_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "Secret",
        "toKen",
        "=",
        ": ",
        '"',
        "AKIA",
        "0a1b2c3d",
        "0123456",
    ]
    fuzz_texts = [
        "".join(rng.choices([*parts, " ", "🙂", "\n"], k=size)) for size in range(200)
    ]
    nested_assignment = "token=secret: longvalue12345"
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*fuzz_texts, nested_assignment, "é 0123456789abcdef " * 20_000]),
    ]
    scanned = (
        SecretScanner()
        .scan(with_conflicting_columns(documents(spark, rows), "secrets"))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in scanned) == Counter(rows)
    for row in scanned:
        assert [tuple(s) for s in row.secrets if s.kind != ENTROPY] == reference_spans(
            row.text
        )
    assert {span.kind for row in scanned for span in row.secrets} >= BASE_RULES.keys()


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    texts = [
        random_key(BASE64[: 1 + size % 64], 12 + size, size) for size in range(100)
    ]
    docs = documents(spark, enumerate(texts))
    for text, max_entropy in docs.select(
        "text", max_window_entropy(col("text"), 12)
    ).collect():
        windows = (text[i : i + 12] for i in range(len(text) - 11))
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-9)


@pytest.mark.parametrize("alphabet", ["0123456789ABCDEF", BASE32, BASE64])
def test_detects_random_keys_in_each_character_class(spark, alphabet):
    keys = [random_key(alphabet, 32, seed) for seed in range(200)]
    detected = find_high_entropy_secrets(spark, [f"é, use {key} here" for key in keys])
    assert sum(spans == [key] for spans, key in zip(detected, keys)) >= 196


def test_detects_key_inside_low_entropy_padding(spark):
    padded = "z" * 300 + random_key(BASE64, 24, 1) + "z" * 300
    assert find_high_entropy_secrets(spark, [padded, "z1" * 300]) == [[padded], []]


def test_detects_single_high_entropy_window_at_any_offset(spark):
    scanner = SecretScanner(
        classes=[CharacterClass("g-z", window=8, bits=2.99)], allow_list=()
    )
    texts = ["g" * offset + "ghijklmn" + "n" * (520 - offset) for offset in range(521)]
    below_threshold = "g" * 300 + "hijkl" + "n" * 300
    assert find_high_entropy_secrets(spark, [*texts, below_threshold], scanner) == [
        *([text] for text in texts),
        [],
    ]


def test_allow_list_suppresses_false_positives(spark):
    false_positives = [
        "8f14e45f-ceea-467f-a0b9-3c6d1e7b25d8",
        "sha256-" + random_key(BASE64, 43, 1),
        "quickBrownFoxJumpsOverLazyDog2",
        "SimpleHTTPRequestHandler",
        "columnNameOfCorruptRecord",
        "isUTF8BinaryCollation",
        "org/blog/2024/quick-brown-fox-jumps",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        random_key(BASE64, 30, 2) + "EXAMPLE",
    ]
    assert all(
        find_high_entropy_secrets(spark, false_positives, SecretScanner(allow_list=()))
    )
    assert not any(find_high_entropy_secrets(spark, false_positives))


def test_redaction_replaces_overlapping_findings_once(spark):
    texts = [
        f"🙂 token={random_key('0123456789abcdef', 40, 1)} and {random_key(BASE64, 40, 1)}."
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    redacted = docs.select("doc_id", SecretScanner().redacted(col("text")))
    assert_rows_equal(redacted, [*EDGE_CASE_ROWS, (0, "🙂 [SECRET] and [SECRET].")])
    assert SecretScanner().scan(documents(spark, [])).collect() == []


def test_redaction_preserves_surrounding_characters_in_long_text(spark):
    gaps = [
        random_key("xé🙂\n ", 1 + size, size) for size in (*range(300), 255, 511, 5000)
    ]
    texts = ["0123456789abcdef".join(gaps), "🙂" * 240 + "0123456789abcdef"]
    redacted = documents(spark, enumerate(texts)).select(
        SecretScanner().redacted(col("text"))
    )
    assert_rows_equal(redacted, [("[SECRET]".join(gaps),), ("🙂" * 240 + "[SECRET]",)])


def test_report_uses_single_native_scan_and_summarizes_pattern_spans(
    spark, medium_data
):
    def summarize(text):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_RULES)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    report = secret_spans(spark, medium_data)
    assert_single_native_scan(report)
    rows = read_stored_rows(medium_data, "documents", "doc_id", "text")
    assert_rows_equal(
        report.drop("spans"), [(doc_id, *summarize(text)) for doc_id, text in rows]
    )
