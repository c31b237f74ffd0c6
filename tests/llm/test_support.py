"""Tests that the word, tokenization and span helpers match Python reference implementations."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import token_ids, tokenizer_path
from tickdock.llm.support.arrays import rebatch_by_key
from tickdock.llm.support.spans import find_all, replace_spans
from tickdock.llm.support.tokenizing import load_encoder
from tickdock.llm.support.words import WordIndex, build_byte_class_table


@pytest.fixture(scope="module")
def encode():
    return load_encoder(Path(tokenizer_path()).read_text())


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\0🙂", max_size=40), min_size=1, max_size=6))
def test_word_index_splits_and_hashes_words_consistently(texts):
    index = WordIndex(pa.array(["skipped", *texts])[1:], build_byte_class_table(rb"\S"))
    expected = [word for text in texts for word in text.encode().split()]
    assert index.spelled().to_pylist() == expected
    assert index.counts.tolist() == [len(text.split()) for text in texts]
    hashes = index.hash_runs(np.arange(len(expected)), 1).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from(["'s", "  ", "\n\n", " the", "<|endoftext|>", "12"])
    )
)
def test_fast_encoder_matches_reference_tokenizer(encode, parts):
    assert encode("".join(parts)).tolist() == token_ids("".join(parts))


@pytest.mark.parametrize("special_as_text", [False, True])
def test_literal_special_token_does_not_need_fallback_encoder(
    monkeypatch, special_as_text
):
    text = "<|endoftext|>one  <|endoftext|><|endoftext|>'s two<|endoftext <|endoftext|>"
    reference = Tokenizer.from_file(tokenizer_path())
    reference.encode_special_tokens = special_as_text
    monkeypatch.delattr("tickdock.llm.support.tokenizing.Tokenizer")
    encode = load_encoder(Path(tokenizer_path()).read_text(), special_as_text)
    assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_encodes_whitespace_run_exceeding_fast_encoder_limit(encode):
    text = " " * 1_100_000 + "end"
    assert encode(text).tolist() == token_ids(text)


def test_other_tokenizer_types_are_used_unchanged():
    encode = load_encoder(Path(tokenizer_path("word_bpe_49k.json")).read_text())
    assert encode("Some  Words").tolist() == token_ids(
        "Some  Words", "word_bpe_49k.json"
    )


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    assert [b["k"].to_pylist() for b in rebatch_by_key(batches, "k")] == [
        [1] * 3,
        [2, 2, 2, 3],
        [4],
    ]


def test_match_offsets_are_in_code_points(spark):
    rng = random.Random(1)
    texts = [
        "",
        "a",
        "b",
        *("".join(rng.choices("aab🙂\n", k=n)) for n in range(0, 400, 9)),
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, spans in df.select("text", find_all(col("text"), "a+")).collect():
        assert list(map(tuple, spans)) == [
            (*m.span(), m[0]) for m in re.finditer("a+", text)
        ]


def test_replaces_overlapping_spans_once_and_adjacent_spans_separately(spark):
    cases = [
        ("0123456789", [(5, 7), (1, 4), (2, 3), (3, 6)], "0_789"),
        ("🙂é234", [(0, 1), (1, 2), (4, 5)], "__23_"),
        ("whole", [(0, 5), (0, 5)], "_"),
        ("none", [], "none"),
        (None, [], None),
    ]
    df = spark.createDataFrame(
        cases, "t string, s array<struct<start:int,end:int>>, e string"
    )
    for replaced, expected in df.select(replace_spans(df.t, df.s, "_"), "e").collect():
        assert replaced == expected
