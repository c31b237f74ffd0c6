"""Tests for JSON canonicalization, shape extraction and member parsing."""

import json

import pytest
from pyspark.sql.functions import col

from tests.support.builders import quote, make_df
from tests.support.plain_python import INVALID, decode
from tests.support.texts import (
    FIELD_VALUES,
    INVALID_JSON,
    EDGE_CASE_OBJECTS,
    corrupted_messages,
)
from tickdock.functions.canonical_json import canonical_json
from tickdock.functions.deep_json import compact, may_exceed_parser
from tickdock.functions.flat_json import shape_of
from tickdock.functions.strict_json import array_elements, object_members


@pytest.fixture
def applied(spark):
    def apply(column_fn, texts):
        df = make_df(spark, "text string", zip(texts))
        return [row[0] for row in df.select(column_fn(col("text"))).collect()]

    return apply


def test_canonical_json_decodes_to_the_same_value(applied):
    texts = [*FIELD_VALUES, *EDGE_CASE_OBJECTS, r'"\ud800"']
    assert list(map(decode, applied(canonical_json, texts))) == list(
        map(json.loads, texts)
    )


def test_canonical_json_normalizes_whitespace_key_order_and_duplicate_keys(applied):
    texts = [
        '{"b": {"y": 1, "x": " "},\n"a": 0, "a": [2]}',
        '{"a":[2],"b":{"x":" ","y":1}}',
    ]
    assert applied(canonical_json, texts) == [texts[1], texts[1]]


def test_canonical_json_handles_integer_over_python_digit_limit(applied):
    assert applied(canonical_json, [f"[{'9' * 5000}]"]) == ["[1e999]"]


def test_canonical_json_sorts_keys_by_code_point(applied):
    [text] = applied(canonical_json, ['{"😀": 1, "\uff5e": 2, "a": 3, "B": 4}'])
    assert list(json.loads(text)) == ["B", "a", "\uff5e", "😀"]


def test_shape_preserves_validity_and_types(applied):
    def get_types(text):
        value = decode(text)
        return (
            {k: type(v) for k, v in value.items()}
            if isinstance(value, dict)
            else type(value)
        )

    texts = [
        *INVALID_JSON,
        *EDGE_CASE_OBJECTS,
        *(text.decode() for text in corrupted_messages(3000, seed=2)),
    ]
    assert list(map(get_types, applied(shape_of, texts))) == list(map(get_types, texts))


def test_quotes_differing_only_in_values_have_same_shape(applied):
    assert (
        len(
            set(
                applied(shape_of, [quote(1), quote(2, ask_price=77.25, symbol_id="BB")])
            )
        )
        == 1
    )


def test_members_and_elements_preserve_order_and_types(applied):
    members, non_object_result = applied(
        object_members, ['{"a": "1", "b": null, "a": 1}', "[1]"]
    )
    assert members == [("a", '"1"'), ("b", "null"), ("a", "1")]
    assert non_object_result is None
    arrays = applied(array_elements, ['[{"a": " "}, "x", 2]', "[1] x", "{}"])
    assert arrays == [['{"a":" "}', '"x"', "2"], None, None]


def test_parses_values_nested_beyond_parser_depth_limits(applied):
    deep, deeper = ("[" * depth + "]" * depth for depth in (1200, 10_100))
    assert applied(array_elements, [f'[ {deep}, "a\\n" ]']) == [[deep, '"a\n"']]
    assert applied(canonical_json, [f'{{"a": 1, "a": {deeper}}}']) == [
        f'{{"a":{deeper}}}'
    ]


def test_fallback_parser_accepts_same_inputs_as_python(applied):
    corrupted = (text.decode() for text in corrupted_messages(600, seed=3))
    texts = [*INVALID_JSON, *FIELD_VALUES, *EDGE_CASE_OBJECTS, *corrupted]
    for text, result in zip(texts, applied(compact, texts), strict=True):
        assert (result is None) == (decode(text) is INVALID), text
        assert decode(result) == decode(text), text


def test_long_shallow_text_does_not_trigger_fallback_parser(applied):
    texts = ['{"depth": [' + "[1, 2], " * 5000, '["' + "[" * 60_000 + '"', "[" * 2000]
    assert applied(may_exceed_parser, texts) == [False, False, True]
