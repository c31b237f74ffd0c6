"""Tests that message validation and projection exactly match the Python reference."""

import pytest

from tests.support import plain_python
from tests.support.builders import quote, make_record, make_df
from tests.support.plans import explain_string
from tests.support.texts import corrupted_messages, edge_case_messages
from tickdock.operators.messages import landed_messages, project_messages
from tickdock.vocabulary import KEYED_COLUMNS


def _collect_projected(spark, messages):
    records = make_df(spark, "number int, msg_value binary", enumerate(messages))
    return project_messages(records.repartition(2)).orderBy("number").collect()


def _generate_parser_limit_messages():
    """Generate valid and malformed JSON with deep nesting, long keys and duplicate nested keys."""
    long_key = "n" * 60_000
    nested = r'{"a":1,"b":{"c":-0,"c":"\u00e9\"]"},"\u0061":[2.50,{}]}'
    deep_values = ["[" * depth + nested + "]" * depth for depth in (0, 996, 998, 1200)]
    deep_values.append('{"k": ' * 1200 + "null" + " }" * 1200)
    well_formed = [
        *deep_values,
        *(
            f'{{"ask_price": {value}, "type": "a\\nb", "sequence": 1E2}}'
            for value in deep_values
        ),
        f'{{"{long_key}": [1], "bid_size": {{"{long_key}": 2}}}}',
        f'{{"time_exchange": {deep_values[-1]}}}',
    ]
    mutations = [
        ("{}]", "{},]"),
        ("{}]", "{}}"),
        (":1,", ":1 "),
        (":1,", ",1,"),
        ("2.50", "2."),
    ]
    mutated = [
        text.replace(old, new, 1) for text in well_formed for old, new in mutations
    ]
    return [
        text.encode()
        for text in [*well_formed, *mutated, *(f"{text} 1" for text in well_formed)]
    ]


@pytest.mark.parametrize(
    "messages",
    [
        edge_case_messages(),
        corrupted_messages(5000, seed=1),
        _generate_parser_limit_messages(),
    ],
    ids=["edges", "damaged", "oversized"],
)
def test_projection_matches_reference(spark, messages):
    for message, row in zip(messages, _collect_projected(spark, messages), strict=True):
        assert row.reason == plain_python.rejection_reason(message), message
        if row.reason is None:
            assert tuple(
                row[name] for name in KEYED_COLUMNS
            ) == plain_python.to_keyed_row(message)


def test_projection_handles_missing_null_and_empty_fields(spark):
    messages = [b"{}", b'{"ask_price":null,"type":null}', b'{"ask_price":"","type":""}']
    rows = [
        (row.row_key, row.ask_price, row.type)
        for row in _collect_projected(spark, messages)
    ]
    assert rows == [
        ("default_row_key", "", ""),
        ("default_row_key", "None", None),
        ("default_row_key", "", ""),
    ]


def test_filtered_plan_parses_once_without_python_udfs(spark, log):
    log.deliver(make_record(0, quote()))
    plan = explain_string(
        landed_messages(log.source.scan(spark)).filter("type = 'quote'")
    )
    assert plan.count("split(regexp_replace(") == 1
    assert "Python" not in plan
