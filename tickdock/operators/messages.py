"""Decode and validate messages, and project the valid ones to string columns.

A message is valid for landing if it is a strict JSON object whose ``time_exchange`` is missing or
a non-empty string and whose ``symbol_id`` and ``type`` are each missing, null or a string. For
duplicate JSON keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    try_element_at,
    when,
)

from tickdock.functions import json_tokens as tokens
from tickdock.functions.binding import bind
from tickdock.functions.deep_json import members_of, parse_oversized
from tickdock.functions.flat_json import extract_flat_members, is_flat
from tickdock.functions.strict_json import extract_members, parse_value_token
from tickdock.vocabulary import DEFAULT_ROW_KEY, KEY_FIELD, LABEL_FIELDS, PAYLOAD_FIELDS

NO_VALUE = "no_value"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
BAD_KEY = "bad_key"
BAD_TYPE = "bad_type"


def message_text(column: str = "msg_value") -> Column:
    """Decode a message as UTF-8. Invalid bytes become U+FFFD, and null stays null."""
    return make_valid_utf8(col(column).cast("string"))


def member(name: str) -> Column:
    """Return the token of a JSON member extracted by :func:`decode_messages`."""
    return col(f"_member_{name}")


# Cached because these expressions are slow to build and a stream needs them for every micro-batch.
@cache
def _decoded(column: str, names: tuple[str, ...]) -> Column:
    """Return ``_members`` and ``fault``, using ``_flat`` if it matched and a full parse if not."""

    def build_result(members: Column, error: Column) -> Column:
        return struct(members.alias("_members"), error.alias("fault"))

    def decode_oversized(top_level: Column) -> Column:
        def get_last_tokens(members: Column) -> Column:
            def find_last(name: Column) -> Column:
                return try_element_at(
                    F.filter(members, lambda m: m["name"] == name), lit(-1)
                )

            return transform(lit(list(names)).cast("array<string>"), find_last)["token"]

        error = when(top_level.isNull(), MALFORMED).when(
            top_level.startswith("["), NOT_OBJECT
        )
        return build_result(bind(members_of(top_level), get_last_tokens), error)

    def classify_message(members: Column) -> Column:
        return (
            when(members.isNotNull(), build_result(members, no_error))
            .when(col(column).isNull(), build_result(members, lit(NO_VALUE)))
            .when(
                parse_value_token(text).isNotNull(),
                build_result(members, lit(NOT_OBJECT)),
            )
            .otherwise(bind(parse_oversized(text), decode_oversized))
        )

    flat = col("_flat")
    text = message_text(column)
    no_error = lit(None).cast("string")
    return when(is_flat(flat), build_result(flat, no_error)).otherwise(
        bind(extract_members(text, names), classify_message)
    )


def decode_messages(
    records: DataFrame, names: Sequence[str] = (), column: str = "msg_value"
) -> DataFrame:
    """Parse each message once and make the members in ``names`` available to :func:`member`.

    Adds ``is_object`` and ``fault``, the reason a message is not a JSON object: ``no_value``,
    ``malformed`` or ``not_object``. All members of such a message are treated as missing.
    """
    matched = records.withColumn(
        "_flat", extract_flat_members(col(column).cast("string"), names)
    )
    decoded = matched.withColumn("_decoded", _decoded(column, tuple(names)))
    member_exprs = (
        f"nullif(_members[{i}], '') AS `_member_{name}`" for i, name in enumerate(names)
    )
    # The generator blocks predicate pushdown, which would otherwise repeat the parse.
    return decoded.select(*records.columns, inline(array("_decoded"))).selectExpr(
        *records.columns, "fault IS NULL AS is_object", "fault", *member_exprs
    )


def _rejection_reason() -> Column:
    key = member(KEY_FIELD)
    reason = when(~col("is_object"), col("fault"))
    reason = reason.when(
        ~tokens.is_string(key) | tokens.equals_string(key, ""), BAD_KEY
    )
    for label in map(member, LABEL_FIELDS):
        reason = reason.when(
            ~tokens.is_string(label) & ~tokens.is_null(label), BAD_TYPE
        )
    return reason


def _parse_label(token: Column) -> Column:
    return when(token.isNull(), "").otherwise(tokens.as_string(token))


@cache
def _build_projection(spelled: tuple[str, ...]) -> tuple[Column, ...]:
    key = member(KEY_FIELD)
    columns = (
        _rejection_reason().alias("reason"),
        coalesce(tokens.as_string(key), lit(DEFAULT_ROW_KEY)).alias("row_key"),
        key.isNotNull().alias("has_time"),
        *(_parse_label(member(name)).alias(name) for name in LABEL_FIELDS),
    )
    if spelled:
        columns += (
            tokens.tokens_to_text(array(*map(member, spelled))).alias("_texts"),
        )
    return columns


def project_messages(
    records: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    column: str = "msg_value",
) -> DataFrame:
    """Add the keyed table's columns and a rejection reason to each record.

    ``reason`` is null for a valid message. ``row_key`` is its exchange time, or the default key
    where ``has_time`` is false. ``symbol_id``, ``type`` and the other ``fields`` are strings.
    Pass only the required fields, as the parser skips the rest.
    """
    spelled = tuple(name for name in fields if name not in LABEL_FIELDS)
    decoded = decode_messages(records, [KEY_FIELD, *LABEL_FIELDS, *spelled], column)
    text_exprs = (
        f"coalesce(_texts[{i}], '') AS {name}" for i, name in enumerate(spelled)
    )
    projected = decoded.select(*records.columns, *_build_projection(spelled))
    return projected.selectExpr("*", *text_exprs).drop("_texts")


def landed_messages(
    records: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    column: str = "msg_value",
) -> DataFrame:
    """Return the records with valid messages, projected by :func:`project_messages`."""
    projected = project_messages(records, fields, column)
    return projected.filter(col("reason").isNull()).drop("reason")
