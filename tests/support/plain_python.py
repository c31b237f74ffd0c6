"""Per-message Python reference implementation of the ingestion rules, for verifying the Spark code."""

from __future__ import annotations

import json

from tickdock.vocabulary import DEFAULT_ROW_KEY, KEY_FIELD, LABEL_FIELDS, PAYLOAD_FIELDS

INVALID = object()


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def decode(value: bytes | str | None) -> object:
    """Parse a message as strict JSON, returning ``INVALID`` if it is missing or malformed."""
    if value is None:
        return INVALID
    text = value.decode(errors="replace") if isinstance(value, bytes) else value
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return INVALID


def rejection_reason(value: bytes | str | None) -> str | None:
    """Return the reason a message is rejected, or None if it is valid."""
    if value is None:
        return "no_value"
    message = decode(value)
    if message is INVALID:
        return "malformed"
    if not isinstance(message, dict):
        return "not_object"
    key = message.get(KEY_FIELD, DEFAULT_ROW_KEY)
    if not isinstance(key, str) or not key:
        return "bad_key"
    if not all(isinstance(message.get(name), str | None) for name in LABEL_FIELDS):
        return "bad_type"
    return None


def _format_value(value: object) -> str:
    if isinstance(value, list | dict):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def to_keyed_row(value: bytes | str) -> tuple:
    """Convert a valid message to a keyed table row of eight string columns."""
    message = decode(value)
    fields = (
        (
            message.get(name, "")
            if name in LABEL_FIELDS
            else _format_value(message.get(name, ""))
        )
        for name in PAYLOAD_FIELDS
    )
    return (message.get(KEY_FIELD, DEFAULT_ROW_KEY), *fields)
