"""Canonicalize JSON so that equivalent messages serialize to identical strings."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce

from tickdock.functions import deep_json
from tickdock.functions.workers import pickle_module_by_value

pickle_module_by_value(__name__)

_STRING_OR_OVERFLOW = re.compile(r'("(?:[^"\\]|\\.)*")|Infinity')


def _canonicalize_batch(texts: pa.Array) -> pa.Array:
    decode = json.JSONDecoder().decode
    encode = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), check_circular=False
    ).encode

    def canonicalize(text: str) -> str | None:
        try:
            serialized = encode(decode(text))
        except RecursionError:
            return None
        except ValueError:
            # Integers over Python's limit of several thousand digits must be parsed as floats.
            serialized = encode(json.loads(text, parse_int=float))
        if "Infinity" in serialized:
            return _STRING_OR_OVERFLOW.sub(
                lambda match: match[1] or "1e999", serialized
            )
        return serialized

    return pa.array(
        [text and canonicalize(text) for text in texts.to_pylist()], texts.type
    )


def canonical_json(text: Column) -> Column:
    """Compact valid JSON, sorting keys by code point and keeping a duplicate key's last value.

    Uses an Arrow UDF because ``to_json(parse_json(...))`` is no faster and does not round-trip: it
    rejects duplicate keys, sorts by UTF-16 code unit and converts very large numbers to strings.

    Input that exceeds Python's recursion limit is compacted but keeps its original key order.
    """
    return coalesce(
        arrow_udf(_canonicalize_batch, "string")(text), deep_json.compact(text)
    )
