"""The quick way through *flat* JSON objects, which nearly all messages are.

A flat object holds only numbers, literals and ASCII strings without escapes, and has at most one
space after each colon and comma. That is a regular language, so one pattern checks a message and
captures its members, inside generated code and without setting up a parser. Texts that the pattern
does not accept go to :mod:`tickdock.functions.strict_json`, whose tokens mean the same.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, split, try_element_at

# Java looks listed characters up in a table; a negated class makes the pattern far slower.
_UNESCAPED = re.sub(
    r'["\\]', "", string.ascii_letters + string.digits + string.punctuation + " "
)
_TEXT = f"[{re.escape(_UNESCAPED)}]*"
_INTEGER = r"-?(?:0|[1-9]\d*)"
_FRACTION_AND_EXPONENT = r"(?:\.\d+)?(?:[eE][-+]?\d+)?"
_LITERAL = "true|false|null"
_SEPARATOR = "\x1f"


def extract_flat_members(text: Column, names: Sequence[str]) -> Column:
    """Return the tokens of the named members, if :func:`is_flat`; a missing one is the empty text.

    A group that matches twice keeps its last match, so of a repeated name the last value counts.
    """
    value = f'"{_TEXT}"|{_INTEGER}{_FRACTION_AND_EXPONENT}|{_LITERAL}'
    named = "".join(f'{re.escape(name)}": ?({value})|' for name in names)
    flat = rf'\{{(?:"(?:{named}{_TEXT}": ?(?:{value}))(?:, ?(?=")|(?=\}})))*+(\}})\z'
    groups = _SEPARATOR.join(f"${number + 1}" for number in range(len(names) + 1))
    return split(regexp_replace(text, rf"(?s)\A(?:{flat}|.*)", groups), _SEPARATOR)


def is_flat(members: Column) -> Column:
    """Tell whether :func:`flat_members` got as far as the closing brace at the end of its text."""
    return try_element_at(members, lit(-1)) == "}"


def shape_of(text: Column) -> Column:
    """Replace each flat value by a fixed one of its type: ``"10"``, ``10``, ``1.0`` or ``1e0``.

    The result is as valid as the text and has the same names and types, but many texts share it.
    Whatever follows the first member that is not flat stays as it is.
    """
    name = f'[{{,] ?"{_TEXT}": ?'
    value = f'(?:("){_TEXT}"|{_INTEGER}(?=([.eE]?)){_FRACTION_AND_EXPONENT})(?=[,}}])'
    return regexp_replace(
        text, rf"\G((?:{name}(?:{_LITERAL}))*+{name}){value}", r"$1$2\1$3\0$2"
    )
