"""Detect credentials in text using known patterns and entropy.

A run of hexadecimal, base32 or base64 characters is flagged if the Shannon entropy of any window
reaches the threshold for its character class and no allow list entry matches. The sliding window
detects keys inside low-entropy padding and avoids flagging long strings for their length alone.

The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    concat,
    exists,
    get,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from tickdock.functions.binding import bind
from tickdock.llm.support.columns import (
    null_to_empty,
    index_range,
    make_struct,
    with_struct_fields,
)
from tickdock.llm.support.spans import find_all, replace_spans

ENTROPY = "entropy"
PLACEHOLDER = "[SECRET]"

_ASCII_CODES = 128
_WINDOWS_PER_CHUNK = 256


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if capture ``group`` has at least ``least`` characters.

    ``cue`` is a cheaper prefilter regex found in every such match. Text without it is skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    cue: str | None = None

    def spans(self, text: Column) -> Column:
        """Return the leftmost non-overlapping matches that meet the minimum length."""
        matches = F.filter(
            find_all(text, self.pattern),
            lambda match: length(
                regexp_extract(match["text"], self.pattern, self.group)
            )
            >= self.least,
        )
        return (
            when(text.rlike(self.cue), matches).otherwise(array())
            if self.cue
            else matches
        )


@dataclass(frozen=True)
class CharacterClass:
    """ASCII ``characters`` with an entropy threshold in ``bits`` and a ``window`` under 128."""

    characters: str
    window: int
    bits: float

    @property
    def run(self) -> str:
        """The regex for a candidate string. The JVM tests listed characters faster than ranges."""
        alphabet = re.sub(
            f"[^{self.characters}]", "", "".join(map(chr, range(_ASCII_CODES)))
        )
        return f"[{re.escape(alphabet)}]{{{self.window},}}+"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=12,
        cue=r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Smallest alphabet first. Each threshold flags about 97% of random strings one window long.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=20, bits=2.9),
    CharacterClass("A-Z2-7", window=20, bits=3.35),
    CharacterClass("A-Za-z0-9+/_-", window=20, bits=3.7),
)

# Parts of a source code identifier: words that each contain a vowel, and an acronym or number.
_WORDS = r"(?:(?=[AEIOU]|[A-Z]?[a-z]*[aeiouy])[A-Z]?[a-z]++|[/_-])*+"
_ACRONYM = r"(?:[A-Z](?![a-z])|[0-9]){0,6}+"

# Known high-entropy false positives. An entry applies if it matches anywhere in a candidate.
ALLOW_LIST = (
    r"^[0-9+/_-]++$",  # numbers and dates
    r"^[A-Z+/_-]++$",  # uppercase words
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++[A-Z]{0,4}[0-9]{0,4}$",  # words and camel case identifiers
    f"^(?=.*[a-z]{{4}}){_WORDS}{_ACRONYM}{_WORDS}$",  # identifiers with short words or an acronym
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]*+)[0-9]*+(?:[+/_-]|$))++$",  # paths and slugs
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    r"(?i)abcdefgh|0123456789|1234567890",  # sequential characters
    r"(?i)example|sample|dummy|placeholder|changeme",
)


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of an ASCII string, in bits per character.

    With character counts c, the entropy is log2(window) - sum(c log2 c) / window. Each step changes
    only two counts, so the sum is updated incrementally. The counts are stored as a string with
    one character per ASCII code, which is far cheaper to update than an array.
    """
    terms = lit([0.0, *(count * math.log2(count) for count in range(1, window + 1))])

    def update_histogram(histogram: Column, code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            return make_struct(
                counts=overlay(histogram["counts"], char(count + delta), code + 1),
                sum=histogram["sum"] - get(terms, count) + get(terms, count + delta),
            )

        return bind(F.ascii(substring(histogram["counts"], code + 1, 1)), apply_delta)

    def min_window_sum(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            histogram = state["tally"]
            outgoing = get(codes, i - window)
            remaining = when(i < window, histogram).otherwise(
                update_histogram(histogram, outgoing, -1)
            )
            return bind(
                bind(
                    remaining,
                    lambda current: update_histogram(current, get(codes, i), 1),
                ),
                lambda updated: make_struct(
                    tally=updated,
                    least=F.least(
                        state["least"], when(i >= window - 1, updated["sum"])
                    ),
                ),
            )

        empty_histogram = make_struct(
            counts=repeat(char(lit(0)), _ASCII_CODES), sum=lit(0.0)
        )
        initial_state = make_struct(tally=empty_histogram, least=get(terms, window))
        return aggregate(index_range(size(codes)), initial_state, slide_window)["least"]

    codes = transform(split(candidate, ""), lambda character: F.ascii(character))
    return math.log2(window) - bind(codes, min_window_sum) / window


def _has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return whether any window of a string reaches its character class's entropy threshold.

    The string is split into overlapping chunks so that every window is fully contained in one. The
    search short-circuits on the first high-entropy chunk, skipping the rest of an embedded file.
    """
    chunk_size = _WINDOWS_PER_CHUNK + char_class.window - 1
    chunk_pattern = (
        f"(?=(.{{{char_class.window},{chunk_size}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    )
    return exists(
        regexp_extract_all(candidate, lit(chunk_pattern), 1),
        lambda chunk: max_window_entropy(chunk, char_class.window) >= char_class.bits,
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets. The allow list filters entropy findings, not pattern matches."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def _random_runs(self, text: Column, class_index: int) -> Column:
        """Return high-entropy spans for one class, skipping runs handled by an earlier class."""
        char_class = self.classes[class_index]
        exclusions = [
            *self.allow_list,
            *(f"^{prior.run}$" for prior in self.classes[:class_index]),
        ]
        exclude_pattern = "|".join(f"(?:{pattern})" for pattern in exclusions) or "^$"
        return F.filter(
            find_all(text, char_class.run),
            lambda run: ~run["text"].rlike(exclude_pattern)
            & _has_high_entropy(run["text"], char_class),
        )

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start`` and exclusive ``end``, in code points, of each finding.

        Findings are sorted by start, then by kind in pattern order, with entropy last. Findings of
        different kinds may overlap.
        """
        kinds = [
            *(pattern.kind for pattern in self.shapes),
            *[ENTROPY] * len(self.classes),
        ]
        findings = [
            *(pattern.spans(text) for pattern in self.shapes),
            *(
                self._random_runs(text, class_index)
                for class_index in range(len(self.classes))
            ),
        ]

        def tag_with_rank(rank: int) -> Column:
            return transform(
                findings[rank],
                lambda span: make_struct(
                    start=span["start"], rank=lit(rank), end=span["end"]
                ),
            )

        return transform(
            sort_array(concat(*map(tag_with_rank, range(len(findings))))),
            lambda span: make_struct(
                kind=get(lit(kinds), span["rank"]), start=span["start"], end=span["end"]
            ),
        )

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace a ``secrets`` column containing the :meth:`spans` of each text.

        Rows are scanned independently, so duplicate rows get the same spans and empty input gives
        empty output. Null or empty text has no spans.
        """
        return with_struct_fields(
            docs, make_struct(secrets=self.spans(null_to_empty(text_col)))
        )

    def redacted(self, text: Column, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each secret with a placeholder. Text without secrets is returned unchanged."""
        return bind(
            self.spans(null_to_empty(text)),
            lambda spans: replace_spans(text, spans, placeholder),
        )
