"""Filter documents by threshold rules on their length, symbols, stop words and lines.

The rules compile to a single projection of built-in functions, with no shuffle or Python UDFs.
The default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from tickdock.functions.binding import bind
from tickdock.llm.support.columns import (
    null_to_empty,
    index_range,
    make_struct,
    total,
    with_struct_fields,
)

REPEAT_WINDOW = 3

_NOT_BLANK = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦●]"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*+$"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for was on as by are this at from".split(),
    *"der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
    *"de la que el en y los del se las por un para con no una su al lo es".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a text statistic or, with ``per``, on the ratio of two statistics."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, stats: Column) -> Column:
        """Return whether the statistics violate the rule. A zero denominator never does."""
        value = stats[self.count]
        if self.per:
            value = try_divide(value, stats[self.per])
        out_of_bounds = (value < lit(self.least)) | (value > lit(self.most))
        return coalesce(out_of_bounds, lit(False))


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", per="n_words", most=0.5)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_letters", "n_letterless_words", per="n_words", most=0.2),
    QualityRule("shouting", "n_capitals", per="word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.06),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _values_with_duplicate_keys(keys: Column, values: Column) -> Column:
    """Return the values whose key occurs more than once. The input must be sorted by key."""

    def is_duplicate(keys: Column, i: Column) -> Column:
        return (get(keys, i) == get(keys, i - 1)) | (get(keys, i) == get(keys, i + 1))

    return bind(
        keys,
        lambda bound_keys: F.filter(values, lambda _, i: is_duplicate(bound_keys, i)),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the start indices of the word n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram's hash (high bits) and
    index (low bits) are packed into one bigint and sorted first. Only n-grams that share a hash
    are then compared word by word.
    """

    def ngram_at(i: Column) -> list[Column]:
        return [get(words, i + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_index(i: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(i)).cast("bigint"), 32) + i

    def resolve_ngram(packed: Column) -> Column:
        i = packed.bitwiseAND(2**32 - 1).cast("int")
        return make_struct(words=concat_ws(" ", *ngram_at(i)), at=i)

    candidates = bind(
        sort_array(
            transform(index_range(size(words) - REPEAT_WINDOW + 1), pack_hash_and_index)
        ),
        lambda packed: _values_with_duplicate_keys(
            transform(packed, lambda n: shiftright(n, 32)), packed
        ),
    )
    return bind(
        sort_array(transform(candidates, resolve_ngram)),
        lambda ngrams: _values_with_duplicate_keys(ngrams["words"], ngrams["at"]),
    )


def _count_covered_words(window_starts: Column) -> Column:
    """Count the words covered by at least one window."""

    def count_new_words(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )

    return total(bind(sort_array(window_starts), count_new_words))


def compute_text_stats(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of all the text statistics that a rule can reference.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams that
    occur more than once, including the first occurrence.
    """
    stop_list = sorted(set(stop_words))

    def filter_matching(texts: Column, pattern: str) -> Column:
        return F.filter(texts, lambda part: part.rlike(pattern))

    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": size(words) - size(filter_matching(words, r"\p{L}")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(stop_list))
            ),
            "n_repeat_words": _count_covered_words(
                bind(words, _repeated_window_starts)
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(filter_matching(lines, _BULLET_LINE)),
            "n_ellipsis_lines": size(filter_matching(lines, _ELLIPSIS_LINE)),
        }
        return make_struct(
            **{name: value.cast("bigint") for name, value in stats.items()}
        )

    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    return bind(
        make_struct(words=words, lines=filter_matching(split(text, "\n"), _NOT_BLANK)),
        build_stats,
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the :func:`compute_text_stats` columns, ``broken_rules`` and ``kept``.

    ``broken_rules`` lists the names of the violated rules, and ``kept`` is true if there are none.
    Rows are evaluated independently, so duplicate rows get the same result and empty input gives
    empty output. Null text is treated as empty. Existing columns with the same names are replaced.
    """
    stats = compute_text_stats(null_to_empty(text_col), stop_words)
    stat_names = docs.select(stats).schema[0].dataType.fieldNames()

    def evaluate_rules(bound_stats: Column) -> Column:
        checks = (when(rule.broken(bound_stats), rule.name) for rule in rules)
        violations = array_compact(array(*checks).cast("array<string>"))
        fields = {name: bound_stats[name] for name in stat_names}
        return make_struct(
            **fields, broken_rules=violations, kept=size(violations) == 0
        )

    return with_struct_fields(docs, bind(stats, evaluate_rules))
