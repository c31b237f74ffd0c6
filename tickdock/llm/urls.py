"""Classify URLs as allowed or blocked using explicit rules, with a trained model as fallback.

The model is a logistic regression on hashed character n-grams of host and path, so it also catches
sites that are not on a blocklist yet. Classification is a single projection of built-in functions,
with the rules as a CASE expression and the weights as a fixed-size array. It needs no shuffle or
join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from tickdock.functions.binding import bind
from tickdock.llm.support.columns import null_to_empty, make_struct, with_struct_fields

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_url_parts(url: Column) -> Column:
    """Return a struct of a URL's ``host``, with ASCII letters lowercased, and its ``path``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, and the path from there up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return make_struct(
        host=translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path=path
    )


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, name: str) -> UrlRule:
        """Parse a rule from its :attr:`name`."""
        host, slash, path = name.partition("/")
        return cls(verdict, host.lower(), slash + path)

    @property
    def name(self) -> str:
        """Host and path as one text, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, parts: Column) -> Column:
        """Return whether the rule matches the URL ``parts`` from :func:`extract_url_parts`."""
        host_matches = (parts["host"] == self.host) | parts["host"].endswith(
            f".{self.host}"
        )
        return host_matches & parts["path"].startswith(self.path)


def _longest_matching_rule(parts: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, breaking ties by input order."""
    candidates = (
        when(
            rule.fits(parts),
            make_struct(name=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _hash_ngrams(parts: Column) -> Column:
    """Hash the character n-grams of host and path in separate feature namespaces."""

    def hash_part(part: str, length: int) -> Column:
        padded = concat(lit("^"), lower(parts[part]), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(part), ngram))

    return concat(
        *(hash_part(part, n) for part in ("host", "path") for n in NGRAM_LENGTHS)
    )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model for URL blocking: an intercept and one weight per hash bucket."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        buckets: int = 2**15,
        reg_param: float = 0.002,
        max_examples: int = 100_000,
    ) -> UrlModel:
        """Train on a DataFrame with a ``url`` column and a boolean ``blocked`` label.

        Duplicates and rows with a null in either column are dropped. The rest are sampled by hash
        down to at most ``max_examples``. Single-class input gives a model that always predicts that
        class, and empty input gives one that allows every URL.
        """
        examples = (
            labelled.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
            .orderBy(xxhash64("url", "label"))
            .limit(max_examples)
        )
        if examples.isEmpty():
            return cls(float("-inf"), (0.0,))
        ngrams = examples.select(
            "label", bind(extract_url_parts(col("url")), _hash_ngrams).alias("grams")
        )
        hashing_tf = HashingTF(
            numFeatures=buckets, binary=True, inputCol="grams", outputCol="x"
        )
        estimator = LogisticRegression(
            featuresCol="x", regParam=reg_param, standardization=False, maxIter=25
        )
        model = estimator.fit(hashing_tf.transform(ngrams))
        return cls(
            model.intercept, tuple(model.coefficients.toArray().round(5).tolist())
        )

    def block_probability(self, parts: Column) -> Column:
        """Return the block probability for the URL ``parts`` from :func:`extract_url_parts`."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        # For 64-bit integers, this matches the bucket that HashingTF assigned during training.
        buckets = transform(
            _hash_ngrams(parts), lambda n: pmod(F.hash(n), len(self.weights))
        )
        log_odds = aggregate(
            array_distinct(buckets),
            lit(self.intercept),
            lambda acc, bucket: acc + get(weights, bucket),
        )
        return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` if any, ``verdict`` and ``block_probability``.

    Rows are classified independently, so duplicates get the same verdict and empty input gives
    empty output. A null or malformed URL has no n-grams, so its score depends only on the
    intercept. Existing columns with the same names are overwritten.
    """

    def score_url(parts: Column) -> Column:
        return make_struct(
            parts=parts,
            rule=_longest_matching_rule(parts, rules),
            score=model.block_probability(parts),
        )

    def assign_verdict(scored: Column) -> Column:
        model_verdict = when(scored["score"] > block_threshold, BLOCK).otherwise(ALLOW)
        return make_struct(
            host=scored["parts"]["host"],
            path=scored["parts"]["path"],
            rule=scored["rule"]["name"],
            verdict=coalesce(scored["rule"]["verdict"], model_verdict),
            block_probability=scored["score"],
        )

    return with_struct_fields(
        pages, bind(bind(extract_url_parts(col(url_col)), score_url), assign_verdict)
    )
