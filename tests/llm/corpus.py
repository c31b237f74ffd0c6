"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.support.plans import explain_string

# Null, empty and blank texts, null and duplicate IDs, a duplicate row, and unusual characters.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (None, "a row without an id"),
    (None, None),
    (-4, "one id, the first text"),
    (-4, "one id and another text"),
    (-5, "a row that comes twice"),
    (-5, "a row that comes twice"),
    (-6, "İstanbul\x00 naïve\u00a0🙂 日本語\u2028e\u0301 \ufeff"),
    (2**63 - 1, "the largest id"),
    (-(2**63), "the least id"),
]


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    letters = "abcdefghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that collide with internal ones, a dotted name and a map."""
    conflicting_names = (
        "row",
        "mark",
        "key",
        "_salt",
        "_findings",
        "shard",
        "with.dot",
    )
    extra_cols = [
        lit("extra").alias(name) for name in dict.fromkeys((*names, *conflicting_names))
    ]
    return df.select("*", *extra_cols, create_map(lit("a"), lit(1)).alias("a map"))


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_single_native_scan(df: DataFrame) -> None:
    plan = explain_string(df)
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "Join", "RDD")
    )
    assert plan.count("FileScan") == 1


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids
