"""Schemas and reader for the Parquet datasets in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickdock.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its stored schema, which may include columns not in ``SCHEMAS``."""
    return spark.read.parquet(dataset_path(data_dir, name))
