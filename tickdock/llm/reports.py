"""Report jobs that apply one operator to a corpus directory and summarize the result per row.

When an operator returns text, ids or spans, its report contains a digest of them instead, so that
two runs can be compared cheaply.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
)

from tickdock.llm.datasets import read_corpus
from tickdock.llm.decontamination import Decontaminator
from tickdock.llm.jaccard.join import JaccardJoin
from tickdock.llm.language import LanguageModel
from tickdock.llm.licenses import LicenseScanner
from tickdock.llm.packing import Packer
from tickdock.llm.quality import REPETITIVE, TOO_SHORT, apply_quality_rules
from tickdock.llm.secrets import ENTROPY, SECRET_PATTERNS, SecretScanner
from tickdock.llm.warc.reader import read_warc
from tickdock.llm.warc.writer import PAGE_FIELD, REFERRED_PAGE_FIELD, write_warc
from tickdock.session import scratch_folder

NUM_FOLDS = 5

# DuckDB reference query equivalent to benchmark_overlap, run over views of the datasets.
BENCHMARK_OVERLAP_SQL = (files(__package__) / "benchmark_overlap.sql").read_text(
    "utf-8"
)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def build_packing_manifest(pieces: DataFrame) -> DataFrame:
    """Return each packed piece with its position and the CRC-32 of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and report the position of each piece."""
    return build_packing_manifest(Packer().pack(_texts(spark, data_dir))).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document; ``base_failed`` means too short or repetitive."""
    base_rules = lit([TOO_SHORT.name, REPETITIVE.name])
    return apply_quality_rules(_texts(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return JaccardJoin(_texts(spark, data_dir)).classes()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the items it matches."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    scanned_df = Decontaminator(benchmark_df).scan(_texts(spark, data_dir))
    return scanned_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with their positions and wording changes."""
    return LicenseScanner().scan(_texts(spark, data_dir)).drop("text")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by pattern, and list all spans, including entropy findings."""

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span.kind == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span.kind != ENTROPY)
    scanned_df = SecretScanner().scan(_texts(spark, data_dir))
    return scanned_df.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one fifth of the documents from training.

    Folds are assigned by the CRC-32 of the id. A document with a null id belongs to no fold: it is
    excluded from training, and its ``held_out`` is null.
    """
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    model = LanguageModel.fit(
        read_corpus(spark, data_dir, "documents").filter(~held_out)
    )
    return model.identify(_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page's record metadata."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)

    def get_page_id(header: str) -> Column:
        return try_element_at("headers", lit(header.lower())).cast("bigint")

    return read_warc(spark, warc_dir).select(
        get_page_id(PAGE_FIELD).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        get_page_id(REFERRED_PAGE_FIELD).alias("refers_to"),
    )
