"""Tests that each CLI command reads its input files and writes its output."""

import pytest

from tickdock.llm.__main__ import main


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("pack --capacity 512", "piece_lengths"),
        ("quality", "broken_rules"),
        ("near-duplicates --result pairs --threshold 0.6", "similarity"),
        ("decontaminate --benchmark {data}/benchmark.parquet", "hit_spans"),
        ("licenses", "licenses"),
        ("secrets --redact", "text"),
        ("languages --labelled {data}/documents.parquet", "lang_pred"),
    ],
)
def test_document_commands_write_expected_column(
    spark, sample_data, target, command, column
):
    name, *options = command.format(data=sample_data).split()
    main([name, f"{sample_data}/documents.parquet", target, *options])
    assert not spark.read.parquet(target).select(column).isEmpty()


@pytest.mark.parametrize(
    ("table", "write", "read"),
    [
        ("documents", "tokenize", "count-tokens"),
        ("pages", "write-warc", "read-warc"),
        ("pages", "write-warc", "read-warc --resolve"),
    ],
)
def test_round_trip_preserves_row_count(spark, sample_data, target, table, write, read):
    source = f"{sample_data}/{table}.parquet"
    main([write, source, f"{target}/files"])
    main([*read.split(), f"{target}/files", f"{target}/rows"])
    assert (
        spark.read.parquet(f"{target}/rows").count()
        == spark.read.parquet(source).count()
    )


def test_urls_command_applies_block_rules(spark, sample_data, target):
    labelled_path = f"{target}/labelled"
    output_path = f"{target}/out"
    spark.createDataFrame([], "url string, blocked boolean").write.parquet(
        labelled_path
    )
    main(
        [
            "urls",
            f"{sample_data}/pages.parquet",
            output_path,
            "--labelled",
            labelled_path,
            "--block",
            "net/",
        ]
    )
    verdicts = (
        spark.read.parquet(output_path).select("rule", "verdict").distinct().collect()
    )
    assert set(map(tuple, verdicts)) == {("net/", "block"), (None, "allow")}
