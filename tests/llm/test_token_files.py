"""Tests that the separator scan finds documents in flat token files regardless of block size."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import substring_index, url_decode

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.token_files import TokenFormat, count_tokens, write_token_files

TOKEN_FORMAT = TokenFormat(separator=256, id_type="<u4")


def with_file_basename(df):
    return df.withColumn("file", url_decode(substring_index("file", "/", -1)))


def reference_documents(file_name, ids):
    start = 0
    ends = [
        offset for offset, token in enumerate(ids) if token == TOKEN_FORMAT.separator
    ]
    for doc_no, end in enumerate(ends):
        yield file_name, doc_no, start, end - start, True
        start = end + 1
    if start < len(ids):
        yield file_name, len(ends), start, len(ids) - start, False


@pytest.mark.parametrize("block_tokens", [1, 7, 10_000])
def test_counts_documents_spanning_block_boundaries(spark, tmp_path, block_tokens):
    # A misaligned read of 1 or 65536 can decode as the separator.
    files = {
        "mixed é.bin": random.Random(1).choices([256, 0, 1, 65536], k=300),
        "one long.bin": [5] * 100 + [256],
        "unfinished.bin": [256, 5, 256] + [5] * 18,
        "no separator.bin": [5] * 20,
        "only separators.bin": [256] * 9,
        "empty.bin": [],
    }
    for name, ids in files.items():
        trailing_bytes = b"\1" if name == "unfinished.bin" else b""
        (tmp_path / name).write_bytes(np.array(ids, "<u4").tobytes() + trailing_bytes)
    (tmp_path / "notes.txt").write_text("not tokens")
    assert_rows_equal(
        with_file_basename(
            count_tokens(spark, str(tmp_path), TOKEN_FORMAT, block_tokens)
        ),
        [row for name, ids in files.items() for row in reference_documents(name, ids)],
    )


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, (1, random_text(50_000, 1))], []])
def test_written_token_counts_match_tokenizer(spark, target, rows):
    written = write_token_files(
        with_conflicting_columns(documents(spark, rows), "doc_no"), target
    )
    counts = with_file_basename(count_tokens(spark, target, block_tokens=4096))
    joined = counts.join(
        written.withColumnRenamed("file_name", "file"), ["file", "doc_no"], "full"
    )
    assert_rows_equal(
        joined.select("doc_id", "n_tokens"), [(n, len(token_ids(t))) for n, t in rows]
    )


def test_literal_separator_does_not_split_document(spark, target):
    docs = documents(spark, [(1, "before <|endoftext|> after")])
    write_token_files(docs, target)
    assert count_tokens(spark, target).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, target)


@pytest.mark.parametrize("ids", [[70_000], [50256]])
def test_rejects_out_of_range_or_reserved_token_ids(ids):
    with pytest.raises(ValueError):
        TokenFormat().document(np.array(ids, np.uint32))
