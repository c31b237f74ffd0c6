"""Schemas and readers for the Parquet datasets in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "topic_log": """
        topic string, partition_no int, log_offset bigint, log_time timestamp,
        msg_key binary, msg_value binary""",
    "feed_frames": "session_id bigint, frame_no bigint, received_at timestamp, payload string",
    "feed_sessions": """
        session_id bigint, prev_session_id bigint, producer_id bigint, topic string,
        opened_at timestamp, closed_at timestamp,
        hello struct<heartbeat boolean, subscribe_data_type array<string>,
                     subscribe_filter_asset_id array<string>>""",
    "market_symbols": """
        symbol_id string, venue string, base_asset string, quote_asset string, tick_size double""",
    "consumer_commits": """
        commit_id bigint, consumer string, topic string, partition_no int, next_offset bigint,
        committed_at timestamp""",
    "keyed_store": """
        row_key string, ask_price string, ask_size string, bid_price string, bid_size string,
        symbol_id string, sequence string, type string""",
    "cell_puts": """
        put_id bigint, row_key string, put_at timestamp,
        cells array<struct<cell_name string, cell_value string>>""",
    "stored_docs": "id string, message string",
    "doc_inserts": "insert_id bigint, id string, message string",
    "sink_lines": "file_path string, line_no bigint, line_text string",
    "read_requests": "request_id bigint, row_key string, symbol_id string, as_of timestamp",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
