"""Profile the kinds, fields and lateness of log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    transform,
    unix_micros,
    when,
)

from tickdock.functions import json_tokens as tokens
from tickdock.functions.flat_json import shape_of
from tickdock.functions.strict_json import object_members
from tickdock.functions.times import HOUR, MINUTE, SECOND, period_start, utc_day
from tickdock.operators.messages import decode_messages, member, message_text
from tickdock.operators.ordered import (
    equi_depth_slices,
    with_running_values,
    max_before,
)
from tickdock.operators.quotes import filter_timestamped_quote_messages
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.vocabulary import HEARTBEAT, KEY_FIELD, PAYLOAD_FIELDS, QUOTE

READABLE_KINDS = (QUOTE, HEARTBEAT, "other")


def classify_messages(log: DataFrame) -> DataFrame:
    """Return deduplicated records with their size and ``kind`` (message type or decode error)."""
    kind = (
        when(~col("is_object"), col("fault"))
        .when(tokens.equals_string(member("type"), QUOTE), QUOTE)
        .when(tokens.equals_string(member("type"), HEARTBEAT), HEARTBEAT)
        .otherwise("other")
    )
    value_bytes = coalesce(octet_length("msg_value"), lit(0))
    return (
        decode_messages(log, ["type"])
        .select(
            *LOG_POSITION.origin, kind.alias("kind"), value_bytes.alias("value_bytes")
        )
        .distinct()
    )


def count_kinds_by_hour(log: DataFrame) -> DataFrame:
    """Count records and bytes by topic, UTC hour and kind, with each kind's share of records."""
    hour_start = period_start(unix_micros("log_time"), HOUR).alias("hour_start")
    hourly_total = F.sum("records").over(Window.partitionBy("topic", "hour_start"))
    return (
        classify_messages(log)
        .groupBy("topic", hour_start, "kind")
        .agg(count("*").alias("records"), F.sum("value_bytes").alias("value_bytes"))
        .withColumn("share", col("records") / hourly_total)
    )


def _fields(members: Column) -> Column:
    """List an object's members with their index, after a ``missing`` default per landed field."""

    def build_field_struct(name: Column, json_type: Column, index: Column) -> Column:
        return struct(
            name.alias("field_name"), json_type.alias("json_kind"), index.alias("place")
        )

    landed_fields = lit([KEY_FIELD, *PAYLOAD_FIELDS])
    return concat(
        transform(
            landed_fields,
            lambda name: build_field_struct(name, lit("missing"), lit(-1)),
        ),
        transform(
            members,
            lambda m, index: build_field_struct(
                m["name"], tokens.json_type(m["token"]), index
            ),
        ),
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Count JSON objects by UTC day, top-level field name and JSON type.

    Nearly all messages share a few *shapes* (lists of field names and types). Records are counted
    by shape first, so only the shapes need to be parsed and exploded into fields.
    """
    shapes = (
        log.select(*LOG_POSITION.origin, shape_of(message_text()).alias("shape"))
        .distinct()
        .groupBy(utc_day(unix_micros("log_time")).alias("log_day"), "shape")
        .agg(count("*").alias("records"), F.min("log_time").alias("first_seen"))
    )
    summary_cols = ["log_day", "records", "first_seen"]
    fields = (
        shapes.withColumn("digest", sha2("shape", 256))
        .select(*summary_cols, "digest", inline(_fields(object_members(col("shape")))))
        .groupBy(*summary_cols, "digest", "field_name")
        .agg(max_by("json_kind", "place").alias("json_kind"))
    )
    return fields.groupBy("log_day", "field_name", "json_kind").agg(
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        col("field_name").isin(KEY_FIELD, *PAYLOAD_FIELDS).alias("is_landed"),
    )


def profile_lateness(log: DataFrame) -> DataFrame:
    """Count late quotes (logged after one with a later exchange time) per topic and symbol."""
    timed_log = log.withColumn("sent", unix_micros("log_time"))
    key_cols = ["topic", "symbol_id"]
    order_cols = ["sent", "log_offset", "partition_no"]
    quotes = filter_timestamped_quote_messages(timed_log).filter(col("symbol_id") != "")
    quotes_with_max_time = with_running_values(
        quotes.select(*key_cols, *order_cols, "at").distinct(),
        key_cols,
        order_cols,
        equi_depth_slices(timed_log, order_cols),
        newest=max_before(col("at")),
    )
    lateness = greatest(col("newest") - col("at"), lit(0))
    return quotes_with_max_time.groupBy(key_cols).agg(
        count("*").alias("quotes"),
        count_if(lateness > 0).alias("late"),
        count_if(lateness > SECOND).alias("late_over_second"),
        count_if(lateness > MINUTE).alias("late_over_minute"),
        F.max(lateness).alias("max_late_us"),
    )


def message_kinds_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes, control messages and unparseable values by topic and hour."""
    return count_kinds_by_hour(recorded_log(data_dir).read(spark))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily fields and JSON types to reveal schema drift and fields dropped on landing."""
    return profile_fields(recorded_log(data_dir).read(spark))


def late_quote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of exchange-time order each symbol's quotes reach the log."""
    return profile_lateness(recorded_log(data_dir).read(spark))
