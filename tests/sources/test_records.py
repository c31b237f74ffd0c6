import os
from dataclasses import replace

from tests.support.builders import moment, make_record, make_df
from tests.support.comparing import assert_rows_equal
from tests.support.plans import explain_string
from tickdock.sources.records import KafkaLog
from tickdock.stores.connectors import kafka_messages
from tickdock.vocabulary import PRICE_TOPIC


def _batch_sizes(spark, source, checkpoint):
    sizes = []
    writer = source.stream(spark).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch_df, _: sizes.append(batch_df.count()))
    writer.trigger(availableNow=True).start().awaitTermination()
    return sizes


def test_scan_pushes_down_topic_filter(spark, log):
    log.deliver(
        make_record(0, "quote topic"),
        expected := make_record(0, "price topic", topic=PRICE_TOPIC),
    )
    prices_df = replace(log.source, topics=[PRICE_TOPIC]).scan(spark)
    assert_rows_equal(prices_df, [expected])
    assert f"EqualTo(topic,{PRICE_TOPIC})" in explain_string(prices_df, "formatted")


def test_backlog_is_read_in_bounded_batches(spark, log, target):
    for offset in range(3):
        log.deliver(make_record(offset, "text"))
    assert _batch_sizes(spark, replace(log.source, batch_bytes=1), target) == [1, 1, 1]


def test_reads_file_with_old_modification_time(spark, log, target):
    log.deliver(make_record(0, "new"))
    _batch_sizes(spark, log.source, target)
    log.deliver(make_record(1, "restored from a backup"))
    os.utime(log.folder / "0001.parquet", (1e9, 1e9))
    assert _batch_sizes(spark, log.source, target) == [1]


def test_kafka_source_uses_earliest_offset_and_custom_options():
    source = KafkaLog("broker:9092", ["a", "b"], options={"kafka.group.id": "g"})
    assert source.connector_options().items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "a,b"),
        ("startingOffsets", "earliest"),
        ("kafka.group.id", "g"),
    }


def test_kafka_messages_to_records_round_trip(spark):
    schema = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"""
    records_df = KafkaLog.as_records(
        make_df(spark, schema, [(b"", b"\xff", "t", 3, 7, moment(0))])
    )
    assert_rows_equal(
        records_df, [make_record(7, b"\xff", partition=3, topic="t", key=b"")]
    )
    assert kafka_messages(records_df).first().asDict() == {
        "topic": "t",
        "key": b"",
        "value": b"\xff",
    }
