"""Test publishers against a frame-by-frame Python reference. Malformed frames are synthetic."""

import json
from collections import Counter
from datetime import date
from itertools import groupby, takewhile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.support.builders import (
    DAY_SECONDS,
    HEARTBEAT_TEXT,
    make_frame,
    moment,
    quote,
    make_df,
)
from tests.support.comparing import assert_rows_equal, collect_sorted_tuples
from tests.support.failures import fail_once
from tests.support.plain_python import INVALID, decode
from tickdock.plans.publishing.chain import (
    SubscribedPublisher,
    Subscription,
    run_feed_to_table,
)
from tickdock.plans.publishing.daily import DailyPublisher
from tickdock.plans.publishing.records import PublishedLog
from tickdock.plans.publishing.relay import BrokerRelay, relay_published_feed
from tickdock.plans.publishing.skipping import SkippingPublisher, publish_feed_skip_bad
from tickdock.plans.publishing.stopping import (
    publish_feed_reconnecting,
    publish_feed_stop_on_bad,
    publish_until_bad,
    publish_with_reconnects,
)
from tickdock.sources.datasets import read_dataset
from tickdock.vocabulary import PRICE_TOPIC, QUOTE_TOPIC


@pytest.fixture(scope="module")
def frames(spark, awkward_data):
    """Return sorted, deduplicated frames as (session ID, frame number, decoded value) tuples."""
    distinct_frames = (
        read_dataset(spark, awkward_data, "feed_frames").drop("received_at").distinct()
    )
    return [
        (session, frame_no, decode(text))
        for session, frame_no, text in collect_sorted_tuples(distinct_frames)
    ]


@pytest.fixture
def symbols(spark):
    rows = [("A", "north", "BTC", "USD", None), ("B", "north", "ETH", "USD", None)]
    return make_df(spark, "market_symbols", rows)


def _to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"))


def _take_until_invalid(frames):
    for _, session_frames in groupby(frames, key=lambda frame: frame[0]):
        yield from takewhile(lambda frame: frame[2] is not INVALID, session_frames)


def test_skip_bad_publishes_and_relays_every_json_object(spark, awkward_data, frames):
    expected = [
        (session, frame_no, PRICE_TOPIC, None, _to_canonical_json(value))
        for session, frame_no, value in frames
        if isinstance(value, dict)
    ]
    assert_rows_equal(publish_feed_skip_bad(spark, awkward_data), expected)
    assert_rows_equal(
        relay_published_feed(spark, awkward_data), [row[2:] for row in expected]
    )


def test_stop_on_bad_publishes_each_session_until_first_invalid_frame(
    spark, awkward_data, frames
):
    expected = [
        (session, frame_no, PRICE_TOPIC, "", _to_canonical_json(value))
        for session, frame_no, value in _take_until_invalid(frames)
    ]
    assert_rows_equal(publish_feed_stop_on_bad(spark, awkward_data), expected)


def test_reconnecting_publisher_assigns_sequence_numbers_per_producer(
    spark, awkward_data, frames
):
    sessions = read_dataset(spark, awkward_data, "feed_sessions").sort(
        "opened_at", "session_id"
    )
    producers = {
        session.session_id: session.producer_id for session in sessions.collect()
    }
    session_order = {session: i for i, session in enumerate(producers)}
    published = sorted(
        _take_until_invalid(frames), key=lambda frame: session_order.get(frame[0], -1)
    )
    send_counts, expected = Counter(), []
    for session, frame_no, value in published:
        producer = producers.get(session)
        send_counts[producer] += 1
        send_no = None if producer is None else send_counts[producer]
        expected.append(
            (
                session,
                frame_no,
                producer,
                send_no,
                QUOTE_TOPIC,
                None,
                _to_canonical_json(value),
            )
        )
    assert_rows_equal(publish_feed_reconnecting(spark, awkward_data), expected)


def test_skipped_frames_and_ended_sessions_are_reported(spark, feed, target):
    feed.deliver(
        make_frame(1, 1, "[1]"),
        make_frame(1, 2, "{bad"),
        make_frame(1, 3, None),
        make_frame(2, 1, "{}"),
    )
    skipped = (
        SkippingPublisher(spark, feed.source, f"{target}/a").run().dead_letters.read()
    )
    reasons = [(1, "not_object"), (2, "malformed"), (3, "no_value")]
    assert_rows_equal(skipped.select("frame_no", "reason"), reasons)
    ended_sessions = publish_until_bad(spark, feed.source, f"{target}/b").ended.read()
    assert_rows_equal(ended_sessions, [(1, 2, "malformed")])


def test_second_run_continues_sequence_numbers_without_duplicates(spark, feed, target):
    session_rows = [
        (session, None, 7, QUOTE_TOPIC, moment(session), None, None)
        for session in (1, 2)
    ]
    sessions = make_df(spark, "feed_sessions", session_rows)
    for session in (1, 2):
        feed.deliver(
            make_frame(session, 1, "{}"),
            make_frame(session, 2, "{bad"),
            make_frame(session, 3, "{}"),
        )
        log = publish_with_reconnects(spark, feed.source, target, sessions).log
    assert_rows_equal(
        log.read().select("session_id", "frame_no", "send_no"), [(1, 1, 1), (2, 1, 2)]
    )


def test_daily_runs_persist_ended_sessions_and_catch_up_after_missed_days(
    spark, feed, target
):
    feed.deliver(make_frame(1, 1, "{}"), make_frame(1, 5, "{bad"))
    DailyPublisher(spark, feed.source, target).run()
    assert DailyPublisher(spark, feed.source, target).run().log.commits.count() == 1

    feed.deliver(
        make_frame(1, 1, "{}"),
        make_frame(1, 2, "2", DAY_SECONDS),
        make_frame(1, 6, "6", DAY_SECONDS),
    )
    feed.deliver(make_frame(2, 1, "null", 2 * DAY_SECONDS))
    publisher = DailyPublisher(spark, feed.source, target).run()
    assert_rows_equal(
        publisher.log.read().select("msg_value"), [(b"{}",), (b"2",), (b"null",)]
    )
    expected_runs = [
        (date(2024, 3, 1), 2, 1, 1, 0, 1),
        (date(2024, 3, 3), 3, 2, 0, 1, 3),
    ]
    assert_rows_equal(publisher.run_report(), expected_runs)


@pytest.mark.parametrize(
    ("subscription", "wanted"),
    [
        (Subscription(), [0, 4]),
        (Subscription(pairs=[], heartbeat=False), [0, 1, 2]),
        (
            Subscription(["quote", "trade"], ["BTC/USD", "ETH/USD"], heartbeat=False),
            [0, 1, 3],
        ),
    ],
)
def test_subscription_filters_by_type_pair_and_heartbeat(
    spark, symbols, subscription, wanted
):
    message_fields = [
        ("quote", "A"),
        ("quote", "B"),
        ("quote", "a"),
        ("trade", "A"),
        ("heartbeat", ""),
    ]
    rows = [(i, *fields) for i, fields in enumerate(message_fields)]
    messages = make_df(spark, "number int, type string, symbol_id string", rows)
    assert_rows_equal(
        subscription.select(messages, symbols, ["number"]), [rows[n] for n in wanted]
    )


def test_pipeline_stages_resume_independently(spark, feed, target, symbols):
    feed.deliver(make_frame(1, 1, quote(sequence=1)), make_frame(1, 2, "{bad"))
    run_feed_to_table(spark, feed.source, target, symbols)
    feed.deliver(make_frame(1, 3, quote(sequence=3)), make_frame(1, 4, HEARTBEAT_TEXT))
    publisher = SubscribedPublisher(spark, feed.source, target, symbols).run().compact()

    listener = run_feed_to_table(spark, feed.source, target, symbols)
    assert_rows_equal(publisher.log.read().select("frame_no"), [(1,), (3,), (4,)])
    assert_rows_equal(
        publisher.dead_letters.read().select("frame_no", "reason"), [(2, "malformed")]
    )
    assert_rows_equal(
        listener.table.read().select("frame_no", "type"),
        [(3, "quote"), (4, "heartbeat")],
    )


class _RecordingBroker:
    """Fake broker that records each decoded message with its write number and partition ID."""

    def __init__(self):
        self.sent, self._writes = [], 0

    def append(self, messages):
        self._writes += 1
        for partition_id, value in messages.select(
            spark_partition_id(), "value"
        ).collect():
            self.sent.append((self._writes, partition_id, json.loads(value)))


@pytest.mark.parametrize("stretch_records", [1000, 8])
def test_each_session_is_relayed_in_order(
    spark, feed, target, settings, stretch_records
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {1: 30, 2: 5, 3: 5, 4: 9}
    positions = [
        (session, frame_no)
        for session, size in sizes.items()
        for frame_no in range(size)
    ]
    feed.deliver(
        *(
            make_frame(*position, json.dumps({"at": position}), -position[1])
            for position in positions
        )
    )
    log = SkippingPublisher(spark, feed.source, target).run().log
    broker = _RecordingBroker()
    BrokerRelay(spark, PublishedLog(log.path), target, broker, stretch_records).run()

    assert len({partition_id for _, partition_id, _ in broker.sent}) > 1
    for session, size in sizes.items():
        session_records = [
            record for record in broker.sent if record[2]["at"][0] == session
        ]
        assert [message["at"][1] for _, _, message in session_records] == list(
            range(size)
        )
        assert len({record[:2] for record in session_records}) == -(
            -size // stretch_records
        )


def test_sequenced_log_is_relayed_in_producer_order(spark, feed, target):
    session_rows = [
        (session, None, 7, QUOTE_TOPIC, moment(-session), None, None)
        for session in (1, 2)
    ]
    feed.deliver(
        make_frame(1, 1, "3"), make_frame(2, 1, "1"), make_frame(2, 70_000, "2")
    )
    sessions = make_df(spark, "feed_sessions", session_rows)
    broker = _RecordingBroker()
    log = publish_with_reconnects(spark, feed.source, target, sessions).log
    BrokerRelay(spark, PublishedLog(log.path), target, broker).run()
    assert [message for _, _, message in broker.sent] == [1, 2, 3]


def test_interrupted_publish_is_not_relayed(spark, feed, target, monkeypatch):
    feed.deliver(make_frame(1, 1, '{"n": 1}'))
    publisher = SkippingPublisher(spark, feed.source, target)
    broker = _RecordingBroker()
    relay = BrokerRelay(spark, PublishedLog(publisher.log.path), target, broker)
    fail_once(monkeypatch, publisher.log, "write_to", after=True)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        publisher.run()
    relay.run()
    assert broker.sent == []

    feed.deliver(make_frame(1, 2, '{"n": 2}'))
    publisher.run().compact()
    relay.run()
    assert [message["n"] for _, _, message in broker.sent] == [1, 2]
