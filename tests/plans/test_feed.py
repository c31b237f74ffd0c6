"""Test the recorded feed's continuity reports against hand-computed results."""

from tests.support.builders import HEARTBEAT_TEXT, make_frame, moment, quote, make_df
from tests.support.comparing import assert_rows_equal
from tickdock.plans.feed.continuity import (
    find_outages,
    find_sequence_breaks,
    find_silences,
)
from tickdock.sources.records import RecordedFeed
from tickdock.vocabulary import QUOTE_TOPIC


def _make_frames(spark, rows):
    return RecordedFeed.as_records(make_df(spark, "feed_frames", rows))


def _make_sessions(spark, *intervals):
    """Build heartbeat-enabled sessions for one producer from (open, close) times in seconds."""
    rows = [
        (
            session_id,
            None,
            7,
            QUOTE_TOPIC,
            moment(start),
            end and moment(end),
            (True, [], []),
        )
        for session_id, (start, end) in enumerate(intervals)
    ]
    return make_df(spark, "feed_sessions", rows)


def test_sequence_breaks_are_detected_per_symbol(spark):
    sequences = [("A", 1), ("B", 7), ("A", 2), ("A", 5), ("A", 5), ("B", 8), ("A", 3)]
    rows = [
        make_frame(1, n, quote(symbol_id=s, sequence=seq))
        for n, (s, seq) in enumerate(sequences)
    ]
    breaks = find_sequence_breaks(_make_frames(spark, rows * 2)).select(
        "frame_no", "kind", "skipped"
    )
    assert_rows_equal(breaks, [(3, "gap", 2), (4, "repeat", 0), (6, "backward", 0)])


def test_silences_exceed_thirty_seconds_and_can_end_at_session_close(spark):
    heartbeats = [
        make_frame(0, frame_no, HEARTBEAT_TEXT, ts)
        for frame_no, ts in enumerate([30, 61])
    ]
    silences = find_silences(
        _make_frames(spark, heartbeats), _make_sessions(spark, (0, 200))
    )
    assert_rows_equal(
        silences.select("silent_from", "seconds", "until_close"),
        [(moment(30), 31.0, False), (moment(61), 139.0, True)],
    )


def test_outage_starts_when_last_overlapping_session_ends(spark):
    sessions = _make_sessions(spark, (0, 100), (10, 20), (112, None), (150, 160))
    outages = find_outages(
        _make_frames(spark, [make_frame(2, 0, HEARTBEAT_TEXT, 149)]), sessions
    )
    assert_rows_equal(
        outages.select("down_from", "seconds", "next_session_id", "retry_waits"),
        [(moment(100), 12.0, 2, 2), (moment(149), 1.0, 3, 0)],
    )
