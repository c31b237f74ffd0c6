"""Test log and consumer jobs against hand-computed results. Malformed payloads are synthetic."""

import pytest

from tests.support.builders import moment, make_record, make_df
from tests.support.comparing import assert_rows_equal
from tests.support.plans import explain_string
from tickdock.plans.log import consumers
from tickdock.plans.log.consumers import (
    compute_lag_at_commits,
    build_retention_plan,
    get_unread_records,
)
from tickdock.plans.log.mirror import mirror_topic
from tickdock.vocabulary import PRICE_TOPIC, QUOTE_TOPIC


def _commits(spark, *commits):
    """Build offset commits from (consumer, partition, next offset, seconds) tuples."""
    rows = [
        (commit_id, consumer, QUOTE_TOPIC, partition, offset, moment(seconds))
        for commit_id, (consumer, partition, offset, seconds) in enumerate(commits)
    ]
    return make_df(spark, "consumer_commits", rows)


def test_mirror_preserves_bytes_and_writes_no_duplicates(spark, log, target):
    malformed = make_record(7, b"\xff\x00", topic=PRICE_TOPIC, key=b"")
    log.deliver(
        make_record(40, "there"),
        malformed,
        malformed,
        make_record(3, None, topic=PRICE_TOPIC),
    )
    mirror_topic(log.source.scan(spark), PRICE_TOPIC, QUOTE_TOPIC, target)
    log.deliver(make_record(9, " new ", topic=PRICE_TOPIC))
    for _ in range(2):
        mirrored = mirror_topic(
            log.source.scan(spark), PRICE_TOPIC, QUOTE_TOPIC, target
        ).read()
    assert_rows_equal(
        mirrored.select("source_offset", "log_offset", "msg_key", "msg_value"),
        [(3, 41, None, None), (7, 42, b"", b"\xff\x00"), (9, 43, None, b" new ")],
    )


@pytest.mark.parametrize(("most_bounds", "pushed"), [(64, [6, 8]), (1, [6])])
def test_committed_offsets_are_pushed_down_to_scan(
    spark, log, monkeypatch, most_bounds, pushed
):
    monkeypatch.setattr(consumers, "MAX_OFFSET_BOUNDS", most_bounds)
    log.deliver(
        *(
            make_record(offset, "a", partition)
            for partition in (0, 1)
            for offset in range(9)
        )
    )
    commits = _commits(spark, ("me", 0, 8, 0), ("me", 1, 6, 0), ("other", 1, 1, 0))
    unread = get_unread_records(log.source.scan(spark), commits, "me")
    plan = explain_string(unread, "formatted")
    assert [
        n for n in (6, 8) if f"GreaterThanOrEqual(log_offset,{n})" in plan
    ] == pushed
    assert_rows_equal(
        unread.select("partition_no", "log_offset"), [(0, 8), (1, 6), (1, 7), (1, 8)]
    )


def test_lag_is_exact_at_subsecond_times_and_second_boundaries(spark):
    offset_times = [(10, 0.2), (11, 1.2), (12, 1.5), (13, 1.7), (14, 2), (15, 2.1)]
    log = make_df(
        spark,
        "topic_log",
        [make_record(offset, "a", seconds=ts) for offset, ts in offset_times],
    )
    commits = _commits(
        spark, *(("me", 0, *commit) for commit in [(5, 0), (11, 1), (9, 1.5), (20, 2)])
    )
    assert_rows_equal(
        compute_lag_at_commits(log, commits).select(
            "commit_id", "end_offset", "offsets_behind", "rewound"
        ),
        [
            (0, None, None, False),
            (1, 11, 0, False),
            (2, 13, 4, True),
            (3, 15, 0, False),
        ],
    )


def test_retention_plan_expires_only_records_read_by_all_consumers(spark):
    log = make_df(
        spark,
        "topic_log",
        [make_record(n, "ab", partition) for partition in (0, 1) for n in range(5)],
    )
    commits = _commits(spark, ("fast", 0, 5, 0), ("slow", 0, 2, 0), ("fast", 1, 5, 0))
    assert_rows_equal(
        build_retention_plan(log, commits).drop("topic"),
        [(0, "slow", 2, 5, 2, 4), (1, None, None, 5, 0, 0)],
    )
