"""Test that streaming jobs produce the same rows regardless of batching, restarts and replays."""

from collections.abc import Callable

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support.comparing import assert_rows_equal, collect_sorted_tuples
from tests.support.failures import fail_once
from tickdock.plans.landing.documents import DocumentListener
from tickdock.plans.landing.files import FilesAndDocumentsListener
from tickdock.plans.landing.history import HistoryListener
from tickdock.plans.landing.keyed import CountingKeyedListener, KeyedListener
from tickdock.plans.landing.quarantine import DeadLetterListener
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.plans.monitors.copies import DistinctQuotes, TopicArrivalTimes
from tickdock.plans.monitors.prices import LatestQuotes, MinuteBars
from tickdock.plans.monitors.traffic import ActivityBursts, SlidingRates
from tickdock.plans.publishing.skipping import SkippingPublisher
from tickdock.sources.datasets import dataset_path
from tickdock.streaming.jobs import StreamJob

LISTENERS = [
    KeyedListener,
    CountingKeyedListener,
    WideColumnListener,
    DocumentListener,
    FilesAndDocumentsListener,
    HistoryListener,
    DeadLetterListener,
]
MONITORS = [
    LatestQuotes,
    MinuteBars,
    DistinctQuotes,
    TopicArrivalTimes,
    SlidingRates,
    ActivityBursts,
]


def _read_outputs(job: StreamJob) -> list[DataFrame]:
    files = (
        [job.files.read_lines()] if isinstance(job, FilesAndDocumentsListener) else []
    )
    return [*files, *(table.read() for table in job.tables)]


def _crash_before_checkpoint(job_factory: Callable[[], StreamJob], monkeypatch) -> None:
    """Fail a job after it writes a batch but before it commits the checkpoint."""
    job = job_factory()
    fail_once(monkeypatch, job, "write", after=True)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        job.run()


@pytest.mark.parametrize("kind", [*LISTENERS, *MONITORS, SkippingPublisher])
def test_output_after_crash_and_replay_matches_backfill(
    spark, kind, awkward_data, log, feed, target, monkeypatch
):
    input_stream = feed if kind is SkippingPublisher else log
    unordered_records = pyarrow.parquet.read_table(
        dataset_path(awkward_data, input_stream.dataset)
    ).to_pylist()
    rows = [tuple(row.values()) for row in unordered_records]

    def make_job() -> StreamJob:
        return kind(spark, input_stream.source, f"{target}/troubled")

    input_stream.deliver(*rows[: len(rows) // 2])
    _crash_before_checkpoint(make_job, monkeypatch)
    input_stream.deliver(*rows[len(rows) // 3 :])
    recovered_job = make_job().run().run(consumer="replay")

    backfill_job = kind(spark, input_stream.source, f"{target}/at-once").backfill()
    assert not all(output.isEmpty() for output in _read_outputs(backfill_job))
    for actual, expected in zip(
        _read_outputs(recovered_job), _read_outputs(backfill_job), strict=True
    ):
        assert_rows_equal(actual, collect_sorted_tuples(expected))
