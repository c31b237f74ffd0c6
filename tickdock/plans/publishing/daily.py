"""Incremental publisher for a daily schedule: each run processes the new frames and exits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from tickdock.functions.times import utc_day
from tickdock.plans.publishing.records import to_log_records, validate_frames, rewritten
from tickdock.plans.publishing.stopping import ENDED_SESSIONS_LAYOUT
from tickdock.session import materialize
from tickdock.sources.records import RecordedFeed
from tickdock.stores.layouts import log_layout
from tickdock.stores.receipts import build_receipts, unseen
from tickdock.streaming.jobs import StreamJob
from tickdock.streaming.policies import (
    is_before_halt,
    find_first_bad_records,
    with_halts,
)
from tickdock.vocabulary import QUOTE_TOPIC

_COUNT_COLUMNS = ("frames", "published", "bad", "withheld")


class DailyPublisher(StreamJob):
    """Publish new valid frames, except those that follow an invalid frame in the same session.

    Sessions halted by an invalid frame are persisted across runs in :attr:`ended`. Each run is a
    single batch regardless of how many days it covers, so an invalid frame blocks its session's
    later frames across the entire run.
    """

    name = "published"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordedFeed,
        target: str,
        topic: str = QUOTE_TOPIC,
    ):
        super().__init__(spark, replace(source, batch_bytes=None), target)
        self.topic = topic
        layout = log_layout(self.position)
        runs_schema = ", ".join(
            ["run_day date", *(f"{c} bigint" for c in _COUNT_COLUMNS)]
        )
        self.log = self.open_table(
            self.name, replace(layout, notes={**layout.notes, "runs": runs_schema})
        )
        self.ended = self.open_table("ended_sessions", ENDED_SESSIONS_LAYOUT)

    def prepare(self, records: DataFrame) -> DataFrame:
        return validate_frames(records.distinct(), objects_only=False)

    def process(self, records: DataFrame) -> None:
        # A run may cover any number of days, so materialize it to files instead of caching it.
        self.write(materialize(self.prepare(records), "daily-run"))

    def write(self, batch: DataFrame) -> None:
        new_frames = unseen(self.log, batch, self.position)
        if new_frames is None:
            return
        self.ended.append(find_first_bad_records(new_frames, self.position))
        frames_with_halts = with_halts(new_frames, self.ended.read(), self.position)
        is_publishable = is_before_halt(self.position)
        is_invalid = col("reason").isNotNull()
        run_metrics = frames_with_halts.agg(
            utc_day(unix_micros(F.max("log_time"))).alias("run_day"),
            count("*").alias("frames"),
            count_if(is_publishable).alias("published"),
            count_if(is_invalid).alias("bad"),
            count_if(~is_publishable & ~is_invalid).alias("withheld"),
        )
        self.log.append(
            rewritten(
                to_log_records(frames_with_halts.filter(is_publishable), self.topic)
            ),
            receipts=build_receipts(batch, self.position),
            runs=run_metrics.filter(col("frames") > 0),
        )

    def run_report(self) -> DataFrame:
        """Return run metrics per day, with the topic's cumulative record count.

        A run is attributed to the UTC day of its latest frame.
        """
        runs_by_day = self.log.read_note("runs").groupBy("run_day")
        # This unpartitioned window runs in a single task, but there is only one row per day.
        cumulative_window = Window.orderBy("run_day")
        return runs_by_day.agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS)).withColumn(
            "topic_records", F.sum("published").over(cumulative_window)
        )
