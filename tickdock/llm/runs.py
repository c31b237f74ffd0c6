"""Run pipeline stages in order, resuming an interrupted run after its last completed stage."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickdock.llm.datasets import read_corpus
from tickdock.session import scratch_folder, write_and_reload
from tickdock.sources.datasets import dataset_path
from tickdock.stores.locations import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUTS = ("documents", "benchmark")
_LOG = logging.getLogger(__name__)


class CompletedStage(NamedTuple):
    """A fully written stage: its name, output directory, row count and duration in seconds."""

    name: str
    folder: str
    rows: int
    seconds: float


class CorpusRun:
    """A run over one corpus directory that checkpoints each stage as Parquet in ``work_dir``.

    Each stage attempt writes to a new directory, then commits it with a small marker file. A run
    interrupted at any point can therefore resume from the same ``work_dir`` without cleanup. If
    ``work_dir`` is omitted, the run uses a new one in the shared scratch directory.

    A ``work_dir`` is rejected if it was created with different stage names, input URIs or input
    sizes. Changes to a stage's code are not detected and require a new ``work_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self._spark, self._data_dir = spark, data_dir
        self._work = Location(spark, work_dir or scratch_folder(spark, "corpus"))

    def _claim(self) -> None:
        """Write the input manifest, or validate the inputs against the existing one."""
        paths = (
            Location(self._spark, dataset_path(self._data_dir, name))
            for name in _INPUTS
        )
        sizes = {path.uri(): path.size() for path in paths if path.exists()}
        manifest = self._work / "inputs.json"
        if not manifest.exists():
            manifest.write_text(json.dumps(sizes))
        elif json.loads(manifest.read_text()) != sizes:
            raise ValueError(f"{self._work.path} holds a run over other inputs.")

    def _note(self, stage_index: int) -> Location:
        return self._work / f"stage-{stage_index + 1}.json"

    def finished(self) -> list[CompletedStage]:
        """Return the stages completed so far, in order."""
        completed: list[CompletedStage] = []
        while (marker := self._note(len(completed))).exists():
            completed.append(CompletedStage(**json.loads(marker.read_text())))
        return completed

    def _attempt(self, name: str, stage: Stage, docs: DataFrame) -> CompletedStage:
        start_time = time.monotonic()
        output_dir = self._work / f"{name}-{uuid.uuid4().hex}"
        row_count = write_and_reload(
            stage(self._spark, docs, self._data_dir), output_dir.path
        ).count()
        return CompletedStage(
            name, output_dir.name, row_count, round(time.monotonic() - start_time, 1)
        )

    def _result_of(self, completed: Sequence[CompletedStage]) -> DataFrame:
        if not completed:
            return read_corpus(self._spark, self._data_dir, "documents")
        return self._spark.read.parquet((self._work / completed[-1].folder).path)

    def through(self, stages: Sequence[tuple[str, Stage]]) -> DataFrame:
        """Run the given stages, skipping completed ones, and return the last stage's output."""
        self._claim()
        completed = self.finished()[: len(stages)]
        if any(
            checkpoint.name != name for checkpoint, (name, _) in zip(completed, stages)
        ):
            raise ValueError(f"{self._work.path} holds a run of other stages.")
        for name, stage in stages[len(completed) :]:
            result = self._attempt(name, stage, self._result_of(completed))
            self._note(len(completed)).write_text(json.dumps(result._asdict()))
            _LOG.info(
                "Stage %s left %d rows after %.1f s", name, result.rows, result.seconds
            )
            completed.append(result)
        return self._result_of(completed)
