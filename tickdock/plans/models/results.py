"""Artifacts and metrics produced by a model run."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickdock.stores.locations import Location

# Models are trained on quotes before this time and evaluated on the later ones.
DEFAULT_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRun:
    """The ``scored`` rows, the ``folder`` with the saved model, and its ``quality`` metrics."""

    scored: DataFrame
    folder: Location
    quality: Mapping[str, object]


def new_run_folder(spark: SparkSession, target: str, model_name: str) -> Location:
    """Return a unique, timestamped run folder, so that no run overwrites another's model."""
    started_at = datetime.now(timezone.utc)
    return (
        Location(spark, target)
        / f"{model_name}-{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


def report_run(scored: DataFrame, folder: Location, **metrics: object) -> ModelRun:
    """Log the quality figures and save them as ``quality.json``, which completes the run."""
    report = json.dumps(metrics)
    (folder / "quality.json").write_text(report)
    _LOG.info("%s: %s", folder.name, report)
    return ModelRun(scored, folder, metrics)
