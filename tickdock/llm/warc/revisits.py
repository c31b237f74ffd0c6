"""Resolve revisit records to their original payloads so every crawled page is readable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickdock.operators.joins import join_lookup
from tickdock.session import materialize

_DIGEST_KEY = ["payload_digest"]
_LOCATION_COLUMNS = ["file", "offset"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in ``read_warc`` output by joining on its digest.

    Unmatched revisits keep a null payload. The row count is preserved, even if a payload is stored
    more than once or the input is empty. ``records`` is scanned several times, so persist it
    first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload")
    non_revisits = records.filter(~is_revisit)
    revisit_digests = materialize(
        revisits.select(_DIGEST_KEY).distinct(), "revisited-digests"
    )
    originals = join_lookup(
        non_revisits, revisit_digests, _DIGEST_KEY, "left_semi", _LOCATION_COLUMNS
    ).select(*_DIGEST_KEY, "payload")
    payloads = materialize(originals.dropDuplicates(_DIGEST_KEY), "revisited-payloads")
    return non_revisits.unionByName(
        join_lookup(revisits, payloads, _DIGEST_KEY, "left", _LOCATION_COLUMNS)
    )
