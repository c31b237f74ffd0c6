import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal, collect_sorted_tuples
from tests.support.plans import explain_string
from tickdock.operators import joins

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with join key 0 in every third row and a few null keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 5000)
    return spark.range(ROW_COUNT).withColumn("key", key)


@pytest.fixture
def names(spark):
    rows = [
        (0, "again"),
        (None, "no key"),
        *((key, str(key)) for key in range(0, 5000, 2)),
    ]
    return make_df(spark, "key bigint, name string", rows)


@pytest.fixture
def shuffled_joins(settings):
    """Force shuffle joins with 12 partitions to simulate joining large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, names, how):
    salted_df = joins.salted_join(skewed, names, ["key"], how, spread_by=["id"])
    assert_rows_equal(salted_df, collect_sorted_tuples(skewed.join(names, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(
    skewed, names, shuffled_joins
):
    def max_partition_size(df):
        return max(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )

    lookup_df = names.filter("name != 'again'")
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) > ROW_COUNT / 3
    assert (
        max_partition_size(
            joins.salted_join(skewed, lookup_df, ["key"], "left", ["id"])
        )
        < ROW_COUNT / 6
    )


def test_lookup_is_broadcast_only_below_size_threshold(
    skewed, names, shuffled_joins, monkeypatch
):
    broadcast_df = joins.join_lookup(skewed, names, ["key"], "left", ["id"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    shuffled_df = joins.join_lookup(skewed, names, ["key"], "left", ["id"])
    assert "Broadcast" in explain_string(broadcast_df)
    assert "Broadcast" not in explain_string(shuffled_df)
    assert_rows_equal(shuffled_df, collect_sorted_tuples(broadcast_df))
