from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tests.support.builders import quote
from tickdock.operators.execution import cached


def _cached_bytes(spark):
    rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {info.id(): info.memSize() + info.diskSize() for info in rdd_infos}


def test_cached_messages_are_smaller_than_raw_text(spark):
    before = _cached_bytes(spark)
    with cached(spark.range(20_000).withColumn("line", lit(quote()))) as df:
        text_bytes = df.agg(F.sum(octet_length("line"))).first()[0]
        cache_size = sum(
            size
            for rdd_id, size in _cached_bytes(spark).items()
            if rdd_id not in before
        )
    assert 0 < cache_size < text_bytes / 2


def test_cached_applies_partition_count_and_preserves_session_config(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with cached(spark.range(1000).groupBy(col("id") % 100).count(), partitions=7) as df:
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        assert (df.count(), df.rdd.getNumPartitions()) == (100, 7)
