"""Batches are rebalanced by data size to distribute expensive work across tasks."""

from pyspark.sql.functions import spark_partition_id

from tillflow.operators.rows import rebalance_batch
from tillflow.session import cached, overridden


def test_batch_skewed_to_one_partition_is_rebalanced_by_size(spark):
    batch_df = spark.range(0, 160_000, 1, 8).filter("id < 20000").toDF("seq")
    options = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with overridden(spark, options), cached(rebalance_batch(batch_df)) as rebalanced_df:
        partition_sizes = [
            size
            for _, size in rebalanced_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        rebalanced_df.columns == ["seq"]
        and sum(partition_sizes) == 20_000
        and max(partition_sizes) < 4_000
    )
