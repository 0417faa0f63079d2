"""Keyed tables maintained from micro-batches.

A micro-batch's rows replace the stored rows with the same key, and only the
partitions they touch are rewritten. Replaying a micro-batch after a failure
writes the same rows again, so ``foreachBatch`` sinks built on this are
effectively exactly-once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlelake.session import checkpoint_root


def create_empty(spark: SparkSession, root: str, schema: T.StructType, partition_cols: list[str]) -> None:
    """Create an empty partitioned Parquet table where there is none, so readers and mergers find it.

    An existing table stays as it is: a restarted stream goes on with it.
    """
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_cols).parquet(root)


def replace_rows(spark: SparkSession, root: str, updates: DataFrame, key: list[str], partition_cols: list[str]) -> None:
    """Upsert ``updates`` into the table at ``root`` by ``key``, rewriting only touched partitions."""
    existing = spark.read.schema(updates.schema).parquet(root).select(*updates.columns)
    touched = updates.select(*partition_cols).distinct()
    keep = existing.join(touched, on=partition_cols, how="left_semi").join(updates.select(*key), on=key, how="left_anti")
    checkpoint_root(spark)
    merged = keep.unionByName(updates).checkpoint(eager=True)
    (
        merged.repartition(*partition_cols)
        .write.partitionBy(*partition_cols)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(root)
    )
