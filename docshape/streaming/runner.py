"""Starting file-sink streams and reading their versioned output back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, with changelogs in the checkpoint) in place
    of Spark's default in-memory store, so per-key state larger than executor memory is safe.  A
    session that names another store keeps it.  A query records its store in its checkpoint on
    the first run."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current is None or current.endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def run_to_files(stream: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Write a stream to a Parquet file sink; with ``once`` process what is available and stop."""
    use_disk_backed_state(stream.sparkSession)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def latest_versions(spark: SparkSession, path: str, key: list[str], version: str = "version") -> DataFrame:
    """The rows of the highest version per key from a change log written by a stateful stream."""
    log = spark.read.parquet(path)
    top = log.groupBy(*key).agg(F.max(version).alias("_v"))
    return log.join(top, key, "inner").filter(F.col(version) == F.col("_v")).drop("_v", version)


def latest_snapshots(spark: SparkSession, path: str, group: list[str], version: str = "version") -> DataFrame:
    """Rows of the newest snapshot per group, where each version of a group re-emits all its rows."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*group)
    return log.withColumn("_v", F.max(version).over(w)).filter(F.col(version) == F.col("_v")).drop("_v", version)
