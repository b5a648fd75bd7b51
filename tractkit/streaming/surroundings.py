"""Convert surroundings archives as they arrive, each exactly once, resumable after a stop.

The archive table is read as a file stream. Every micro-batch goes through
``convert_pending``, which

1. drops archives already recorded in the ledger (finished earlier, possibly
   by a run whose stream checkpoint was lost),
2. writes each remaining archive's rows into its own partition of the output
   table (``archive_id``), overwriting only those partitions, so a retried
   batch replaces rather than duplicates a half-written archive, and
3. appends one ledger row per archive (converted or unreadable) - the ledger
   row is the completion mark and is written last.

The final state depends only on the set of archives, not on how they were
grouped into batches or in which order they arrived.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractkit.plans.surroundings import surroundings_rows
from tractkit.session import checkpoint_dir
from tractkit.sources.archives import unpack_archives
from tractkit.sources.sinks import with_partition_overwrite
from tractkit.sources.tables import is_folder, path_exists, table_path

LEDGER_SCHEMA = "path string, archive_id string, status string, rows bigint"


def _archive_id(path: str) -> F.Column:
    return F.sha2(F.col(path), 256)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/ledger"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def convert_pending(batch: DataFrame, out_dir: str) -> int:
    """Converts the archives of ``batch`` that have no ledger row yet; returns how many it handled."""
    spark = batch.sparkSession
    base = out_dir.rstrip("/")
    done = read_ledger(spark, base).select("path")
    todo = batch.select("path", "content").dropDuplicates(["path"]).join(done, "path", "left_anti")
    unpacked = unpack_archives(todo).cache()
    try:
        n = unpacked.select("path").distinct().count()
        if n == 0:
            return 0
        rows = surroundings_rows(unpacked).withColumn("archive_id", _archive_id("source_path"))
        with_partition_overwrite(spark, lambda: rows.write.mode("overwrite").partitionBy("archive_id")
                                 .parquet(f"{base}/data"))
        ledger = unpacked.groupBy("path").agg(
            F.when(F.bool_and("readable"), F.lit("converted")).otherwise(F.lit("unreadable")).alias("status"),
            F.coalesce(F.sum(F.when(F.col("readable"), F.size("lines"))), F.lit(0)).cast("bigint").alias("rows"),
        ).select("path", _archive_id("path").alias("archive_id"), "status", "rows")
        ledger.write.mode("append").parquet(f"{base}/ledger")
        return n
    finally:
        unpacked.unpersist()


def run_conversion_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, file_glob: str = "*.parquet", files_per_trigger: int = 1
) -> DataFrame:
    """Streams the archive files landing in ``landing_dir`` (names matching ``file_glob``) through
    ``convert_pending`` until caught up, then returns the final status."""
    base = out_dir.rstrip("/")
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(landing_dir).schema
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: convert_pending(batch, base))
        .option("checkpointLocation", f"{base}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return final_status(spark, base)


def final_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per archive path: converted or unreadable, and its converted line count."""
    return read_ledger(spark, out_dir).groupBy("path").agg(
        F.first("status").alias("status"), F.first("rows").cast("bigint").alias("rows")
    )


def incremental_surroundings_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the arrival stream over the delivered archives into ``out_dir`` (a fresh folder under the
    session's checkpoint folder by default) and returns the final per-archive status."""
    target = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/surroundings-{uuid.uuid4().hex}"
    table = table_path(data_dir, "surroundings_archives")
    if is_folder(spark, table):
        return run_conversion_stream(spark, table, target)
    return run_conversion_stream(spark, data_dir, target, file_glob="surroundings_archives*.parquet")
