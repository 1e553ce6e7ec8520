"""Durable running aggregates for play streams.

A streaming job keeps its running state in Spark's state store, under a
checkpoint folder, and emits the rows whose aggregate changed in each
micro-batch (``update`` mode).  Each micro-batch's changes are written to
``<state_dir>/updates/batch=<id>`` with ``overwrite``, so a batch replayed
after a failure replaces its own output instead of adding to it.  The current
value of a group is its row in the highest batch that touched it.

Reading the current values adds a snapshot of them once ``SNAPSHOT_BATCHES``
batches have passed since the last one; later reads start from it and skip the
batches it covers.  A snapshot counts only when its id stands in the list of
finished snapshots, so one that was cut short is never read.

Restarting a job with the same ``state_dir`` resumes from the last committed
batch: rows already counted are not read again, and rows not yet committed
are read once more and overwrite their batch's output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
SNAPSHOT_BATCHES = 50


def updates_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/updates"


def checkpoint_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/checkpoint"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table in ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def run_to_completion(
    stream: DataFrame,
    state_dir: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    query_name: str | None = None,
) -> None:
    """Process everything the source holds now, then stop.

    Without ``on_batch`` each micro-batch is written to the updates folder.
    """
    target = updates_path(state_dir)

    def default(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(state_dir))
        .foreachBatch(on_batch or default)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()


def latest_state(
    spark: SparkSession, state_dir: str, keys: Sequence[str], values: Sequence[str], schema: str
) -> DataFrame:
    """The current value of every group: its row from the highest batch that changed it.

    Call it between runs of the job, when every written batch is committed.
    ``schema`` (a DDL string of the key and value columns) lets an empty
    stream give an empty table with the right columns.
    """
    written = read_written(spark, updates_path(state_dir))
    if written is None:
        return spark.createDataFrame([], schema)
    snapshots = f"{state_dir.rstrip('/')}/snapshots"
    finished = read_written(spark, f"{snapshots}/finished")
    covered = -1 if finished is None else finished.agg(F.max("covered")).first()[0]
    newest = written.agg(F.max(BATCH)).first()[0]

    changes = written.select(*keys, *values, F.col(BATCH).cast("long").alias(BATCH))
    if covered >= 0:
        snapshot = spark.read.parquet(f"{snapshots}/{covered}").withColumn(BATCH, F.lit(covered).cast("long"))
        changes = changes.where(F.col(BATCH) > covered).unionByName(snapshot)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    current = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    if newest is None or newest - covered < SNAPSHOT_BATCHES:
        return current
    current.write.mode("overwrite").parquet(f"{snapshots}/{newest}")
    spark.range(1).select(F.lit(newest).cast("long").alias("covered")).write.mode("append").parquet(
        f"{snapshots}/finished"
    )
    return spark.read.parquet(f"{snapshots}/{newest}")
