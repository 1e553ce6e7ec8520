"""Session settings and the shared folder for checkpoints and job state.

Jobs never pick a machine-local folder on a cluster: lineage cuts and
streaming state go under the folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``setCheckpointDir``).  Only a
``local[...]`` session without such a setting gets a fresh temporary folder,
because there the driver's disk is the only disk.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # checkpoint files of DataFrames that are no longer referenced are removed
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # see keep_unions_unpartitioned
    "spark.sql.unionOutputPartitioning": "false",
}

UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep_unions_unpartitioned(spark: SparkSession) -> None:
    """Turn off the reuse of a union's input partitioning for this session.

    With it on, Spark can treat the union of two inputs that are each
    hash-partitioned on a column as partitioned on that column and skip the
    shuffle of a following aggregation.  On plans where both inputs come from
    one reused exchange this merged groups wrongly (a user counted twice), so
    jobs that union separately joined parts of one table call this first.
    """
    spark.conf.set(UNION_PARTITIONING, "false")


def build_session(
    master: str | None = None, app_name: str = "encore", conf: dict | None = None
) -> SparkSession:
    """A session with adaptive execution on; ``conf`` overrides any setting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, job state and lineage cuts.

    This is the folder the cluster names in ``spark.checkpoint.dir``, else the
    one set with ``setCheckpointDir``.  When neither is set and the session
    runs locally, a new temporary folder is created; on a cluster a missing
    setting is an error.  The SparkContext's checkpoint folder is set to it
    when unset, so ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    root = named or current
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="encore-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    Used where two readers must see exactly the same partitions, for instance
    range-partitioned data whose bounds come from sampling.  A lost executor
    then re-reads the checkpoint instead of recomputing different bounds.

    Nothing reads the shuffle files of ``df`` after that, so Spark removes them at once, not
    when the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # the setting holds for DataFrames made under it; ``df`` itself may be run again
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def hold(df: DataFrame) -> DataFrame:
    """Compute ``df`` and hold it in the executors' memory, on their disks only where it doesn't fit.

    For steps of a loop that the next ones replace, which then call ``unpersist``.  What an
    executor loses is computed again.
    """
    df = df.persist()
    df.count()
    return df
