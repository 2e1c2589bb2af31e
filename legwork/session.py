"""Session settings shared by every entry point."""

import tempfile

from pyspark.sql import SparkSession

# A repeated JSON key keeps its last value, as a JSON object decoder does.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
CACHE_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the parsers and the reading of many files rely on, and return the session."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    # Kept rows get as few partitions as they need; else each later step has a task, and each table a file, per shuffle partition.
    spark.conf.set(CACHE_CONF, "true")
    # By default Spark starts a task for each path it looks up, which takes far longer than the look.
    spark.conf.set(LISTING_CONF, str(4 * spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from the session.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. Where
    neither is set, a session that runs in one process gets a new temporary
    folder; on a cluster this raises, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()
