"""Session settings and shared storage locations.

Jobs never pick a machine-local folder for data that must survive an executor
loss: intermediate tables and checkpoints go below the folder the cluster names
in ``spark.checkpoint.dir``. Written target tables go below
``spark.tableshift.targetDir`` when it is set, else below the checkpoint folder.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession

TARGET_DIR_CONF = "spark.tableshift.targetDir"
HOT_KEY_ROWS_CONF = "spark.tableshift.hotKeyRows"

# Settings a cluster session should carry for these jobs. AQE re-plans joins
# from real shuffle sizes, coalesces small partitions and splits skewed ones;
# the explicit salting in ``operators.joins`` covers hot keys on top of that.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``) is always used. Only a local-mode session
    without one gets a fresh scratch folder; on a cluster a missing setting is
    an error, since a machine-local folder would not survive an executor loss.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(posixpath.join(tempfile.mkdtemp(prefix="tableshift-"), "checkpoints"))
    else:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster."
        )
    return sc._jsc.sc().getCheckpointDir().get()


def target_root(spark: SparkSession) -> str:
    """Folder below which jobs write their target tables."""
    explicit = spark.conf.get(TARGET_DIR_CONF, None)
    if explicit:
        return explicit
    return posixpath.join(checkpoint_dir(spark), "tableshift-targets")


def hot_key_rows(spark: SparkSession, default: int = 2_000_000) -> int:
    """Rows above which a join key is treated as hot; it gets one salt for every so many."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(default)))


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
