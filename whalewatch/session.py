"""Session settings and the shared work folder.

Jobs that save artifacts or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh temporary folder, so tests and laptops work unchanged while a
cluster never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # also where a grouping on the same key follows the join
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # rank filters up to this bound (the cohort cap) are trimmed map-side
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (adaptive execution, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and artifacts.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a new temporary folder is made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="whalewatch-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder.

    Reliable checkpoints survive executor loss, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
