"""Session settings and shared storage locations.

Jobs never pick machine-local scratch space on their own: everything that is
written (result tables, landing files, published messages, stream
checkpoints) lives under the shared folder named by ``spark.checkpoint.dir``.
A session on one machine (a laptop or a test) without that setting gets a
fresh folder; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

EASTERN = "America/New_York"

# Settings the jobs rely on: adaptive execution, which coalesces small shuffle
# partitions, splits skewed join partitions and balances the table layout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join partition even when that costs a shuffle afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew handling."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When a local session names none, a new local folder is made and
    becomes its checkpoint folder. A
    cluster session must name one, as its executors share no local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="tickerpulse-")
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tickerpulse/{job}/{uuid.uuid4().hex}"
