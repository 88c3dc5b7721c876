"""Where jobs keep intermediate and output data.

Intermediate results that must not be recomputed (numbered rows) are cut from their lineage with
a reliable ``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``. Outputs
of the query entry points go to ``tillroll.output.dir`` when set, else into a fresh folder under
the checkpoint folder. A session without a checkpoint folder gets one in its warehouse folder, which
executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tillroll.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set up for sessions lacking one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    shared = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or shared)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Base folder for job outputs written by the query entry points."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/tillroll-output"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the output root for one run of one job."""
    return f"{output_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
