"""Intermediate tables in the folder that all executors share.

A step that several later steps read is written once as Parquet instead of being recomputed. The
files survive a lost executor, and reading them back starts a short lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillroll.session import checkpoint_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new folder under the session's checkpoint folder and reads it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
