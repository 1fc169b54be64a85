"""Where jobs keep work files: a fresh folder under the session's checkpoint directory.

On a cluster, `spark.checkpoint.dir` names a shared folder every executor can
reach; work folders are created below it, one per run, and never reused.  Only
when the session has no checkpoint directory at all (a local session, as in
tests) is a local one created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only if none is configured."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tiered-etl-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path for a new, unique work folder of this run (created by the first write into it)."""
    return f"{checkpoint_root(spark)}/tiered-etl/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder below the session's shared checkpoint folder, and read from there.

    Later steps neither compute it again nor depend on the executors that did.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
