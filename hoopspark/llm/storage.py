"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold.
BROADCAST_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a scratch folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread of files, not a new
    computation. The files stay until the checkpoint folder is cleaned.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Store ``frame``; mark it for broadcasting if its counted rows allow it, else leave the join to shuffle."""
    frame = stored(frame)
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame
