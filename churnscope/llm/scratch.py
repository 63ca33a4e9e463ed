"""Intermediate results in the folder that the cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It is taken from `spark.checkpoint.dir`. A local session without that setting gets a
    temporary folder; a cluster must name one that all its machines share.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="churnscope-checkpoints-"))
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """Compute `frame` once, into the shared checkpoint folder, and read it from there.

    A lost executor loses none of it. Spark deletes the files after use where
    `spark.cleaner.referenceTracking.cleanCheckpoints` is on.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Write `frame` as a Parquet table into the shared folder and read it back.

    Better than `saved` for a chain of many joins: a checkpoint keeps all that Spark knows of its
    columns from earlier joins, and planning takes longer with each of them.
    """
    path = f"{shared_folder(frame.sparkSession)}/tables/{uuid.uuid4()}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
