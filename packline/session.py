"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have to be shipped to every
# executor.  Beyond it the join is left to Spark's shuffle strategies and
# adaptive execution, which also split skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from spark.checkpoint.dir; jobs write below it so that every
    executor sees the same files and lineage can be cut reliably.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/packline/{name}-{uuid.uuid4().hex[:12]}"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when df has at most max_rows rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_side_table(big: DataFrame, side: DataFrame, on, how: str = "inner",
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a side table, broadcasting it only when its row count is checked small."""
    if fits_broadcast(side, max_rows):
        side = F.broadcast(side)
    return big.join(side, on, how)


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once and cut its lineage with a reliable checkpoint.

    For small aggregates that a plan uses several times: each use would
    otherwise recompute everything below it, because differently pruned
    copies of a subtree do not share their shuffles.  The checkpoint lives in
    the shared checkpoint folder, so it survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to the shared folder as a table, which takes a fifth of a checkpoint's room.

    For results with a row for each input row that several steps use.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
