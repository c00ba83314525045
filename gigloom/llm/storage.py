"""Written intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame

from gigloom.session import output_root

# Of rows of a few numbers each.
PARTITION_ROWS = 100_000


def new_folder(spark, purpose: str) -> str:
    """A folder under the shared root that no earlier run used (not created yet)."""
    return f"{output_root(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def release_unused_memory() -> None:
    """Give back what Arrow keeps for later use in this process.

    Python workers outlive their tasks, and what a batch of texts took would stay with each of them.
    """
    pa.default_memory_pool().release_unused()


def gathered(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, known to have ``most_rows`` rows or fewer, in no more partitions than these fill.

    A small table is then not scattered over as many files as its last shuffle had partitions.
    """
    return df.coalesce(max(1, -(-most_rows // PARTITION_ROWS)))


def written(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once, compressed, and continue from the files.

    Later steps reread the files instead of recomputing them, also after an
    executor is lost.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
