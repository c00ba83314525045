"""Streaming reads of a table stored as a folder of files or as a single file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gigloom.schemas import SCHEMAS
from gigloom.sources import files
from gigloom.sources.tables import table_path


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table under its declared schema.

    New files dropped into the table's folder arrive as new micro-batches.  A
    table stored as one file is streamed by filtering its parent folder on the
    file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files.is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
