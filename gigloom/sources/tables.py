"""Typed scans and snapshots of the marketplace tables.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
part files).  Reads always apply the declared schema, so no type is inferred.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gigloom.schemas import SCHEMAS


class Tables(dict):
    """Named DataFrames of one version of the marketplace, loaded lazily by name.

    ``issued`` may name the last id given out per table, where earlier requests took ids
    that no stored row shows any more.  ``single`` names tables known to hold each row once.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: Mapping[str, DataFrame] | None = None,
                 issued: Mapping[str, int] | None = None, single: Iterable[str] = ()):
        super().__init__(frames or {})
        self.spark = spark
        self.folder = folder
        self.issued = dict(issued or {})
        self.single = frozenset(single)

    def __missing__(self, name: str) -> DataFrame:
        if self.folder is None:
            raise KeyError(name)
        df = read_table(self.spark, self.folder, name)
        self[name] = df
        return df

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new version with some tables swapped; the rest still come from the same folder."""
        out = Tables(self.spark, self.folder, dict(self), self.issued, self.single - frames.keys())
        out.update(frames)
        return out


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table under its declared schema (partition folders add no column)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """The marketplace tables of one folder; each is scanned only when first used."""
    return Tables(spark, folder)


def check_schema(spark: SparkSession, folder: str, name: str) -> None:
    """Fail when the stored columns or types differ from the declared ones.

    Reads only the file footers; nothing is coerced.
    """
    stored = spark.read.parquet(table_path(folder, name)).schema
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise ValueError(f"{name}: stored columns {got} do not match declared {want}")


def write_tables(frames: Mapping[str, DataFrame], folder: str, names: Iterable[str] | None = None,
                 partition_by: Mapping[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write each table under ``folder``, optionally partitioned by a column per table."""
    partition_by = dict(partition_by or {})
    for name in names or frames.keys():
        df = frames[name]
        if name in SCHEMAS:
            extra = [c for c in df.columns if c not in SCHEMAS[name].fieldNames()]
            df = df.select(*SCHEMAS[name].fieldNames(), *extra)
        writer = df.write.mode(mode)
        part = partition_by.get(name)
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(table_path(folder, name))
