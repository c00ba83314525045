"""Table versions that share what did not change.

Every table is stored in ranges of its first key column.  A version is a manifest: for
each range, the version that wrote it last, its row count and a checksum.  Writing a
version compares checksums and stores only the ranges that differ, so its size follows
the change and not the tables.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.schemas import MARKET_TABLES, PRIMARY_KEYS, SCHEMAS
from gigloom.sources import files
from gigloom.sources.tables import Tables

RANGE_WIDTH = 1 << 20

_MANIFEST = "table_name string, range long, version long, n long, checksum decimal(38,0)"


def version_folder(root: str, version: int) -> str:
    return os.path.join(root, "versions", f"version={version}")


def _range_folder(root: str, table: str, version: int) -> str:
    return os.path.join(root, "ranges", table, f"version={version}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """The versions that were written completely, in ascending order."""
    base = os.path.join(root, "versions")
    names = [n for n in files.child_names(spark, base) if n.startswith("version=") and files.exists(spark, os.path.join(base, n, "_COMMITTED"))]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def commit(spark: SparkSession, root: str, version: int) -> None:
    files.touch(spark, os.path.join(version_folder(root, version), "_COMMITTED"))


def _manifest(spark: SparkSession, root: str, version: int) -> dict[tuple, tuple]:
    """(table, range) -> (version, rows, checksum); one entry per RANGE_WIDTH ids."""
    rows = spark.read.schema(_MANIFEST).parquet(os.path.join(version_folder(root, version), "manifest")).collect()
    return {(r.table_name, r.range): (r.version, r.n, r.checksum) for r in rows}


def read_version(spark: SparkSession, root: str, version: int) -> Tables:
    """The nine tables as of a version."""
    paths: dict[str, list[str]] = {name: [] for name in MARKET_TABLES}
    for (table, part), (stored, *_) in _manifest(spark, root, version).items():
        paths[table].append(os.path.join(_range_folder(root, table, stored), f"range={part}"))
    return Tables(spark, frames={
        name: spark.read.schema(SCHEMAS[name]).parquet(*sorted(found)) if found else spark.createDataFrame([], SCHEMAS[name])
        for name, found in paths.items()})


def write_version(spark: SparkSession, root: str, version: int, tables: Mapping[str, DataFrame], earlier: int | None = None,
                  width: int = RANGE_WIDTH) -> dict[str, int]:
    """Store the ranges in which ``tables`` differ from an earlier version; returns how many of each table were written.

    The version counts only after ``commit``.  Writing it again replaces its own files.
    """
    old = _manifest(spark, root, earlier) if earlier is not None else {}
    ranged, sums = {}, None
    for name in MARKET_TABLES:
        columns = SCHEMAS[name].fieldNames()
        part = F.coalesce(F.floor(F.col(PRIMARY_KEYS[name][0]) / width), F.lit(-1)).cast("long")
        ranged[name] = tables[name].select(*columns, part.alias("range"))
        found = ranged[name].groupBy("range").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("checksum"))
        found = found.select(F.lit(name).alias("table_name"), "range", "n", "checksum")
        sums = found if sums is None else sums.unionByName(found)
    manifest, changed = [], {name: [] for name in MARKET_TABLES}
    for name, part, n, checksum in sums.collect():
        stored = old.get((name, part))
        if stored is None or stored[1:] != (n, checksum):
            changed[name].append(part)
            stored = (version, n, checksum)
        manifest.append((name, part, *stored))
    for name, parts in changed.items():
        if parts:
            rows = ranged[name].where(F.col("range").isin(parts)).repartition("range")
            rows.write.mode("overwrite").partitionBy("range").parquet(_range_folder(root, name, version))
    spark.createDataFrame(manifest, _MANIFEST).write.mode("overwrite").parquet(os.path.join(version_folder(root, version), "manifest"))
    return {name: len(parts) for name, parts in changed.items()}
