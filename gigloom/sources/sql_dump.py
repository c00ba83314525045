"""The marketplace tables out of a logical SQL dump, read line by line in parallel.

A dump holds ``INSERT INTO `t` (`a`, ...) VALUES (...),(...);`` lines that name their
columns.  Each line is parsed where it lies and then falls into its rows, so the tasks
that type and write them don't depend on how many rows one line holds.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from gigloom.plans.runs import PARTITIONING, with_status_partition
from gigloom.schemas import MARKET_TABLES, PRIMARY_KEYS, SCHEMAS
from gigloom.session import new_run_dir
from gigloom.sources.tables import read_table, table_path, write_tables

# A quoted text with backslash escapes and doubled quotes, any value, and one row of values.
# Possessive repetition keeps long texts from recursing or backtracking.
_TEXT = r"'(?:[^'\\]++|\\.|'')*+'"
_VALUE = rf"(?:{_TEXT}|[^\s',();][^',();]*+)"
_ROW = rf"\(\s*+{_VALUE}(?:\s*+,\s*+{_VALUE})*+\s*+\)"
_HEAD = r"^\s*+INSERT INTO `([^`]++)` \(([^)]*+)\) VALUES\s*+"
_STATEMENT = rf"(?s){_HEAD}{_ROW}(?:\s*+,\s*+{_ROW})*+\s*+;\s*+$"

# What a backslash and a letter stand for; before any other character the backslash is dropped.
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "0": "\0", "Z": "\x1a", "%": "\\%", "_": "\\_"}


def _unquoted(literal: Column) -> Column:
    """The value of an SQL literal as text; NULL for an unquoted NULL."""
    known = F.create_map(*[F.lit(x) for pair in _ESCAPES.items() for x in pair])

    def plain(part: Column) -> Column:
        letter = F.substring(part, 2, 1)
        return (F.when(part == "''", F.lit("'"))
                .when(part.startswith("\\"), F.coalesce(F.try_element_at(known, letter), letter))
                .otherwise(part))

    inner = F.substring(literal, F.lit(2), F.length(literal) - 2)
    parts = F.regexp_extract_all(inner, F.lit(r"(?s)\\.|''|[^'\\]++"), F.lit(0))
    text = F.when(F.contains(inner, F.lit("\\")) | F.contains(inner, F.lit("''")), F.array_join(F.transform(parts, plain), "")).otherwise(inner)
    bare = F.rtrim(literal)
    return F.when(literal.startswith("'"), text).when(F.upper(bare) != "NULL", bare)


def parse_dump(dump: DataFrame) -> DataFrame:
    """The rows of all INSERT lines: line_no, position, table_name, columns, values, reason.

    A line that isn't a whole statement, because it was cut off or damaged, gives one row
    without values and the reason ``broken_line``: a database would run none of it.  A row
    with more or fewer values than columns gets ``column_count``, one of a table outside
    the marketplace ``unknown_table``.  Other lines (comments, settings, locks) give nothing.
    """
    lines = dump.where(F.ltrim("line").startswith("INSERT INTO")).select(
        "line_no", F.col("line").rlike(_STATEMENT).alias("whole"),
        F.regexp_extract("line", r"^\s*+INSERT INTO `([^`]++)`", 1).alias("table_name"),
        F.regexp_extract_all(F.regexp_extract("line", _HEAD, 2), F.lit("`([^`]++)`"), F.lit(1)).alias("columns"),
        F.regexp_replace("line", F.lit(_HEAD), F.lit("")).alias("tail"))
    found = F.when(F.col("whole"), F.regexp_extract_all("tail", F.lit(f"(?s){_ROW}"), F.lit(0)))
    rows = lines.select("line_no", "table_name", "columns", "whole", F.posexplode_outer(found).alias("position", "row"))
    literals = F.regexp_extract_all("row", F.lit(f"(?s){_VALUE}"), F.lit(0))
    rows = rows.select("line_no", "position", "table_name", "columns", "whole", F.transform(literals, _unquoted).alias("values"))
    reason = (F.when(~F.col("whole"), "broken_line").when(~F.col("table_name").isin(*MARKET_TABLES), "unknown_table")
              .when(F.size("columns") != F.size("values"), "column_count"))
    return rows.select("line_no", "position", "table_name", "columns", "values", reason.alias("reason"))


def typed_rows(rows: DataFrame, table: str) -> DataFrame:
    """Parsed rows of one table under its declared types, with line_no, position and bad_column.

    Columns that the table doesn't have, such as password hashes, are left out; missing
    ones and zero dates are NULL.  ``bad_column`` names the first value that doesn't fit
    its type.
    """
    fields = SCHEMAS[table].fields
    given = {f.name: F.try_element_at("values", F.array_position("columns", f.name).cast("int")) for f in fields}
    # Position 0 means that the statement doesn't name the column.
    given = {c: F.when(F.array_contains("columns", c), x) for c, x in given.items()}
    for f in fields:
        if isinstance(f.dataType, (DateType, TimestampNTZType)):
            given[f.name] = F.when(~given[f.name].startswith("0000-00-00"), given[f.name])
    raw = rows.select("line_no", "position", *[x.alias(f"raw_{c}") for c, x in given.items()])
    typed = raw.select("*", *[F.col(f"raw_{f.name}").try_cast(f.dataType).alias(f.name) for f in fields])
    bad = F.coalesce(*[F.when(F.col(f"raw_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in fields])
    return typed.select("line_no", "position", *SCHEMAS[table].fieldNames(), bad.alias("bad_column"))


def first_by_key(rows: DataFrame) -> DataFrame:
    """Parsed rows, those that repeat the primary key of an earlier one marked ``repeated_key``."""
    keys = F.create_map(*[x for t, cols in PRIMARY_KEYS.items() for x in (F.lit(t), F.array(*map(F.lit, cols)))])
    named = F.map_from_arrays("columns", "values")
    key = F.when(F.col("reason").isNull(), F.transform(F.element_at(keys, F.col("table_name")), lambda c: F.try_element_at(named, c)))
    good = rows.where("reason IS NULL").select("*", key.alias("key"))
    first = good.groupBy("table_name", "key").agg(F.min(F.struct("line_no", "position")).alias("first"))
    marked = good.join(first, ["table_name", "key"]).withColumn(
        "reason", F.when(F.struct("line_no", "position") != F.col("first"), F.lit("repeated_key")))
    return marked.select(*rows.columns).unionByName(rows.where("reason IS NOT NULL"))


def extract_dump(spark: SparkSession, dump: DataFrame, out_folder: str) -> None:
    """Write the nine tables of a dump and, beside them, ``rejects`` with the reason for each line or row left out."""
    parsed = os.path.join(out_folder, "parsed")
    first_by_key(parse_dump(dump)).write.partitionBy("table_name").parquet(parsed)
    rows = spark.read.parquet(parsed)
    tables, rejects = {}, rows.where("reason IS NOT NULL").select("table_name", "line_no", "position", "reason", F.lit(None).cast("string").alias("column_name"))
    for name in MARKET_TABLES:
        typed = typed_rows(rows.where((F.col("table_name") == name) & F.col("reason").isNull()), name)
        tables[name] = typed.where("bad_column IS NULL").drop("line_no", "position", "bad_column")
        rejects = rejects.unionByName(typed.where("bad_column IS NOT NULL").select(
            F.lit(name).alias("table_name"), "line_no", "position", F.lit("bad_value").alias("reason"), F.col("bad_column").alias("column_name")))
    write_tables(with_status_partition(tables), out_folder, partition_by=PARTITIONING)
    rejects.write.parquet(table_path(out_folder, "rejects"))


def extract_sql_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine tables that the dump in ``folder`` holds, and what could not be read.

    Returns one row per table: table_name, rows_written, and rejected, the lines and rows
    left out.
    """
    out = new_run_dir(spark, "sql_dump")
    extract_dump(spark, spark.read.schema(SCHEMAS["sql_dump"]).parquet(table_path(folder, "sql_dump")), out)
    counts = [read_table(spark, out, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_written")) for name in MARKET_TABLES]
    written = counts[0]
    for row in counts[1:]:
        written = written.unionByName(row)
    rejected = spark.read.parquet(table_path(out, "rejects")).groupBy("table_name").agg(F.count("*").alias("rejected"))
    return written.join(rejected, "table_name", "left").select("table_name", "rows_written", F.coalesce("rejected", F.lit(0)).alias("rejected"))
