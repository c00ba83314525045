"""Bringing raw tables into the state that the database schema demands."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.functions.ordering import first_per_key
from gigloom.operators.quality import domain_rules, row_key
from gigloom.schemas import CASE_INSENSITIVE_KEYS, FOREIGN_KEYS, MARKET_TABLES, NULLABLE_COLUMNS, PRIMARY_KEYS, SCHEMAS, UNIQUE_KEYS
from gigloom.session import checkpointed
from gigloom.sources.tables import Tables


def _refuse(rows: DataFrame, condition, reason: str) -> DataFrame:
    return rows.withColumn("refused", F.coalesce("refused", F.when(condition, F.lit(reason))))


def _without_orphans(rows: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Refuse rows that refer to no kept row; references that may be missing become NULL."""
    for source, column, target, key in FOREIGN_KEYS:
        if source != table:
            continue
        found = kept[target].select(F.col(key).alias(column), F.lit(True).alias("found"))
        rows = rows.join(found, column, "left")
        lost = F.col("found").isNull() & F.col(column).isNotNull()
        if column in NULLABLE_COLUMNS:
            rows = rows.withColumn(column, F.when(~lost, F.col(column)))
        else:
            rows = _refuse(rows, lost, "orphan")
        rows = rows.drop("found")
    return rows


def _without_repeated_keys(rows: DataFrame, table: str) -> DataFrame:
    """Refuse all but the first row of each primary key, then of each unique key."""
    columns, primary = SCHEMAS[table].fieldNames(), PRIMARY_KEYS[table]
    if set(primary) == set(columns):
        return rows
    # Rows of one primary key differ in other columns; a hash of them tells which comes first.
    rows = rows.withColumn("tie", F.xxhash64(*columns))
    for keys, order in [(primary, "tie"), *((keys, primary[0]) for name, keys in UNIQUE_KEYS if name == table)]:
        rows = checkpointed(rows)
        named = {f"key{i}": F.lower(k) if k in CASE_INSENSITIVE_KEYS else F.col(k) for i, k in enumerate(keys)}
        left = first_per_key(rows.where("refused IS NULL").withColumns(named), list(named), order, "first")
        rows = _refuse(left, ~F.col("first"), "duplicate").select(*rows.columns).unionByName(rows.where("refused IS NOT NULL"))
    return rows.drop("tie")


def clean_tables(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The nine tables without rows that break the schema, and the dropped rows: table_name, row_key, reason.

    Tables are cleaned parents first, so a row also goes when what it refers to has gone.
    The reasons, in this order: ``invalid`` values, ``orphan`` references, ``duplicate``
    keys, of which the lowest primary key stays.  Identical rows count once.
    """
    kept, dropped = {}, None
    for table in MARKET_TABLES:
        invalid = reduce(or_, (condition for condition, *_ in domain_rules(table, form_rules=False)))
        rows = t[table].distinct().withColumn("refused", F.when(invalid, F.lit("invalid")))
        rows = checkpointed(_without_repeated_keys(_without_orphans(rows, table, kept), table))
        kept[table] = rows.where("refused IS NULL").select(*t[table].columns)
        gone = rows.where("refused IS NOT NULL").select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.col("refused").alias("reason"))
        dropped = gone if dropped is None else dropped.unionByName(gone)
    return kept, dropped.groupBy("table_name", "row_key").agg(F.max("reason").alias("reason"))
