"""Parallel extract of the marketplace tables from a MySQL-compatible database over JDBC.

Each table is read in ``num_partitions`` key ranges on its first key column,
so every executor opens its own connection and reads one range; the bounds
come from one ``min``/``max`` query per table.  Rows are cast to the declared
schema afterwards.  TLS is requested through the connection properties.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.schemas import MARKET_TABLES, PRIMARY_KEYS, SCHEMAS

# Connection properties that make MySQL Connector/J refuse an unencrypted link.
TLS_PROPERTIES = {"sslMode": "REQUIRED"}


def connection_properties(user: str, password: str, tls: bool = False, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    props = {"user": user, "password": password}
    if tls:
        props.update(TLS_PROPERTIES)
    props.update(extra or {})
    return props


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    """The smallest and largest key of a table, read with one pushed-down aggregate query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str], num_partitions: int = 64) -> DataFrame:
    """One table read in parallel key ranges and cast to its declared schema."""
    key = PRIMARY_KEYS[table][0]
    bounds = key_bounds(spark, url, table, key, properties)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=dict(properties))
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url, table, column=key, lowerBound=lo, upperBound=hi + 1,
            numPartitions=max(1, min(num_partitions, hi - lo + 1)), properties=dict(properties),
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def extract_from_database(spark: SparkSession, url: str, properties: Mapping[str, str], num_partitions: int = 64) -> dict[str, DataFrame]:
    """All nine tables, each as a partitioned JDBC read; write them with ``write_tables`` to snapshot."""
    return {name: read_jdbc_table(spark, url, name, properties, num_partitions) for name in MARKET_TABLES}
