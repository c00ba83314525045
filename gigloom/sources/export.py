"""JSON Lines export of listing rows, keeping NULL fields and money as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_json_lines(feed: DataFrame) -> DataFrame:
    """(gig_id, line): one JSON object per feed row with every key present, NULLs as null."""
    record = F.struct(
        "gig_id", "title", "description",
        F.col("budget").cast("string").alias("budget"),
        "deadline", "status",
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        "client_id", "client_name", "department", "bid_count", "skills",
    )
    return feed.select("gig_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("line"))


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text files, one object per line."""
    lines.select("line").write.mode("errorifexists").text(path)
