"""Purging users or skills together with every row that depends on them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.schemas import MARKET_TABLES, SCHEMAS

Tables = Mapping[str, DataFrame]


def _ids(spark: SparkSession, keys: Iterable[int] | DataFrame) -> DataFrame:
    if isinstance(keys, DataFrame):
        return keys.select(F.col(keys.columns[0]).cast("long").alias("id")).distinct()
    return spark.createDataFrame([(int(k),) for k in keys], "id long").distinct()


def _hit(df: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is one of ``ids``."""
    return df.join(ids.withColumnRenamed("id", col), col, "left_semi")


def _minus(df: DataFrame, ids: DataFrame, col: str) -> DataFrame:
    return df.join(ids.withColumnRenamed("id", col), col, "left_anti").select(*df.columns)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(t: Tables, table: str, keys: Iterable[int] | DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove the given users or skills and their dependents, two levels deep; NULL out resolver references.

    ``keys`` is a list of ids or a one-column DataFrame of ids, so a purge of
    many accounts stays a set of semi- and anti-joins.  The removal counts
    look only at the removed rows (their distinct count), never re-count whole
    tables.  Returns one row per table (rows removed, references nulled) and
    the new tables.
    """
    spark = t["users"].sparkSession
    ids = _ids(spark, keys)
    new: dict[str, DataFrame] = {name: t[name] for name in MARKET_TABLES}
    removed: dict[str, DataFrame] = {}
    nulled = None
    if table == "skills":
        for name in ("skills", "user_skills", "gig_skill_required"):
            removed[name] = _hit(t[name], ids, "skill_id")
            new[name] = _minus(t[name], ids, "skill_id")
    elif table == "users":
        gone_gigs = _hit(t["gigs"], ids, "client_id").select(F.col("gig_id").alias("id")).distinct()
        removed["users"] = _hit(t["users"], ids, "user_id")
        removed["user_skills"] = _hit(t["user_skills"], ids, "user_id")
        removed["gigs"] = _hit(t["gigs"], ids, "client_id")
        removed["gig_skill_required"] = _hit(t["gig_skill_required"], gone_gigs, "gig_id")
        removed["bids"] = _union([_hit(t["bids"], gone_gigs, "gig_id"), _hit(t["bids"], ids, "freelancer_id")])
        removed["transactions"] = _hit(t["transactions"], gone_gigs, "gig_id")
        removed["reviews"] = _union([
            _hit(t["reviews"], gone_gigs, "gig_id"), _hit(t["reviews"], ids, "reviewer_id"), _hit(t["reviews"], ids, "reviewee_id"),
        ])
        removed["disputes"] = _union([_hit(t["disputes"], gone_gigs, "gig_id"), _hit(t["disputes"], ids, "raised_by")])
        new["users"] = _minus(t["users"], ids, "user_id")
        new["user_skills"] = _minus(t["user_skills"], ids, "user_id")
        new["gigs"] = _minus(t["gigs"], ids, "client_id")
        new["gig_skill_required"] = _minus(t["gig_skill_required"], gone_gigs, "gig_id")
        new["bids"] = _minus(_minus(t["bids"], gone_gigs, "gig_id"), ids, "freelancer_id")
        new["transactions"] = _minus(t["transactions"], gone_gigs, "gig_id")
        new["reviews"] = _minus(_minus(_minus(t["reviews"], gone_gigs, "gig_id"), ids, "reviewer_id"), ids, "reviewee_id")
        kept = _minus(_minus(t["disputes"], gone_gigs, "gig_id"), ids, "raised_by")
        hit = ids.select(F.col("id").alias("resolved_by"), F.lit(True).alias("__hit"))
        marked = kept.join(hit, "resolved_by", "left")
        nulled = marked.where(F.col("__hit")).drop("__hit").distinct()
        new["disputes"] = marked.select(*[
            F.when(F.col("__hit"), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "resolved_by" else F.col(c)
            for c in SCHEMAS["disputes"].fieldNames()
        ])
    else:
        raise ValueError("table must be 'users' or 'skills'")
    rows = []
    for name in MARKET_TABLES:
        if name in removed:
            count = removed[name].distinct().agg(F.count(F.lit(1)).cast("long").alias("rows_removed"))
        else:
            count = spark.range(1).select(F.lit(0).cast("long").alias("rows_removed"))
        n_nulled = nulled.agg(F.count(F.lit(1))).scalar() if (name == "disputes" and nulled is not None) else F.lit(0)
        rows.append(count.select(F.lit(name).alias("table_name"), "rows_removed", n_nulled.cast("long").alias("rows_nulled")))
    return _union(rows), new
