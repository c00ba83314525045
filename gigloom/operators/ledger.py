"""Reconciling the settlement ledger with the settlement rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigloom.schemas import MONEY

Tables = Mapping[str, DataFrame]


def reconcile_ledger(t: Tables) -> DataFrame:
    """Gigs and transactions where the ledger and the rule disagree: missing, amount, not_completed, orphan."""
    accepted = (
        t["bids"].where(F.col("status") == "Accepted").distinct()
        .groupBy("gig_id").agg(F.max("proposed_price").alias("top_price"))
    )
    gigs = t["gigs"].select("gig_id", "status", "budget").join(accepted, "gig_id", "left").select(
        "gig_id", "status", F.coalesce("top_price", "budget").cast(MONEY).alias("expected")
    )
    tx = t["transactions"].select("transaction_id", "gig_id", "amount")
    j = tx.join(gigs.withColumn("gig_found", F.lit(True)), "gig_id", "full_outer")
    found = F.coalesce("gig_found", F.lit(False))
    has_tx = F.col("transaction_id").isNotNull()
    settled_state = F.col("status").isin("Completed", "Disputed")
    issue = (
        F.when(~has_tx & (F.col("status") == "Completed"), F.lit("missing"))
        .when(has_tx & ~found, F.lit("orphan"))
        .when(has_tx & F.coalesce(settled_state, F.lit(False)) & (F.col("amount") != F.col("expected")), F.lit("amount"))
        .when(has_tx & found & ~F.coalesce(settled_state, F.lit(False)), F.lit("not_completed"))
    )
    return j.select(
        "gig_id", "transaction_id", issue.alias("issue"),
        F.col("amount").alias("ledger_amount"),
        F.when(found, F.col("expected")).alias("expected_amount"),
    ).where(F.col("issue").isNotNull())


# Reference SQL (DuckDB dialect) stating the result above over views named after the tables.
LEDGER_DISCREPANCIES_SQL = """WITH a AS (
  SELECT gig_id, max(proposed_price) AS top_price FROM (SELECT DISTINCT * FROM bids) WHERE status = 'Accepted' GROUP BY gig_id),
g AS (SELECT g.gig_id, g.status, coalesce(a.top_price, g.budget)::DECIMAL(10,2) AS expected FROM gigs g LEFT JOIN a USING (gig_id))
SELECT g.gig_id, NULL::BIGINT AS transaction_id, 'missing' AS issue, NULL::DECIMAL(10,2) AS ledger_amount, g.expected AS expected_amount
FROM g WHERE g.status = 'Completed' AND NOT EXISTS (SELECT 1 FROM transactions t WHERE t.gig_id = g.gig_id)
UNION ALL
SELECT t.gig_id, t.transaction_id,
  CASE WHEN g.gig_id IS NULL THEN 'orphan'
       WHEN g.status IN ('Completed', 'Disputed') AND t.amount <> g.expected THEN 'amount'
       WHEN g.status NOT IN ('Completed', 'Disputed') THEN 'not_completed' END AS issue,
  t.amount AS ledger_amount, g.expected AS expected_amount
FROM transactions t LEFT JOIN g ON g.gig_id = t.gig_id
WHERE g.gig_id IS NULL OR (g.status IN ('Completed', 'Disputed') AND t.amount <> g.expected)
   OR g.status NOT IN ('Completed', 'Disputed')"""
