"""Jobs over one folder of marketplace tables that check, convert, change or publish data.

Each ``*_job(spark, folder)`` reads the tables in ``folder``; jobs that
change tables write the new versions and their per-command outcomes under a
fresh folder of the shared output root and return the outcomes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigloom.operators import cascade, changes, cleaning, conform, ledger, quality, triggers
from gigloom.plans.runs import read_result, run_change, write_run
from gigloom.sources.tables import load_tables


# ---------------------------------------------------------------- checks and conversions

def check_required_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required(load_tables(spark, folder))


def check_emails_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_emails(load_tables(spark, folder))


def check_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(load_tables(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(load_tables(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(load_tables(spark, folder))


def quality_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the violation report and its per-table, per-rule totals; return the report."""
    report = quality.quality_report(load_tables(spark, folder))
    run = write_run(spark, "quality_audit", {"report": report})
    written = read_result(spark, run, "report")
    quality.violation_totals(written).write.parquet(os.path.join(run, "totals.parquet"))
    return written


def load_clean_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine tables as the schema demands them; return the rows dropped, each with its reason."""
    def compute():
        tables, dropped = cleaning.clean_tables(load_tables(spark, folder))
        return dropped, tables
    return run_change(spark, "load_clean_tables", compute)


def normalize_deadlines_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform.normalize_deadlines(load_tables(spark, folder))


def conform_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_rows(load_tables(spark, folder))


def authorize_commands_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform.authorize_commands(load_tables(spark, folder))


def assign_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform.assign_ids(load_tables(spark, folder))


def reconcile_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.reconcile_ledger(load_tables(spark, folder))


# ---------------------------------------------------------------- bulk changes

def register_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "register_users", lambda: changes.register_users(load_tables(spark, folder)))


def create_gigs_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "create_gigs", lambda: changes.create_gigs(load_tables(spark, folder)))


def edit_gigs_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "edit_gigs", lambda: changes.edit_gigs(load_tables(spark, folder)))


def replace_gig_skills_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "replace_gig_skills", lambda: changes.replace_gig_skills(load_tables(spark, folder)))


def delete_gigs_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "delete_gigs", lambda: changes.delete_gigs(load_tables(spark, folder)))


def create_bids_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "create_bids", lambda: changes.create_bids(load_tables(spark, folder)))


def withdraw_bids_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "withdraw_bids", lambda: changes.withdraw_bids(load_tables(spark, folder)))


def accept_bids_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "accept_bids", lambda: changes.accept_bids(load_tables(spark, folder)))


def update_statuses_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "update_statuses", lambda: changes.update_statuses(load_tables(spark, folder)))


def add_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "add_reviews", lambda: changes.add_reviews(load_tables(spark, folder)))


def raise_disputes_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "raise_disputes", lambda: changes.raise_disputes(load_tables(spark, folder)))


def resolve_disputes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply resolutions; writes the changed disputes, the new disputes table and the rejects."""
    t = load_tables(spark, folder)
    return run_change(
        spark, "resolve_disputes", lambda: changes.resolve_disputes(t),
        extra=lambda _: {"rejects": changes.resolution_rejects(t)},
    )


def cascade_delete_job(spark: SparkSession, folder: str, table: str = "users", keys=(2,)) -> DataFrame:
    """Purge accounts (by default account 2, the busiest client) with everything that depends on them."""
    return run_change(spark, "cascade_delete", lambda: cascade.cascade_delete(load_tables(spark, folder), table, keys))


def start_accepted_gigs_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "start_accepted_gigs", lambda: triggers.start_accepted_gigs(load_tables(spark, folder)))


def settle_completed_gigs_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_change(spark, "settle_completed_gigs", lambda: triggers.settle_completed_gigs(load_tables(spark, folder)))


def accept_and_settle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Interleaved acceptances and status changes in seq order; writes bids, gigs and the ledger."""
    return run_change(spark, "accept_and_settle", lambda: changes.accept_and_settle(load_tables(spark, folder)))
