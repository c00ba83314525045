"""Declared types, keys and rules of the marketplace tables, kept as data.

The quality checks, loaders and change jobs all read these declarations, so a
rule is stated once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
RATING_AVG = DecimalType(3, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "users": _struct(
        ("user_id", LongType()), ("name", StringType()), ("email", StringType()),
        ("department", StringType()), ("batch", IntegerType()), ("role_flag", StringType()),
        ("avatar_color", StringType()), ("created_at", TimestampNTZType()),
    ),
    "skills": _struct(("skill_id", LongType()), ("skill_name", StringType()), ("category", StringType())),
    "user_skills": _struct(("user_id", LongType()), ("skill_id", LongType())),
    "gigs": _struct(
        ("gig_id", LongType()), ("client_id", LongType()), ("title", StringType()),
        ("description", StringType()), ("budget", MONEY), ("deadline", DateType()),
        ("status", StringType()), ("created_at", TimestampNTZType()),
        ("submitted_at", TimestampNTZType()), ("completed_at", TimestampNTZType()),
    ),
    "gig_skill_required": _struct(("gig_id", LongType()), ("skill_id", LongType())),
    "bids": _struct(
        ("bid_id", LongType()), ("gig_id", LongType()), ("freelancer_id", LongType()),
        ("proposed_price", MONEY), ("message", StringType()), ("status", StringType()),
        ("submitted_at", TimestampNTZType()),
    ),
    "transactions": _struct(
        ("transaction_id", LongType()), ("gig_id", LongType()), ("amount", MONEY),
        ("payment_status", StringType()), ("completed_at", TimestampNTZType()),
    ),
    "reviews": _struct(
        ("review_id", LongType()), ("gig_id", LongType()), ("reviewer_id", LongType()),
        ("reviewee_id", LongType()), ("rating", IntegerType()), ("comment", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "disputes": _struct(
        ("dispute_id", LongType()), ("gig_id", LongType()), ("raised_by", LongType()),
        ("reason", StringType()), ("status", StringType()), ("resolved_by", LongType()),
        ("resolution", StringType()), ("created_at", TimestampNTZType()),
        ("resolved_at", TimestampNTZType()),
    ),
    "commands": _struct(
        ("seq", LongType()), ("ts", TimestampNTZType()), ("action", StringType()),
        ("actor_id", LongType()), ("body", StringType()),
    ),
    "gig_status_log": _struct(
        ("change_id", LongType()), ("gig_id", LongType()), ("old_status", StringType()),
        ("new_status", StringType()), ("changed_at", TimestampNTZType()),
    ),
    "command_feed": _struct(
        ("arrival_no", LongType()), ("seq", LongType()), ("ts", TimestampNTZType()),
        ("action", StringType()), ("actor_id", LongType()), ("body", StringType()),
    ),
    "sql_dump": _struct(("line_no", LongType()), ("line", StringType())),
}

# The nine tables of the marketplace database, in foreign-key order.
MARKET_TABLES = (
    "users", "skills", "user_skills", "gigs", "gig_skill_required",
    "bids", "transactions", "reviews", "disputes",
)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "skills": ("skill_id",),
    "user_skills": ("user_id", "skill_id"),
    "gigs": ("gig_id",),
    "gig_skill_required": ("gig_id", "skill_id"),
    "bids": ("bid_id",),
    "transactions": ("transaction_id",),
    "reviews": ("review_id",),
    "disputes": ("dispute_id",),
}

# Unique keys besides the primary keys; text keys compare lower-cased.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("users", ("email",)),
    ("skills", ("skill_name",)),
    ("bids", ("gig_id", "freelancer_id")),
    ("transactions", ("gig_id",)),
    ("reviews", ("gig_id", "reviewer_id", "reviewee_id")),
]
CASE_INSENSITIVE_KEYS = {"email", "skill_name"}

# (table, column, target table, target column) for the fourteen foreign keys.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("user_skills", "user_id", "users", "user_id"),
    ("user_skills", "skill_id", "skills", "skill_id"),
    ("gigs", "client_id", "users", "user_id"),
    ("gig_skill_required", "gig_id", "gigs", "gig_id"),
    ("gig_skill_required", "skill_id", "skills", "skill_id"),
    ("bids", "gig_id", "gigs", "gig_id"),
    ("bids", "freelancer_id", "users", "user_id"),
    ("transactions", "gig_id", "gigs", "gig_id"),
    ("reviews", "gig_id", "gigs", "gig_id"),
    ("reviews", "reviewer_id", "users", "user_id"),
    ("reviews", "reviewee_id", "users", "user_id"),
    ("disputes", "gig_id", "gigs", "gig_id"),
    ("disputes", "raised_by", "users", "user_id"),
    ("disputes", "resolved_by", "users", "user_id"),
]

# Columns that may hold NULL; every other column is declared NOT NULL.
NULLABLE_COLUMNS = {"created_at", "submitted_at", "completed_at", "resolved_by", "resolution", "resolved_at"}

# Allowed values of the enumerated columns, default first.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("users", "role_flag"): ("student", "admin"),
    ("gigs", "status"): ("Open", "In Progress", "Submitted", "Completed", "Disputed", "Cancelled"),
    ("bids", "status"): ("Pending", "Accepted", "Rejected", "Withdrawn"),
    ("transactions", "payment_status"): ("Pending", "Paid", "Refunded"),
    ("disputes", "status"): ("Open", "Under Review", "Resolved", "Rejected"),
}

# Declared maximum lengths, in characters, of the bounded text columns.
MAX_LENGTHS: dict[str, int] = {
    "name": 120, "email": 160, "department": 100, "avatar_color": 20,
    "skill_name": 80, "category": 80, "title": 160, "message": 500,
    "comment": 500, "reason": 600, "resolution": 600,
}

# Avatar colours handed out to new accounts, indexed by user_id mod 5.
AVATAR_COLOURS = ("coral", "blue", "mint", "yellow", "navy")

# Actions of the request log, and the body fields each one requires, in checking order.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "register": ("name", "email", "department", "batch"),
    "create_gig": ("title", "description", "budget", "deadline", "skills"),
    "edit_gig": ("gig_id", "title", "description", "budget", "deadline"),
    "delete_gig": ("gig_id",),
    "delete_bid": ("bid_id",),
    "create_bid": ("gig_id", "proposed_price", "message"),
    "accept_bid": ("bid_id",),
    "update_status": ("gig_id", "status"),
    "review": ("gig_id", "reviewee_id", "rating", "comment"),
    "dispute": ("gig_id", "reason"),
    "resolve_dispute": ("dispute_id", "resolution"),
}
ACTIONS = tuple(REQUIRED_FIELDS)

# Optional body fields that some actions read besides the required ones.
OPTIONAL_FIELDS: dict[str, tuple[str, ...]] = {
    "create_gig": ("new_id",),
    "edit_gig": ("skills",),
}

# Statuses a participant may set on a gig.
SETTABLE_STATUSES = ("Submitted", "Completed", "Disputed")
