"""Table checks: required fields, email form, domains, unique keys and foreign keys.

Every check returns violations as (table_name, row_key, rule, column_name).
The per-table checks make one pass over each table and emit all of a row's
violations with a single ``explode``.  Checks that bring equal keys together
cut a table into parts of ``PART_ROWS`` rows: sorted ids compress so well that
parts sized by their bytes would hold a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigloom.functions.text import server_trim
from gigloom.schemas import (
    CASE_INSENSITIVE_KEYS,
    ENUMS,
    FOREIGN_KEYS,
    MARKET_TABLES,
    MAX_LENGTHS,
    NULLABLE_COLUMNS,
    PRIMARY_KEYS,
    REQUIRED_FIELDS,
    SCHEMAS,
    UNIQUE_KEYS,
)

Tables = Mapping[str, DataFrame]

PART_ROWS = 1 << 19
# Targets of this many rows or fewer are sent to every task of a reference check.
SMALL_TARGET = 50_000

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "column_name")

# Well-formed account email: local part of 1 to 64 letters, digits or . _ % + -
# with no leading, trailing or doubled dot; two or more domain labels of letters,
# digits and inner hyphens, 1 to 63 long; a final label of at least two letters.
EMAIL_RE = (
    r"^(?=[^@]{1,64}@)[A-Za-z0-9_%+-]+(\.[A-Za-z0-9_%+-]+)*"
    r"@([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+[A-Za-z]{2,63}\z"
)


def row_key(table: str) -> Column:
    """The row's primary key values as decimal text joined by ','."""
    return F.concat_ws(",", *[F.col(k).cast("string") for k in PRIMARY_KEYS[table]])


def _row_counts(t: Tables) -> dict[str, int]:
    """Rows of each table, read from the file footers."""
    counts = _union([t[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("name"), "n") for n in MARKET_TABLES])
    return {r.name: r.n for r in counts.collect()}


def _parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal keys in one part, and about ``PART_ROWS`` of its ``rows`` in each."""
    return df.repartition(-(-rows // PART_ROWS) or 1, *keys)


def _without_target(src: DataFrame, targets: DataFrame, col: str, src_rows: int, target_rows: int) -> DataFrame:
    """Rows of ``src`` whose ``col`` is not among ``targets``.

    Only the targets are held in memory, so a value shared by many rows costs nothing.
    """
    if target_rows <= SMALL_TARGET:
        return src.join(F.broadcast(targets), col, "left_anti")
    rows = max(src_rows, target_rows)
    return _parts(src, rows, col).join(_parts(targets, rows, col).hint("shuffle_hash"), col, "left_anti")


def _violations(df: DataFrame, table: str, checks: list[tuple[Column, str, str]]) -> DataFrame:
    if not checks:
        return _empty(df)
    found = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for cond, rule, col in checks]),
        lambda s: s.isNotNull(),
    )
    return df.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.explode(found).alias("v")).select(
        "table_name", "row_key", "v.rule", "v.column_name"
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, row_key string, rule string, column_name string")


def is_well_formed_email(col: Column) -> Column:
    return F.coalesce(col.rlike(EMAIL_RE), F.lit(False))


def check_emails(t: Tables) -> DataFrame:
    """Accounts whose email is not a well-formed address."""
    users = t["users"].where(~is_well_formed_email(F.col("email")))
    return users.select(
        F.lit("users").alias("table_name"), row_key("users").alias("row_key"),
        F.lit("bad_email").alias("rule"), F.lit("email").alias("column_name"),
    ).distinct()


def check_required(t: Tables) -> DataFrame:
    """For each decodable request of a known action, the first required body field that is missing or blank.

    The body is parsed once into a map of field to value, and the action's
    required-field list is scanned with one higher-order ``filter``, so the
    expression stays the same size however many actions and fields there are.
    Repeated deliveries give identical report rows, so the small report is
    de-duplicated instead of the raw log.
    """
    body = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    required = F.create_map(*[x for a, fs in REQUIRED_FIELDS.items() for x in (F.lit(a), F.array(*[F.lit(f) for f in fs]))])
    cmds = t["commands"].where(F.col("action").isin(*REQUIRED_FIELDS)).select(
        "seq", body.alias("fields"), F.element_at(required, F.col("action")).alias("required")
    )

    def fails(name):
        value = F.try_element_at(F.col("fields"), name)
        kind = F.schema_of_variant(value)
        return (
            value.isNull()
            | (kind == "VOID")
            | ((kind == "BOOLEAN") & ~F.variant_get(value, "$", "boolean"))
            | ((kind == "STRING") & (server_trim(F.variant_get(value, "$", "string")) == ""))
        )

    first = F.when(F.col("fields").isNotNull(), F.try_element_at(F.filter("required", fails), F.lit(1)))
    out = cmds.select("seq", first.alias("column_name")).where(F.col("column_name").isNotNull())
    return out.select(
        F.lit("commands").alias("table_name"), F.col("seq").cast("string").alias("row_key"),
        F.lit("missing_field").alias("rule"), "column_name",
    ).distinct()


def domain_rules(table: str, form_rules: bool) -> list[tuple[Column, str, str]]:
    """What a table's columns must not hold, as (condition, rule, column)."""
    checks: list[tuple[Column, str, str]] = []
    for field in SCHEMAS[table].fields:
        c = F.col(field.name)
        if field.name not in NULLABLE_COLUMNS:
            checks.append((c.isNull(), "not_null", field.name))
        allowed = ENUMS.get((table, field.name))
        if allowed:
            checks.append((F.coalesce(~c.isin(*allowed), F.lit(False)), "enum", field.name))
        if field.name in MAX_LENGTHS:
            checks.append((F.coalesce(F.length(c) > MAX_LENGTHS[field.name], F.lit(False)), "too_long", field.name))
        if field.name == "rating":
            checks.append((F.coalesce(~c.between(1, 5), F.lit(False)), "rating_range", field.name))
        if form_rules and field.name in ("budget", "proposed_price"):
            checks.append((F.coalesce(c < F.lit(1).cast("decimal(10,2)"), F.lit(False)), "money_min", field.name))
        if form_rules and field.name == "batch":
            checks.append((F.coalesce(~c.between(2020, 2030), F.lit(False)), "batch_range", field.name))
    return checks


def check_domains(t: Tables, form_rules: bool = True) -> DataFrame:
    """NULLs in declared NOT NULL columns, values outside enums, over-long text, ratings outside 1-5,
    and, with ``form_rules``, money below 1.00, batch outside 2020-2030 and gigs without skills."""
    parts = [_violations(t[table], table, domain_rules(table, form_rules)) for table in MARKET_TABLES]
    if form_rules:
        n = _row_counts(t)
        bare = _without_target(t["gigs"].select("gig_id"), t["gig_skill_required"].select("gig_id"), "gig_id",
                               n["gigs"], n["gig_skill_required"])
        parts.append(bare.select(
            F.lit("gigs").alias("table_name"), row_key("gigs").alias("row_key"),
            F.lit("no_skill").alias("rule"), F.lit("skill_id").alias("column_name"),
        ))
    return _union(parts).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(t: Tables) -> DataFrame:
    """Key values held by two or more rows, over the primary and unique keys (identical rows included)."""
    parts = []
    n = _row_counts(t)
    keys = [(table, PRIMARY_KEYS[table]) for table in MARKET_TABLES] + UNIQUE_KEYS
    for table, cols in keys:
        exprs = [
            (F.lower(F.col(c)) if c in CASE_INSENSITIVE_KEYS else F.col(c)).alias(f"k{i}")
            for i, c in enumerate(cols)
        ]
        names = [f"k{i}" for i in range(len(cols))]
        dup = _parts(t[table].select(*exprs), n[table], *names).groupBy(*names).count().where(F.col("count") > 1)
        parts.append(dup.select(
            F.lit(table).alias("table_name"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in names]).alias("row_key"),
            F.lit("duplicate_key").alias("rule"),
            F.lit(",".join(cols)).alias("column_name"),
        ))
    return _union(parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose non-NULL reference matches no row of its target (a NULL resolver is valid)."""
    parts = []
    n = _row_counts(t)
    for table, col, target, target_col in FOREIGN_KEYS:
        src = t[table].select(*dict.fromkeys([*PRIMARY_KEYS[table], col])).where(F.col(col).isNotNull())
        targets = t[target].select(F.col(target_col).alias(col)).where(F.col(col).isNotNull())
        orphans = _without_target(src, targets, col, n[table], n[target])
        parts.append(orphans.select(
            F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
            F.lit("orphan").alias("rule"), F.lit(col).alias("column_name"),
        ))
    return _union(parts).distinct()


def quality_report(t: Tables) -> DataFrame:
    """Every table check over one table version, each violation once."""
    return (
        check_domains(t, form_rules=True)
        .unionByName(check_unique(t))
        .unionByName(check_foreign_keys(t))
        .unionByName(check_emails(t))
        .distinct()
    )


def violation_totals(report: DataFrame) -> DataFrame:
    return report.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
