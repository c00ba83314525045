"""Cleaning against a version that goes through the rows one at a time, and the laws of its result."""

import pytest

from gigloom.operators import cleaning, quality
from gigloom.schemas import CASE_INSENSITIVE_KEYS, ENUMS, FOREIGN_KEYS, MARKET_TABLES, MAX_LENGTHS, NULLABLE_COLUMNS, PRIMARY_KEYS, UNIQUE_KEYS
from gigloom.sources.tables import Tables, load_tables


def is_invalid(table, row):
    for column, value in row.items():
        if value is None:
            if column not in NULLABLE_COLUMNS:
                return True
        elif (value not in ENUMS.get((table, column), [value]) or column in MAX_LENGTHS and len(value) > MAX_LENGTHS[column]
              or column == "rating" and not 1 <= value <= 5):
            return True
    return False


def one_at_a_time(t):
    """(table, key) of every dropped row with its reason, for tables whose primary keys don't repeat."""
    kept, dropped = {}, {}
    for table in MARKET_TABLES:
        key = lambda row: tuple(row[k] for k in PRIMARY_KEYS[table])
        rows = sorted({tuple(r): r.asDict() for r in t[table].collect()}.values(), key=lambda r: tuple(v or 0 for v in key(r)))
        taken = {keys: set() for name, keys in UNIQUE_KEYS if name == table}
        kept[table] = []
        for row in rows:
            lost = [c for name, c, target, k in FOREIGN_KEYS if name == table and row[c] is not None and row[c] not in {r[k] for r in kept[target]}]
            unique = {keys: tuple(row[k].lower() if k in CASE_INSENSITIVE_KEYS and row[k] else row[k] for k in keys) for keys in taken}
            reason = ("invalid" if is_invalid(table, row) else "orphan" if set(lost) - NULLABLE_COLUMNS else
                      "duplicate" if any(unique[k] in taken[k] for k in taken) else None)
            if reason:
                dropped[table, ",".join(str(v) for v in key(row) if v is not None)] = reason
                continue
            for keys in taken:
                taken[keys].add(unique[keys])
            kept[table].append(row | dict.fromkeys(lost))
    return kept, dropped


def test_equals_one_at_a_time_and_stays_clean(spark, small):
    t = load_tables(spark, small)
    tables, dropped = cleaning.clean_tables(t)
    want, gone = one_at_a_time(t)
    assert {(r.table_name, r.row_key): r.reason for r in dropped.collect()} == gone
    for table in MARKET_TABLES:
        assert sorted(repr(tuple(r)) for r in tables[table].collect()) == sorted(repr(tuple(r.values())) for r in want[table])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_clean_tables_keep_the_schema(spark, data_dir, scale):
    t = load_tables(spark, f"{data_dir}/{scale}")
    # A second, different row under a primary key in use.
    t = t.replace(users=t["users"].union(t["users"].limit(3).selectExpr("user_id", "'Twin'", *t["users"].columns[2:])))
    tables, dropped = cleaning.clean_tables(t)
    clean = Tables(spark, frames=tables)
    assert dropped.count() == dropped.select("table_name", "row_key").distinct().count()
    assert quality.check_domains(clean, form_rules=False).count() == 0
    assert quality.check_unique(clean).count() == 0
    assert quality.check_foreign_keys(clean).count() == 0
    assert cleaning.clean_tables(clean)[1].count() == 0
