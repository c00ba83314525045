"""The dump reader against a small SQL reader of its own, which walks through a line character by character."""

import datetime as dt
import os

from gigloom.schemas import MARKET_TABLES, PRIMARY_KEYS
from gigloom.sources import sql_dump
from gigloom.sources.tables import read_table

SPECIAL = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "0": "\0", "Z": "\x1a", "%": "\\%", "_": "\\_"}


def read_statement(line):
    """(table, columns, rows) of an INSERT line, or None when it isn't whole."""
    head, found, tail = line.partition(" VALUES ")
    if not found:
        return None
    _, table, rest = head.split("`", 2)
    columns, rows, at = rest.strip(" ()").replace("`", "").split(", "), [], 0
    try:
        while True:
            assert tail[at] == "("
            row = []
            while tail[at] != ")":
                at += 1
                if tail[at] == "'":
                    text, at = "", at + 1
                    while tail[at] != "'" or tail[at + 1] == "'":
                        if tail[at] in "\\'":
                            at += 1
                            text += SPECIAL.get(tail[at], tail[at]) if tail[at - 1] == "\\" else "'"
                        else:
                            text += tail[at]
                        at += 1
                    at += 1
                    row.append(text)
                else:
                    end = min(k for k in (tail.find(",", at), tail.find(")", at)) if k > 0)
                    row.append(None if tail[at:end] == "NULL" else tail[at:end])
                    at = end
            rows.append(row)
            at += 1
            if tail[at:] == ";":
                return table, columns, rows
            assert tail[at] == ","
            at += 1
    except (IndexError, AssertionError, ValueError):
        return None


def as_text(value):
    return value if value is None else str(value)


def stored(column, text):
    """Zero dates are stored as NULL."""
    is_time = column == "deadline" or column.endswith("_at")
    return None if is_time and (text or "").startswith("0000-00-00") else text


def expected_tables(lines):
    tables, broken = {name: {} for name in MARKET_TABLES}, 0
    for _, line in sorted(lines):
        if line.startswith("INSERT INTO"):
            statement = read_statement(line)
            if statement is None:
                broken += 1
                continue
            table, columns, rows = statement
            for row in rows:
                named = dict(zip(columns, row))
                tables[table].setdefault(tuple(named[k] for k in PRIMARY_KEYS[table]), named)
    return tables, broken


def check(spark, lines, out):
    dump = spark.createDataFrame(lines, "line_no long, line string").repartition(3)
    sql_dump.extract_dump(spark, dump, out)
    want, broken = expected_tables(lines)
    for name in MARKET_TABLES:
        got = read_table(spark, out, name)
        rows = [tuple(stored(c, named[c]) for c in got.columns) for named in want[name].values()]
        assert sorted(repr(tuple(map(as_text, r))) for r in got.collect()) == sorted(map(repr, rows))
    rejects = spark.read.parquet(os.path.join(out, "rejects.parquet"))
    assert rejects.where("reason = 'broken_line'").count() == broken
    return rejects


def test_whole_dump_equals_the_character_reader(spark, data_dir, tmp_path):
    for k, folder in enumerate(("sf0.01", "sf0.1")):
        lines = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, folder, "sql_dump.parquet")).collect()]
        check(spark, lines, str(tmp_path / f"out{k}"))


def test_awkward_texts_and_damaged_lines(spark, tmp_path):
    # Made-up lines: separators, quotes, escapes and line breaks inside texts, and statements that are cut or wrong.
    head = "INSERT INTO `skills` (`skill_id`, `skill_name`, `category`) VALUES "
    long = "it''s \\\\ (a),(b); " * 4000
    lines = [
        (1, "-- INSERT INTO `skills` in a comment"), (2, head + r"(1,'a),(b','It\'s; \"so\"'),(2,'','c\\'),(3,'x\ny\tz','100\%');"),
        (3, head + f"(4,'{long}',NULL);"), (4, head + "(5,'cut','off'),(6,'with"), (5, head + "(7,'no end','x'),"),
        (6, "INSERT INTO `skills` (`skill_id`, `skil"), (7, head + "(1,'later copy','x'),(8,'NULL','null');"),
        (8, "INSERT INTO `skills` (`category`, `skill_id`) VALUES (' order ',9);"), (9, head + "(10,'two');"),
        (10, head + "(x11,'bad number','y');"), (11, "INSERT INTO `sessions` (`id`) VALUES (1);"), (12, ""),
        (13, "INSERT INTO `gigs` (`gig_id`, `budget`, `deadline`, `created_at`) VALUES (1,5.50,'0000-00-00','2025-01-02 03:04:05');"),
    ]
    out = str(tmp_path / "out")
    sql_dump.extract_dump(spark, spark.createDataFrame(lines, "line_no long, line string"), out)
    skills = {r.skill_id: (r.skill_name, r.category) for r in read_table(spark, out, "skills").collect()}
    assert skills == {
        1: ("a),(b", 'It\'s; "so"'), 2: ("", "c\\"), 3: ("x\ny\tz", "100\\%"), 4: ("it's \\ (a),(b); " * 4000, None),
        8: ("NULL", "null"), 9: (None, " order ")}
    gig, = read_table(spark, out, "gigs").collect()
    assert (gig.deadline, str(gig.budget), gig.created_at) == (None, "5.50", dt.datetime(2025, 1, 2, 3, 4, 5))
    rejects = {(r.line_no, r.reason) for r in spark.read.parquet(os.path.join(out, "rejects.parquet")).collect()}
    assert rejects == {(4, "broken_line"), (5, "broken_line"), (6, "broken_line"), (7, "repeated_key"), (9, "column_count"),
                       (10, "bad_value"), (11, "unknown_table")}
