"""Text expressions: server-style trimming, initials, sort keys and pattern search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the request handlers strip from both ends of a value:
# space, tab, newline, carriage return, NUL and vertical tab.
SERVER_TRIM_CHARS = " \t\n\r\x00\x0b"


def server_trim(col: Column) -> Column:
    return F.btrim(col, F.lit(SERVER_TRIM_CHARS))


def is_blank(col: Column) -> Column:
    """True for NULL or for text that is empty after server trimming."""
    return col.isNull() | (server_trim(col) == F.lit(""))


def initials(name: Column) -> Column:
    """First character of every part of ``name`` split on single spaces; empty parts add nothing."""
    return F.array_join(F.transform(F.split(name, " "), lambda p: F.substring(p, 1, 1)), "")


def sort_names(names: Column) -> Column:
    """Sort an array of text by its lower-cased form, then by the text itself."""
    keyed = F.transform(names, lambda n: F.struct(F.lower(n).alias("k"), n.alias("n")))
    return F.transform(F.array_sort(keyed), lambda s: s["n"])


def like_regex(pattern: str) -> str:
    """Java regex equivalent to a SQL LIKE pattern with no escape character.

    ``%`` matches any run of characters and ``_`` any one character; every other
    character is literal.
    """
    out = ["(?s)^"]
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isalnum() and ch.isascii():
            out.append(ch)
        else:
            out.append("\\x{%x}" % ord(ch))
    out.append("$")
    return "".join(out)


def matches_like(col: Column, pattern: str) -> Column:
    return col.rlike(like_regex(pattern))
