"""Reading the mixed-format deadline texts that request forms send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gigloom.functions.text import server_trim

# English three-letter month abbreviations, January first.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Accepted layouts, tried in this order, as (regex, group of year, month, day).
# A month group given as a negative number holds a month name instead of digits.
_LAYOUTS = (
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 1, 2, 3),            # yyyy-MM-dd
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", 1, 2, 3),            # yyyy/MM/dd
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2),            # M/d/yyyy
    (r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$", 3, -1, 2),         # MMM d, yyyy
    (r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$", 3, -2, 1),          # d MMM yyyy
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$", 1, 2, 3),  # yyyy-MM-dd HH:mm:ss
)


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(name)).cast("int")


def _date_of(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m.cast("string"), 2, "0"), F.lpad(d, 2, "0"))
    # A cast reads these digits several times faster than a date pattern, but it knows a year 0.
    return F.when((m > 0) & (y != "0000"), text.try_cast("date"))


def parse_deadline(text: Column) -> Column:
    """The date written in ``text``, or NULL when no layout reads it as a real date."""
    t = server_trim(text)
    result = None
    for regex, yg, mg, dg in _LAYOUTS:
        y = F.regexp_extract(t, regex, yg)
        d = F.regexp_extract(t, regex, dg)
        if mg > 0:
            m = F.regexp_extract(t, regex, mg).try_cast("int")
        else:
            m = _month_number(F.regexp_extract(t, regex, -mg))
        branch = (t.rlike(regex), _date_of(y, m, d))
        result = F.when(*branch) if result is None else result.when(*branch)
    return result


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone is."""
    days = F.date_diff(time, F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(time)) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
