"""Report dates: day/month/year hour:minute, read as wall-clock time.

Day, month, hour and minute have one or two digits, the year four (not
0000), and any run of white space separates date from time.  One regular
expression both checks the shape and rewrites the value as
``yyyy-M-d H:m``; a cast to ``timestamp_ntz`` then refuses impossible days,
hour 24 and minute 60 and never shifts by a time zone.  Only values with
their first slash after one or two characters are rewritten.  If the
expression does not match such a value, it stays as it is and the cast refuses
it, since a timestamp starts with a year of four digits.  So each value meets
the regular expression once.

Functions take a SQL expression (usually a column name) and return SQL text.
"""

from __future__ import annotations


from inboxlens.functions.sqltext import lit

DATE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})\z"


def lenient_date(x: str) -> str:
    """timestamp_ntz of a report date; NULL for anything that is not one."""
    iso = f"regexp_replace({x}, {lit(DATE_RE)}, '$3-$2-$1 $4:$5')"
    return f"CASE WHEN instr({x}, '/') IN (2, 3) THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def strict_date(x: str, label: str) -> str:
    """As :func:`lenient_date`, but a non-null value that is not a date fails the job."""
    parsed = lenient_date(x)
    message = f"concat({lit('not a day/month/year hour:minute date in ' + label + ': ')}, {x})"
    return f"coalesce({parsed}, CASE WHEN {x} IS NOT NULL THEN CAST(raise_error({message}) AS TIMESTAMP_NTZ) END)"
