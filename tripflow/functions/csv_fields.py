"""Column expressions that split a CSV line and type its fields strictly.

Spark's CSV reader turns an empty number into null without complaint and cannot tell an empty
field from a missing one, so lines are split and typed here with built-in regular-expression
and cast functions instead; everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: it starts at the line start or just after a comma (a look-behind, so
# that an empty field never swallows the next one), and is either a whole double-quoted field
# (quotes doubled inside) that ends at a comma or the line end, or any run of non-comma
# characters. A quote that does not close a field is kept as text. The possessive repeats keep
# the matcher from recursing, whatever the length of a field.
_QUOTED = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?<=^|,)({_QUOTED}(?=,|$)|[^,]*)"

_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
_FLOAT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def split_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields, with enclosing quotes removed."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(rf"^{_QUOTED}$"),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def is_blank(line: Column) -> Column:
    """True for an empty line or one of only white space."""
    return line.rlike(r"^\s*$")


def parse_int(field: Column) -> Column:
    """A 32-bit int from optional sign and digits, white space around ignored; else null."""
    # The pattern needs a digit, so an empty capture means no match.
    token = F.regexp_extract(field, _INTEGER, 1)
    return F.when(token != "", token.try_cast("int"))


def parse_float(field: Column) -> Column:
    """The nearest 32-bit float to a decimal number (optional exponent); else null."""
    token = F.regexp_extract(field, _FLOAT, 1)
    return F.when(token != "", token.try_cast("float"))


def parse_time(field: Column, zone: str = "UTC") -> Column:
    """A timestamp from ``y-M-d H:m:s`` (one or two digits but the year) in ``zone``; else null.

    The parts must form a real calendar time: month 1-12, a day of that month, hour 0-23,
    minute and second 0-59.
    """
    parts = F.when(field.rlike(_TIME), F.regexp_extract_all(field, F.lit("[0-9]+"), F.lit(0)))

    def made(found: Column) -> Column:
        part = [F.get(found, i).cast("int") for i in range(6)]
        return F.when((part[3] <= 23) & (part[4] <= 59) & (part[5] <= 59), F.try_make_timestamp(*part, F.lit(zone)))

    # An array of one binds the parts, which are then matched once and not for each use.
    return F.get(F.transform(F.array(parts), made), 0)
