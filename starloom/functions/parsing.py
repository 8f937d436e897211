"""Lenient and strict parsing of staging text into typed columns.

Staging extracts arrive as text.  Two conversion modes exist:

* **lenient**: a value that does not parse becomes NULL, so dirty rows are
  kept and can be counted or defaulted later;
* **strict**: a non-NULL value that does not parse fails the whole job, for
  keys and date parts that must never be wrong.

A number is the text with leading and trailing spaces (not tabs) removed,
written as an optional sign, digits with an optional fraction, and an
optional exponent.  Spark's own cast is more permissive (it also strips
tabs and accepts ``1d``), so the grammar is checked with a regular
expression first.  Everything is a built-in expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number grammar accepted by the lenient and strict parsers.  Patterns end in \\z,
# since $ would also match before a line break at the end of the text.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Plain integer text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Text values that mean "true" in a free-text flag, compared after lower-casing.
TRUTHY_TOKENS = ("1", "true", "t", "y", "yes")

# ISO calendar date as text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INT_TYPES = {"int": "int", "integer": "int", "bigint": "bigint", "long": "bigint",
              "smallint": "smallint", "tinyint": "tinyint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Text with leading and trailing spaces removed; tabs are kept."""
    return F.trim(_col(c).cast("string"))


def is_number_text(c: Column | str) -> Column:
    """True when the space-trimmed text is a decimal number."""
    return space_trim(c).rlike(NUMBER_PATTERN)


def lenient_double(c: Column | str) -> Column:
    """Decimal text as a double; anything else, empty text included, is NULL."""
    t = space_trim(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def lenient_integer(c: Column | str, int_type: str = "int") -> Column:
    """Decimal text rounded to the nearest integer, halves away from zero.

    The value is parsed exactly as a decimal (so 64-bit keys keep every
    digit) and is NULL when it does not fit ``int_type``.
    """
    target = _INT_TYPES[int_type.lower()]
    t = space_trim(c)
    exact = t.try_cast("decimal(38,18)")
    # Plain integer text, the common case, is cast directly; only text with a
    # fraction or an exponent takes the exact decimal path.
    return (F.when(t.rlike(INTEGER_PATTERN), t.try_cast(target))
             .when(t.rlike(NUMBER_PATTERN), F.round(exact, 0).try_cast(target)))


def lenient_int(c: Column | str) -> Column:
    """Lenient 32-bit integer."""
    return lenient_integer(c, "int")


def lenient_bigint(c: Column | str) -> Column:
    """Lenient 64-bit integer."""
    return lenient_integer(c, "bigint")


def _fail_on_unparsed(raw: Column, parsed: Column, what: str) -> Column:
    message = F.concat(F.lit(f"strict conversion to {what} failed for value '"),
                       raw.cast("string"), F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def strict_integer(c: Column | str, int_type: str = "int", name: str | None = None) -> Column:
    """Like :func:`lenient_integer`, but a non-NULL value that does not parse fails the job."""
    raw = _col(c)
    what = f"{int_type}" + (f" in column {name}" if name else "")
    return _fail_on_unparsed(raw, lenient_integer(raw, int_type), what)


def strict_int(c: Column | str, name: str | None = None) -> Column:
    """Strict 32-bit integer: a non-NULL value that does not parse fails the job."""
    return strict_integer(c, "int", name)


def lenient_iso_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; anything else, impossible days included, is NULL."""
    t = _col(c).cast("string")
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def strict_iso_date(c: Column | str, name: str | None = None) -> Column:
    """ISO date text as a date; a non-NULL value that is not a valid date fails the job."""
    raw = _col(c)
    what = "date" + (f" in column {name}" if name else "")
    return _fail_on_unparsed(raw, lenient_iso_date(raw), what)


def truthy_flag(c: Column | str) -> Column:
    """Free-text flag as a boolean.

    True exactly when the value, lower-cased but not trimmed, is one of
    :data:`TRUTHY_TOKENS`; NULL, empty and padded text are false.
    """
    return F.lower(F.coalesce(_col(c).cast("string"), F.lit(""))).isin(*TRUTHY_TOKENS)


def date_from_key(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer date key as a date; NULL when it is not a valid calendar day."""
    t = _col(c).cast("string")
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
