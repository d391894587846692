"""Typing of raw observation text.

The rules, applied as JVM expressions so they stay inside whole-stage codegen:

* ``OBS_VALUE``: null or blank text is a missing value and becomes ``0.0``
  (the lake zero-fills missing values); text that, once surrounding white
  space is trimmed, is a decimal number with optional sign, fraction and
  exponent becomes that double; anything else (``n/a``, ``..``, ``-``,
  ``NaN``, ``1,234.5``) is junk and becomes null.
* ``TIME_PERIOD``: the integer the text denotes, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
FOUR_DIGIT_YEAR_PATTERN = r"^[0-9]{4}\z"

MISSING, NUMBER, JUNK = "missing", "number", "junk"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed around values: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (no regular expression involved)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def value_outcome(c: str | Column) -> Column:
    """'missing', 'number' or 'junk' for a raw OBS_VALUE text."""
    c = _col(c)
    t = trim_space(c)
    return (
        F.when(c.isNull() | (t == ""), F.lit(MISSING))
        .when(t.rlike(NUMBER_PATTERN), F.lit(NUMBER))
        .otherwise(F.lit(JUNK))
    )


def parse_value(c: str | Column, fill: float | None = 0.0) -> Column:
    """Raw OBS_VALUE text to double: missing gives ``fill``, junk gives null.

    One trim and one pattern match per row; the cast only runs on text the
    pattern accepted.
    """
    c = _col(c)
    t = trim_space(c)
    missing = F.lit(fill).cast("double") if fill is not None else F.lit(None).cast("double")
    return (
        F.when(c.isNull() | (t == ""), missing)
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_period(c: str | Column) -> Column:
    """Raw TIME_PERIOD text to int; null when it is not an integer."""
    c = _col(c)
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("int")).otherwise(F.lit(None).cast("int"))


def typed_observations(raw: DataFrame, keep: tuple[str, ...] = (), fill: float | None = 0.0) -> DataFrame:
    """Raw rows to the four trusted columns, plus any ``keep`` columns as text."""
    return raw.select(
        F.col("DATABASE_ID"),
        parse_period("TIME_PERIOD").alias("TIME_PERIOD"),
        parse_value("OBS_VALUE", fill).alias("OBS_VALUE"),
        F.col("REF_AREA"),
        *[F.col(k) for k in keep],
    )
