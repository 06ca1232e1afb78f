"""Scalar expressions shared by every trip job.

Each helper comes in two forms: ``*_sql`` builds Spark SQL text from SQL
text, and the plain name returns a ``Column`` over named columns. Building an
expression as text costs one call into the JVM however large it is, where
composing ``Column`` objects costs one call per operator. Either way the
result is a built-in expression that runs inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp split constant (2**27 + 1): splits a double into two halves whose
# products with a small integer are exact.
_SPLITTER = "134217729.0D"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def scaled_round_sql(x: str, scale: float = 100.0) -> str:
    """Integer (as a double) nearest to the exact product ``x * scale``, halves away from zero.

    Rounding ``x * scale`` after a floating-point multiply goes wrong when the
    product lands on a half only because of its own rounding (``1.115 * 100``
    gives ``111.5`` although the stored double is ``1.11499...``). The exact
    error of the product is recovered with Dekker's two-product, and only a
    product sitting exactly on a half needs it to pick a side.
    """
    s = f"{float(scale)!r}D"
    p = f"({x} * {s})"
    c = f"({x} * {_SPLITTER})"
    hi = f"({c} - ({c} - {x}))"
    lo = f"({x} - {hi})"
    err = f"((({hi} * {s}) - {p}) + ({lo} * {s}))"
    return (
        f"(CASE WHEN abs({p}) % 1.0D = 0.5D AND (({p} > 0 AND {err} < 0) OR ({p} < 0 AND {err} > 0)) "
        f"THEN {p} - signum({p}) * 0.5D ELSE round({p}, 0) END)"
    )


def round2_sql(x: str) -> str:
    """The exact double rounded to the nearest hundredth, halves away from zero."""
    return f"({scaled_round_sql(x)} / 100.0D)"


def to_cents_sql(x: str) -> str:
    """Whole hundredths of an amount as a 64-bit integer (``round2`` in cents)."""
    return f"CAST({scaled_round_sql(x)} AS BIGINT)"


def cents_to_amount_sql(c: str) -> str:
    """A sum of cents as the double nearest to its exact decimal value."""
    return f"(CAST({c} AS DOUBLE) / 100.0D)"


def minute_boundaries_sql(start: str, end: str) -> str:
    """Minute boundaries crossed between two zone-less timestamps.

    09:00:59 to 09:01:01 counts 1, 10:00:01 to 10:00:59 counts 0. Built from
    calendar fields so the session time zone cannot shift the answer.
    """
    return (
        f"(CAST(datediff(to_date({end}), to_date({start})) AS BIGINT) * 1440"
        f" + CAST(hour({end}) - hour({start}) AS BIGINT) * 60"
        f" + CAST(minute({end}) - minute({start}) AS BIGINT))"
    )


def month_text_sql(ts: str) -> str:
    """``YYYY-MM`` of a date or zone-less timestamp, from the value's text
    (which no session time zone can shift)."""
    return f"substring(CAST({ts} AS STRING), 1, 7)"


def whole_second_text_sql(ts: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` with any fraction dropped, not rounded.

    ``date_format`` would move zone-less times inside a daylight-saving gap
    in some session time zones; the text of the value never moves.
    """
    return f"substring(CAST({ts} AS STRING), 1, 19)"


def round2(name: str) -> Column:
    """``round2`` of a named column: ``round2('x')`` of 1.005 is 1.0."""
    return F.expr(round2_sql(ident(name)))


def to_cents(name: str) -> Column:
    return F.expr(to_cents_sql(ident(name)))


def cents_to_amount(name: str) -> Column:
    return F.expr(cents_to_amount_sql(ident(name)))


def minute_boundaries(start: str, end: str) -> Column:
    return F.expr(minute_boundaries_sql(ident(start), ident(end)))


def month_text(name: str) -> Column:
    return F.expr(month_text_sql(ident(name)))


def whole_second_text(name: str) -> Column:
    return F.expr(whole_second_text_sql(ident(name)))
