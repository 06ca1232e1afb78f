"""Lenient parsing of trip values delivered as text.

Monthly files drift: times arrive as text with or without a UTC offset, amounts
as text with stray blanks, currency signs or words. These helpers turn what is
well formed into typed values and everything else into NULL, using only
built-in expressions (regular expressions, casts, ``try_to_timestamp``). They
build Spark SQL text (see :mod:`meterline.functions.expressions`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.expressions import ident

# Date, a space or T, clock time, optional fraction of up to six digits, and
# an optional Z or +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

# Optional sign, digits with an optional point and fraction (or a point and a
# fraction), optional exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_INFINITY = "CAST('Infinity' AS DOUBLE)"


def trim_blanks_sql(x: str) -> str:
    """Text with surrounding white space removed."""
    return f"regexp_replace({x}, r'^\\s+|\\s+$', '')"


def finite_or_null_sql(x: str) -> str:
    """NULL for NaN and the infinities, the value otherwise."""
    return f"(CASE WHEN isnan({x}) OR abs({x}) = {_INFINITY} THEN NULL ELSE {x} END)"


def parse_text_money_sql(x: str) -> str:
    """Plain decimal text to a finite double; anything else to NULL.

    ``' 20.4'`` and ``'20.40'`` give 20.4; ``'12,50'``, ``'$9.00'``, ``'n/a'``,
    ``'NaN'`` and ``'inf'`` give NULL.
    """
    t = trim_blanks_sql(x)
    parsed = f"(CASE WHEN {t} RLIKE r'{NUMBER_TEXT_PATTERN}' THEN try_cast({t} AS DOUBLE) END)"
    return finite_or_null_sql(parsed)


def parse_text_timestamp_sql(x: str) -> str:
    """Timestamp text to a zone-less timestamp; junk to NULL.

    Text with ``Z`` or an offset becomes the UTC wall clock of that instant;
    text without one keeps its wall clock. The fraction is kept to the
    microsecond. Impossible dates and times give NULL, and the session time
    zone plays no part: zone-less text is read as UTC and every instant is
    turned back into a UTC wall clock. The shape is checked with a regular
    expression; Spark's own timestamp cast then checks the calendar.
    """
    t = trim_blanks_sql(x)
    zoned = f"(CASE WHEN {t} RLIKE r'(Z|[+-]\\d{{2}}:\\d{{2}})$' THEN {t} ELSE concat({t}, 'Z') END)"
    instant = f"try_cast({zoned} AS TIMESTAMP)"
    return (
        f"(CASE WHEN {t} RLIKE r'{TIMESTAMP_TEXT_PATTERN}' AND NOT startswith({t}, '0000') "
        f"THEN timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00') END)"
    )


def lenient_double_sql(x: str, data_type: T.DataType | None) -> str:
    """Any delivered numeric value as a finite double, NULL when it is not one."""
    if isinstance(data_type, T.StringType):
        return parse_text_money_sql(x)
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return finite_or_null_sql(f"CAST({x} AS DOUBLE)")
    return finite_or_null_sql(f"try_cast({x} AS DOUBLE)")


def lenient_timestamp_sql(x: str, data_type: T.DataType | None) -> str:
    """Any delivered time value as a zone-less timestamp (UTC wall clock for instants)."""
    if isinstance(data_type, T.TimestampNTZType):
        return x
    if isinstance(data_type, T.TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({x}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    if isinstance(data_type, T.DateType):
        return f"CAST({x} AS TIMESTAMP_NTZ)"
    if isinstance(data_type, T.StringType):
        return parse_text_timestamp_sql(x)
    return parse_text_timestamp_sql(f"CAST({x} AS STRING)")


def parse_text_money(name: str) -> Column:
    return F.expr(parse_text_money_sql(ident(name)))


def parse_text_timestamp(name: str) -> Column:
    return F.expr(parse_text_timestamp_sql(ident(name)))
