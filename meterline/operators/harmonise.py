"""Map drifting monthly layouts onto one common trip layout.

Yellow files name their times ``tpep_*`` and green files ``lpep_*``; ids and
locations appear as ``VendorID`` or ``vendorid``, ``PULocationID`` or
``pu_location_id``; green files carry times and fares as text. Each column is
resolved once per layout (the first candidate present wins, case-sensitive),
coerced leniently, and the layouts are combined with ``unionByName``.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterline.functions.expressions import ident
from meterline.functions.parsing import lenient_double_sql, lenient_timestamp_sql
from meterline.schemas import DROPOFF_COLUMNS, HARMONISED_COLUMNS, NUMERIC_CANDIDATES, PICKUP_COLUMNS


class MissingColumnError(KeyError):
    """A layout lacks a column that has no default (a pickup or dropoff time)."""


def feeding_columns(schema: T.StructType, service: str) -> dict[str, T.StructField | None]:
    """The delivered field behind each common column; None if it is absent."""
    delivered = {field.name: field for field in schema}
    times = {"pickup_datetime": [PICKUP_COLUMNS[service]], "dropoff_datetime": [DROPOFF_COLUMNS[service]]}
    return {column: next((delivered[name] for name in names if name in delivered), None) for column, names in (NUMERIC_CANDIDATES | times).items()}


def layout_columns(schema: T.StructType, service: str) -> dict[str, T.StructField | None]:
    """The delivered field behind each common column; None for an absent amount or id.

    All absent time columns are reported together.
    """
    present = feeding_columns(schema, service)
    times = {"pickup_datetime": PICKUP_COLUMNS[service], "dropoff_datetime": DROPOFF_COLUMNS[service]}
    if absent := [name for column, name in times.items() if present[column] is None]:
        raise MissingColumnError(f"{service} layout without {' and '.join(absent)}")
    return present


def harmonised_expressions(schema: T.StructType, service: str, keep: Iterable[str] = ()) -> list[str]:
    """SQL select list mapping one delivered layout onto the common layout."""
    exprs = {"taxi_type": f"'{service}'", "file_name": ident("file_name")}
    for column, field in layout_columns(schema, service).items():
        coerce = lenient_double_sql if column in NUMERIC_CANDIDATES else lenient_timestamp_sql
        exprs[column] = coerce(ident(field.name), field.dataType) if field else "0.0D"
    return [*(f"{exprs[c]} AS {ident(c)}" for c in HARMONISED_COLUMNS), *map(ident, keep)]


def harmonise(df: DataFrame, service: str, keep: Iterable[str] = ()) -> DataFrame:
    """One delivered layout as the common layout, with lenient coercion.

    Numeric values become finite doubles (text parsed as plain decimals; NaN,
    infinities and junk become NULL); an absent numeric column gives 0. Times
    become zone-less timestamps; an absent time column raises
    :class:`MissingColumnError`. ``keep`` names extra columns carried through.
    """
    keep = list(keep)
    return evaluate_once(df.selectExpr(*harmonised_expressions(df.schema, service, keep)), HARMONISED_COLUMNS + keep)


def evaluate_once(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pin each column's expression to one evaluation per row.

    Parsing text times and amounts takes several regular expressions. Later
    filters reference these columns many times, and the optimizer would copy
    the whole parsing expression into each reference when it pushes a filter
    down. Passing the row through a one-element ``inline`` keeps the parsed
    values as plain column references above this point. It also keeps generated
    methods under the 8,000 bytes of bytecode beyond which the JVM interprets
    them instead of compiling them.
    """
    columns = columns if columns is not None else df.columns
    fields = ", ".join(ident(c) for c in columns)
    return df.selectExpr(f"inline(array(struct({fields})))")
