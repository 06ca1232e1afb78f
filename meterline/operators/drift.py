"""Changed layouts of monthly files: what feeds each trip field, and what conversion loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.expressions import ident
from meterline.functions.parsing import lenient_double_sql, lenient_timestamp_sql
from meterline.operators.harmonise import feeding_columns
from meterline.schemas import FILE_MONTH_PATTERN, HARMONISED_COLUMNS, NUMERIC_CANDIDATES

KINDS = {
    "integer": T.IntegralType,
    "decimal": T.FractionalType,
    "text": T.StringType,
    "time": (T.DateType, T.TimestampType, T.TimestampNTZType),
}


def kind_of(data_type: T.DataType) -> str:
    """``integer``, ``decimal``, ``text`` or ``time``; Spark's own name for any other type."""
    return next((kind for kind, types in KINDS.items() if isinstance(data_type, types)), data_type.simpleString())


def file_layouts(rows: DataFrame, service: str) -> DataFrame:
    """One row per monthly file and trip field, and per column that feeds none, with its missing and lost values.

    ``rows`` are raw rows of one layout that name their file in ``file_name``. They
    are read once, and every file is counted in one aggregation.
    """
    fed = {field: column for field, column in feeding_columns(rows.schema, service).items() if field in HARMONISED_COLUMNS}
    used = {column.name for column in fed.values() if column}
    spare = [column for column in rows.schema if column.name not in used and column.name != "file_name" and not column.name.startswith("_")]
    counts, structs = ["count(*) AS row_count"], []
    for n, (field, column) in enumerate([*fed.items(), *((None, column) for column in spare)]):
        name, kind, missing, lost = "NULL", "NULL", "NULL", "NULL"
        if column:
            name, kind, missing = f"'{column.name}'", f"'{kind_of(column.dataType)}'", f"missing_{n}"
            counts.append(f"count_if({ident(column.name)} IS NULL) AS {missing}")
        if column and field:
            coerce, lost = lenient_double_sql if field in NUMERIC_CANDIDATES else lenient_timestamp_sql, f"lost_{n}"
            counts.append(f"count_if({ident(column.name)} IS NOT NULL AND ({coerce(ident(column.name), column.dataType)}) IS NULL) AS {lost}")
        shown = f"'{field}'" if field else "NULL"
        structs.append(
            f"struct(CAST({shown} AS STRING) AS field, CAST({name} AS STRING) AS source_column, CAST({kind} AS STRING) AS kind, row_count,"
            f" CAST({missing} AS BIGINT) AS missing_count, CAST({lost} AS BIGINT) AS lost_count)"
        )
    files = rows.groupBy("file_name").agg(*map(F.expr, counts))
    return files.selectExpr("file_name", f"'{service}' AS taxi_type", f"inline(array({', '.join(structs)}))")


def layout_drift(layouts: DataFrame) -> DataFrame:
    """Mark what differs from the service's latest earlier month that has a file; NULL for its first month."""
    month = f"regexp_extract(file_name, r'{FILE_MONTH_PATTERN}', 1)"
    dated = layouts.selectExpr("*", f"12 * CAST(substring({month}, 1, 4) AS INT) + CAST(substring({month}, 6, 2) AS INT) AS _month")
    earlier = "ORDER BY _month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seen = dated.selectExpr(
        "*",
        f"max(_month) OVER (PARTITION BY taxi_type {earlier}) AS _before",
        f"max(_month) OVER (PARTITION BY taxi_type, field, source_column, kind {earlier}) AS _alike",
    )
    return seen.selectExpr(
        "file_name", "field", "source_column", "kind", "row_count", "missing_count", "lost_count",
        "CASE WHEN _before IS NOT NULL THEN NOT (_alike <=> _before) END AS drifted",
    )
