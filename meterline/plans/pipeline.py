"""The three trip jobs as lazy DataFrame plans: ingest, clean, report.

``ingest_plan`` reads only the monthly files a run's window and services
name, harmonises each layout, applies the window and validity rules, fills
defaults, keys every trip and stamps lineage; no step shuffles.
``clean_plan`` types, filters, de-duplicates (one shuffle on the trip key),
labels, measures and drops outliers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce
from typing import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.harmonise import evaluate_once, harmonise
from meterline.operators.ingest import fill_defaults, in_window, validity_filter, window_filter, with_trip_id
from meterline.operators.staging import (
    business_rules,
    dedupe,
    drop_outliers,
    payment_join,
    trip_metrics,
    typed_projection,
)
from meterline.schemas import FILE_MONTH_PATTERN, INGESTED_COLUMNS, PICKUP_COLUMNS, STAGED_COLUMNS
from meterline.sources.runs import RunWindow, expected_files


def utc_now_text() -> str:
    """The current UTC time as ``yyyy-MM-dd HH:mm:ss``, the run's ``loaded_at``."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


@dataclass
class IngestPlan:
    """A planned ingest: its rows (lazy) and the files it expected and found."""

    rows: DataFrame | None
    expected: list[tuple[str, str, str]]
    available: set[str] = field(default_factory=set)


def scan_window(raw: DataFrame, service: str, window: RunWindow | None) -> DataFrame:
    """Hand the pickup range to the reader, for zone-less timestamps and for text.

    Text times sort like times, but an offset can move them by up to a day, and
    white space may come first; both are allowed for. The range is applied again
    after harmonising, so text times are still filtered exactly.
    """
    if window is None:
        return raw
    dtype = {f.name: f.dataType for f in raw.schema.fields}.get(PICKUP_COLUMNS[service])
    if isinstance(dtype, T.TimestampNTZType):
        return raw.where(in_window(window, PICKUP_COLUMNS[service]))
    if isinstance(dtype, T.StringType):
        text = F.col(PICKUP_COLUMNS[service])
        first, after = (window.start - timedelta(days=1)).isoformat(), (window.end + timedelta(days=3)).isoformat()
        return raw.where((text < "0") | ((text >= first) & (text < after)))
    return raw


def harmonised_sources(
    landing, service: str, file_names: Sequence[str], window: RunWindow | None = None
) -> list[DataFrame]:
    """Harmonised rows of the available named files of one service, with ``_source_url``."""
    out = []
    for raw in landing.frames(service, file_names):
        raw = scan_window(raw, service, window)
        keep = ["_source_url"] if "_source_url" in raw.columns else []
        h = harmonise(raw, service, keep=keep)
        if not keep:
            h = h.withColumn("_source_url", landing.source_url(F.col("file_name")))
        out.append(h)
    return out


def ingest_rows(harmonised: DataFrame, window: RunWindow, loaded_at: str) -> DataFrame:
    """Ingestion rows (17 columns) from harmonised rows with ``_source_url``."""
    valid = validity_filter(window_filter(harmonised, window))
    keyed = with_trip_id(evaluate_once(fill_defaults(valid)))
    lineage = {
        "source_month": f"regexp_extract(file_name, r'{FILE_MONTH_PATTERN}', 1)",
        "source_url": "_source_url",
        "loaded_at": f"'{loaded_at}'",
    }
    return keyed.selectExpr(*[f"{lineage[c]} AS {c}" if c in lineage else c for c in INGESTED_COLUMNS])


def ingest_plan(
    landing,
    window: RunWindow,
    services: Sequence[str],
    loaded_at: str | None = None,
    leave: Collection[str] = (),
) -> IngestPlan:
    """Plan the ingest of a run window: month-pruned reads, harmonise, validate, key, stamp.

    Monthly files named in ``leave`` are not read.
    """
    loaded_at = loaded_at or utc_now_text()
    expected = expected_files(window, services)
    frames = []
    found: set[str] = set()
    for service in services:
        names = [f for s, _, f in expected if s == service and f not in leave]
        available = landing.available_among(names)
        found.update(available)
        if not available:
            continue
        for h in harmonised_sources(landing, service, available, window):
            frames.append(ingest_rows(h, window, loaded_at))
    rows = reduce(lambda a, b: a.unionByName(b), frames) if frames else None
    return IngestPlan(rows, expected, found)


def clean_plan(ingested: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged trips: typed, rule-passing, de-duplicated, labelled, measured, without outliers."""
    typed = typed_projection(ingested)
    deduped = dedupe(business_rules(typed))
    measured = trip_metrics(payment_join(deduped, lookup))
    return drop_outliers(measured).select(*STAGED_COLUMNS)
