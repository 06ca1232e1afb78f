"""The load log: which rows of the ingestion table count.

Every load has one entry per monthly file that it asked for: its window, what became
of the file, and the pickup days found in it. The rows of a load lie in folders of
their own and count once its entries are logged, all together. So a load that stops
midway leaves nothing behind, loads can be taken back one by one, and a rebuild of a
day opens only the folders that hold it.

Entries are never changed. The latest one for a load and file is true.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import types as T

from meterline.sources.runs import RunWindow

LOADED, EMPTY, SKIPPED, REMOVED = "loaded", "empty", "skipped", "removed"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("days", T.ArrayType(T.DateType())),
        T.StructField("started", T.LongType()),
        T.StructField("logged", T.LongType()),
    ]
)


@dataclass(frozen=True)
class LoadedFile:
    """What one load did with one monthly file."""

    load_id: str
    taxi_type: str
    source_month: str
    file_name: str
    status: str
    row_count: int | None
    window: RunWindow
    days: frozenset[date] = frozenset()
    #: When the load began, in nanoseconds; loads may begin within the same second.
    started: int = field(default_factory=time.time_ns)

    @property
    def folder(self) -> str:
        return f"taxi_type={self.taxi_type}/source_month={self.source_month}/load_id={self.load_id}"

    @property
    def rest_of_purged(self) -> bool:
        """Whether these are the rows that a purge left of a load."""
        return "-" in self.load_id

    @property
    def key(self) -> tuple[str, str, str]:
        return self.load_id, self.taxi_type, self.source_month

    def removed(self) -> LoadedFile:
        return replace(self, status=REMOVED, row_count=None, days=frozenset())

    def row(self, logged: int) -> tuple:
        window = self.window.start, self.window.end
        return (*self.key, self.file_name, self.status, self.row_count, *window, sorted(self.days), self.started, logged)


def current(rows: Iterable) -> list[LoadedFile]:
    """The entries that are true, from all logged ones, in the order in which their loads began."""
    latest = {}
    for r in sorted(rows, key=lambda r: r.logged):
        window = RunWindow(r.window_start, r.window_end)
        entry = LoadedFile(r.load_id, r.taxi_type, r.source_month, r.file_name, r.status, r.row_count, window, frozenset(r.days), r.started)
        latest[entry.key] = entry
    return sorted((e for e in latest.values() if e.status != REMOVED), key=lambda e: (e.started, *e.key))


def repeated_days(loads: list[LoadedFile]) -> dict[LoadedFile, frozenset[date]]:
    """For each load's file, the days that a later load read again from the same file."""
    found = {}
    for entry in loads:
        later = [o.window for o in loads if o.key[1:] == entry.key[1:] and o.started > entry.started and o.status != SKIPPED]
        days = frozenset(d for d in entry.days if any(w.start <= d <= w.end for w in later))
        if days:
            found[entry] = days
    return found
