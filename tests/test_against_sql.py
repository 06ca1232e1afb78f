"""Queries compared with the DuckDB statements of what they return, at the small scale factors."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from meterline import jobs, oracle

TABLES = ["yellow_tripdata", "green_tripdata", "landing_files", "payment_types", "run_requests"]

CASES = {
    "daily_report": (jobs.daily_report, oracle.DAILY_REPORT_SQL),
    "clean_trips": (jobs.clean_trips, oracle.CLEAN_TRIPS_SQL),
    "harmonise_schemas": (jobs.harmonise_schemas, oracle.HARMONISE_SCHEMAS_SQL),
    "surrogate_key": (jobs.surrogate_key, oracle.SURROGATE_KEY_SQL),
    "dedupe_trips": (jobs.dedupe_trips, oracle.DEDUPE_TRIPS_SQL),
    "trip_metrics": (jobs.trip_metrics_job, oracle.TRIP_METRICS_SQL),
    "dedupe_audit": (jobs.dedupe_audit, oracle.DEDUPE_AUDIT_SQL),
    "cabs_in_use": (jobs.cabs_in_use, oracle.CABS_IN_USE_SQL),
    "ingest_rejects": (jobs.ingest_rejects, oracle.INGEST_REJECTS_SQL),
    "monthly_report": (jobs.monthly_report, oracle.MONTHLY_REPORT_SQL),
    "citywide_daily_report": (jobs.citywide_daily_report, oracle.CITYWIDE_DAILY_REPORT_SQL),
    "payment_code_profile": (jobs.payment_code_profile, oracle.PAYMENT_CODE_PROFILE_SQL),
    "late_row_report": (jobs.late_row_report, oracle.LATE_ROW_REPORT_SQL),
    "duplicate_trip_keys": (jobs.duplicate_trip_keys, oracle.DUPLICATE_TRIP_KEYS_SQL),
    "unmapped_payment_trips": (jobs.unmapped_payment_trips, oracle.UNMAPPED_PAYMENT_TRIPS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = str(data_dir / scale)
    query, sql = CASES[name]
    con = _duck(folder)
    expected = con.execute(sql).fetchall()
    expected_cols = [d[0] for d in con.description]
    df = query(spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == expected_cols
    assert Counter(tuple(map(_norm, r)) for r in got) == Counter(tuple(map(_norm, r)) for r in expected)
