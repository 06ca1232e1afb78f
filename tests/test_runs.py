"""Runs against a store: repeated loads, full refresh, incremental days, failures, replays."""

from __future__ import annotations

from datetime import date
from threading import Barrier

import pytest

from meterline import jobs
from meterline.operators import aggregates
from meterline.plans.runs import day_windows


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_full_refresh_keeps_only_its_window(spark, folder, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        check_full_refresh(spark, folder)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def check_full_refresh(spark, folder):
    report = jobs.full_refresh_rebuild(spark, folder).collect()
    assert {r.taxi_type for r in report} == {"yellow"}
    assert min(r.trip_date for r in report) >= date(2024, 4, 1)


def test_replay_laws(spark, folder):
    out = {r.run_id: r for r in jobs.replay_run_requests(spark, folder).collect()}
    assert len(out) == 14
    failed = [r for r in out.values() if r.status == "failed"]
    assert all(r.rows_appended == 0 for r in failed)
    ok = sorted((r for r in out.values() if r.status == "ok"), key=lambda r: r.ingested_rows)
    assert all(r.staged_rows <= r.ingested_rows for r in ok)


def test_every_raw_row_has_one_stage(spark, folder):
    stages = {"file_unavailable", "missing_time", "outside_window", "ingest_rule", "business_rule", "duplicate", "outlier", "staged"}
    found = jobs.rejection_breakdown(spark, folder).collect()
    assert {r.stage for r in found} <= stages
    assert sum(r.row_count for r in found if r.stage == "staged") == jobs.staged(spark, folder).count()
    raw = sum(jobs.landing(spark, folder).raw(s).count() for s in jobs.BOTH)
    assert sum(r.row_count for r in found) == raw


def test_runs_over_different_days_overlap_and_equal_one_after_the_other(spark, folder, monkeypatch):
    windows = [*day_windows(date(2024, 1, 1), date(2024, 1, 2)), *day_windows(date(1999, 1, 1), date(1999, 1, 2))]
    one_by_one, together = (jobs.new_pipeline(spark, folder, label) for label in ("one-by-one", "together"))
    for pipeline in (one_by_one, together):
        pipeline.seed_lookup()
    for w in windows[:2]:
        one_by_one.run(w, ["yellow", "green"])
    both_under_way, run = Barrier(2, timeout=60), together.run

    def meeting_run(*args):
        both_under_way.wait()
        return run(*args)

    monkeypatch.setattr(together, "run", meeting_run)
    outcomes = together.run_each(windows, ["yellow", "green"])
    assert [o is not None and o.rows > 0 for o in outcomes] == [True] * 2 + [False] * 2
    assert rows(together.store.staging()) == rows(one_by_one.store.staging())
    assert rows(together.store.report()) == rows(one_by_one.store.report())
    assert len(together.store.loads()) == len(one_by_one.store.loads())
