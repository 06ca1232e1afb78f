"""Scalar helpers against brute-force Python versions, including odd values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from meterline.functions.expressions import minute_boundaries, round2, to_cents, whole_second_text
from meterline.functions.parsing import parse_text_money, parse_text_timestamp


def exact_round2(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round2_is_exact(spark):
    rng = random.Random(7)
    values = [1.005, 1.115, 2.675, -1.115, 0.125, 0.005, 70.004, 26.666666666666668, 123456.785, -0.0, 0.0]
    values += [rng.randint(-10**6, 10**6) / 1000 for _ in range(3000)]
    values += [rng.uniform(-1e5, 1e5) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round2("x").alias("r"), to_cents("x").alias("c")).collect()
    for row in got:
        assert row.r == exact_round2(row.x), row.x
        assert row.c == int(Decimal(row.x).scaleb(2).quantize(Decimal("1"), rounding=ROUND_HALF_UP)), row.x


def test_round2_keeps_nulls(spark):
    row = spark.createDataFrame([(None,)], "x double").select(round2("x").alias("r")).first()
    assert row.r is None


def test_minute_boundaries_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2024, 3, 9, 22, 0, 0)
    pairs = []
    for _ in range(2000):
        a = base + timedelta(seconds=rng.randint(0, 200_000))
        b = a + timedelta(seconds=rng.randint(-300, 20_000), microseconds=rng.randint(0, 999_999))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    for r in df.select("a", "b", minute_boundaries("a", "b").alias("m")).collect():
        expected = int((r.b.replace(second=0, microsecond=0) - r.a.replace(second=0, microsecond=0)).total_seconds() // 60)
        assert r.m == expected


def test_text_timestamps(spark):
    cases = {
        "2024-01-01 23:30:00-05:00": "2024-01-02 04:30:00",
        "2024-01-01T23:30:00Z": "2024-01-01 23:30:00",
        " 2024-03-30 09:50:31.5 ": "2024-03-30 09:50:31.500000",
        "2024-03-30 09:50:31.000000": "2024-03-30 09:50:31",
        "2024-03-10 02:30:00": "2024-03-10 02:30:00",
        "2024-01-01T10:00:00+05:30": "2024-01-01 04:30:00",
        "2024-02-29 12:00:00": "2024-02-29 12:00:00",
        "2024-13-01 00:00:00": None,
        "2024-02-30 00:00:00": None,
        "2023-02-29 12:00:00": None,
        "2024-01-01 25:00:00": None,
        "2024-01-01 00:00:60": None,
        "0000-01-01 00:00:00": None,
        "2024-01-01 10:00:00.1234567": None,
        "2024-01-01": None,
        "N/A": None,
        "": None,
        "   ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            got = {r.raw: r.p for r in df.select("raw", parse_text_timestamp("raw").cast("string").alias("p")).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        for raw, expected in cases.items():
            if expected is not None and "." in expected:
                expected = expected.rstrip("0").rstrip(".")
            assert got[raw] == expected, (tz, raw)


def test_whole_second_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30, 0, 500000),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(whole_second_text("t").alias("s")).first().s == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_money(spark):
    cases = {"20.40": 20.4, " 20.4": 20.4, "-16.60": -16.6, "66": 66.0, ".5": 0.5, "1e3": 1000.0,
             "12,50": None, "$9.00": None, "n/a": None, "NaN": None, "inf": None, "-Infinity": None,
             "": None, "1e999": None, "1.5d": None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.a for r in df.select("raw", parse_text_money("raw").alias("a")).collect()}
    assert got == cases
