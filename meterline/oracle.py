"""DuckDB SQL stating what the trip queries return, used to test them.

Each constant is one self-contained DuckDB query over the landed tables
registered as views under their own names (``yellow_tripdata``,
``green_tripdata``, ``landing_files``, ``payment_types``, ``run_requests``).
They restate the rules from scratch in another engine, so a Spark result that
matches is right by two independent routes. Shared steps are written once as
common table expressions and composed here.
"""

from __future__ import annotations

from meterline.functions.parsing import NUMBER_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN


def _scaled_round(x: str) -> str:
    """DuckDB form of the exact round-half-away-from-zero of ``x * 100``."""
    p = f"({x} * 100.0)"
    c = f"({x} * 134217729.0)"
    hi = f"({c} - ({c} - {x}))"
    lo = f"({x} - {hi})"
    err = f"((({hi} * 100.0) - {p}) + ({lo} * 100.0))"
    return (
        f"(CASE WHEN fmod(abs({p}), 1.0) = 0.5 AND (({p} > 0 AND {err} < 0) OR ({p} < 0 AND {err} > 0)) "
        f"THEN {p} - sign({p}) * 0.5 ELSE round({p}) END)"
    )


def r2(x: str) -> str:
    return f"({_scaled_round(x)} / 100.0)"


def cents(x: str) -> str:
    return f"CAST({_scaled_round(x)} AS BIGINT)"


def _finite(x: str) -> str:
    return f"(CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END)"


def _money(x: str) -> str:
    t = f"trim({x}, ' \t\n\r')"
    return _finite(f"(CASE WHEN regexp_full_match({t}, '{NUMBER_TEXT_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)")


def _ts(x: str) -> str:
    t = f"trim({x}, ' \t\n\r')"
    zoned = f"(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {t} ELSE {t} || '+00:00' END)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{TIMESTAMP_TEXT_PATTERN}') AND NOT starts_with({t}, '0000') "
        f"THEN timezone('UTC', TRY_CAST(replace({zoned}, 'Z', '+00:00') AS TIMESTAMPTZ)) END)"
    )


def _num(x: str) -> str:
    return _finite(f"CAST({x} AS DOUBLE)")


MONTHS = "('2024-01', '2024-02', '2024-03', '2024-04', '2024-05', '2024-06')"


def _base(start: str = "2024-01-01", end: str = "2024-06-30", services: tuple[str, ...] = ("yellow", "green"),
          months: str | None = None, extra: str = "") -> str:
    """CTE chain from the landed tables to staged trips for one run window."""
    end_excl = f"(DATE '{end}' + INTERVAL 1 DAY)"
    month_list = months or (
        f"(SELECT strftime(m, '%Y-%m') FROM generate_series(CAST(date_trunc('month', DATE '{start}') AS TIMESTAMP), "
        f"CAST(date_trunc('month', DATE '{end}') AS TIMESTAMP), INTERVAL 1 MONTH) t(m))"
    )
    service_list = ", ".join(f"'{s}'" for s in services)
    return f"""
latest AS (
  SELECT file_name, arg_max(checksum_ok, landed_at) AS ok FROM landing_files GROUP BY file_name
),
avail AS (SELECT file_name FROM latest WHERE ok),
harm AS (
  SELECT 'yellow' AS taxi_type, {_num('VendorID')} AS vendor_id,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
         {_num('PULocationID')} AS pickup_location_id, {_num('DOLocationID')} AS dropoff_location_id,
         {_num('passenger_count')} AS passenger_count, {_num('trip_distance')} AS trip_distance_miles,
         {_num('payment_type')} AS payment_type_id, {_num('fare_amount')} AS fare_amount,
         {_num('tip_amount')} AS tip_amount, {_num('tolls_amount')} AS tolls_amount,
         {_num('total_amount')} AS total_amount, file_name
  FROM yellow_tripdata
  UNION ALL
  SELECT 'green', {_num('vendorid')}, {_ts('lpep_pickup_datetime')}, {_ts('lpep_dropoff_datetime')},
         {_num('pu_location_id')}, {_num('do_location_id')}, {_num('passenger_count')},
         {_num('trip_distance')}, {_num('payment_type')}, {_money('fare_amount')},
         {_num('tip_amount')}, {_num('tolls_amount')}, {_num('total_amount')}, file_name
  FROM green_tripdata
),
harm_avail AS (SELECT * FROM harm WHERE file_name IN (SELECT file_name FROM avail)),
run_files AS (
  SELECT s || '_tripdata_' || m || '.parquet' AS file_name
  FROM (SELECT unnest([{service_list}]) AS s) a, (SELECT * FROM {month_list}) b(m)
),
windowed AS (
  SELECT * FROM harm_avail
  WHERE file_name IN (SELECT file_name FROM run_files)
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_datetime >= DATE '{start}' AND pickup_datetime < {end_excl} {extra}
),
valid AS (
  SELECT * FROM windowed
  WHERE coalesce(dropoff_datetime > pickup_datetime, false) AND coalesce(vendor_id > 0, false)
    AND coalesce(passenger_count > 0, false) AND coalesce(trip_distance_miles >= 0, false)
    AND coalesce(fare_amount >= 0, false) AND coalesce(tip_amount >= 0, false)
    AND coalesce(tolls_amount >= 0, false) AND coalesce(total_amount >= 0, false)
),
filled AS (
  SELECT taxi_type,
         CAST(trunc(coalesce(vendor_id, 0)) AS BIGINT) AS vendor_id,
         strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
         strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
         CAST(trunc(coalesce(pickup_location_id, 0)) AS BIGINT) AS pickup_location_id,
         CAST(trunc(coalesce(dropoff_location_id, 0)) AS BIGINT) AS dropoff_location_id,
         CAST(trunc(coalesce(passenger_count, 0)) AS BIGINT) AS passenger_count,
         coalesce(trip_distance_miles, 0.0) AS trip_distance_miles,
         CAST(trunc(coalesce(payment_type_id, 0)) AS BIGINT) AS payment_type_id,
         coalesce(fare_amount, 0.0) AS fare_amount, coalesce(tip_amount, 0.0) AS tip_amount,
         coalesce(tolls_amount, 0.0) AS tolls_amount, coalesce(total_amount, 0.0) AS total_amount,
         file_name
  FROM valid
),
ingested AS (
  SELECT CAST(('0x' || substr(md5(concat_ws('|', taxi_type, CAST(vendor_id AS VARCHAR), pickup_datetime,
           dropoff_datetime, CAST(pickup_location_id AS VARCHAR), CAST(dropoff_location_id AS VARCHAR),
           CAST({cents('fare_amount')} AS VARCHAR), CAST({cents('total_amount')} AS VARCHAR))), 1, 15))
           AS BIGINT) % 9000000000000000 AS trip_id, *
  FROM filled
),
typed AS (
  SELECT trip_id, lower(trim(taxi_type)) AS taxi_type, CAST(vendor_id AS INTEGER) AS vendor_id,
         CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
         CAST(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
         CAST(pickup_location_id AS INTEGER) AS pickup_location_id,
         CAST(dropoff_location_id AS INTEGER) AS dropoff_location_id,
         CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance_miles,
         CAST(payment_type_id AS INTEGER) AS payment_type_id, fare_amount, tip_amount, tolls_amount,
         total_amount, file_name
  FROM ingested
),
ruled AS (
  SELECT * FROM typed
  WHERE taxi_type IN ('yellow', 'green') AND dropoff_datetime > pickup_datetime
    AND passenger_count BETWEEN 1 AND 6 AND trip_distance_miles > 0 AND trip_distance_miles <= 80
    AND fare_amount >= 0 AND tip_amount >= 0 AND tolls_amount >= 0 AND total_amount >= fare_amount
),
ranked AS (
  SELECT *, {r2('total_amount')} AS total_rounded,
         row_number() OVER (PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id,
                                         dropoff_location_id, {r2('total_amount')}
                            ORDER BY trip_id DESC, passenger_count DESC, trip_distance_miles DESC,
                                     payment_type_id DESC, tip_amount DESC, fare_amount DESC,
                                     total_amount DESC, file_name DESC) AS rn
  FROM ruled
),
deduped AS (
  SELECT trip_id, taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
         dropoff_location_id, passenger_count, trip_distance_miles, payment_type_id, fare_amount,
         tip_amount, total_amount
  FROM ranked WHERE rn = 1
),
labelled AS (
  SELECT d.*, p.payment_type_name
  FROM deduped d LEFT JOIN payment_types p ON d.payment_type_id = CAST(p.payment_type_id AS INTEGER)
),
rounded AS (
  SELECT trip_id, CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, pickup_datetime, dropoff_datetime,
         passenger_count, {r2('trip_distance_miles')} AS trip_distance_miles,
         CAST(datediff('minute', pickup_datetime, dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
         payment_type_name, {r2('fare_amount')} AS fare_amount, {r2('tip_amount')} AS tip_amount,
         {r2('total_amount')} AS total_amount, payment_type_id
  FROM labelled
),
metrics AS (
  SELECT trip_id, trip_date, taxi_type, pickup_datetime, dropoff_datetime, passenger_count,
         trip_distance_miles, trip_duration_minutes,
         {r2('(CASE WHEN trip_duration_minutes = 0 THEN NULL ELSE trip_distance_miles / (CAST(trip_duration_minutes AS DOUBLE) / 60.0) END)')} AS avg_speed_mph,
         payment_type_name, fare_amount, tip_amount, total_amount,
         {r2('(CASE WHEN fare_amount = 0 THEN 0.0 ELSE 100.0 * tip_amount / fare_amount END)')} AS tip_rate_pct,
         payment_type_id,
         CASE WHEN NOT (trip_duration_minutes BETWEEN 1 AND 180) THEN 'duration'
              WHEN NOT coalesce(trip_distance_miles / (CAST(trip_duration_minutes AS DOUBLE) / 60.0) <= 70.0, false)
              THEN 'speed' END AS reason
  FROM rounded
),
staged AS (
  SELECT trip_id, trip_date, taxi_type, pickup_datetime, dropoff_datetime, passenger_count,
         trip_distance_miles, trip_duration_minutes, avg_speed_mph, payment_type_name, fare_amount,
         tip_amount, total_amount, tip_rate_pct
  FROM metrics WHERE reason IS NULL
)"""


def _sums(keys: str, key_select: str) -> str:
    card = "coalesce(payment_type_name = 'Credit card', false)"
    cash = "coalesce(payment_type_name = 'Cash', false)"
    return f"""
sums AS (
  SELECT {key_select},
         count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
         CAST(sum({cents('trip_distance_miles')}) AS BIGINT) AS distance_cents,
         CAST(sum(trip_duration_minutes) AS BIGINT) AS total_trip_minutes,
         CAST(sum({cents('fare_amount')}) AS BIGINT) AS fare_cents,
         CAST(sum({cents('tip_amount')}) AS BIGINT) AS tip_cents,
         CAST(sum({cents('total_amount')}) AS BIGINT) AS total_cents,
         count_if({cash}) AS cash_trip_count, count_if({card}) AS card_trip_count,
         CAST(sum(CASE WHEN {card} THEN {cents('tip_amount')} ELSE 0 END) AS BIGINT) AS card_tip_cents,
         CAST(sum(CASE WHEN {card} THEN {cents('fare_amount')} ELSE 0 END) AS BIGINT) AS card_fare_cents
  FROM staged GROUP BY {keys}
),
ratios AS (
  SELECT *, CAST(total_trip_minutes AS DOUBLE) / CAST(trip_count AS DOUBLE) AS mean_minutes,
         CASE WHEN total_trip_minutes = 0 THEN NULL
              ELSE (CAST(distance_cents AS DOUBLE) / 100.0) / CAST(total_trip_minutes AS DOUBLE) * 60.0 END AS speed,
         CASE WHEN card_fare_cents = 0 THEN 0.0
              ELSE 100.0 * (CAST(card_tip_cents AS DOUBLE) / 100.0) / (CAST(card_fare_cents AS DOUBLE) / 100.0) END
              AS card_tip_rate,
         100.0 * CAST(card_trip_count AS DOUBLE) / CAST(trip_count AS DOUBLE) AS card_share
  FROM sums
)"""


def _report_select(keys: str) -> str:
    return f"""
SELECT {keys}, CAST(trip_count AS BIGINT) AS trip_count, total_passengers,
       CAST(distance_cents AS DOUBLE) / 100.0 AS total_distance_miles,
       {r2('mean_minutes')} AS avg_trip_duration_minutes, {r2('speed')} AS avg_speed_mph,
       CAST(fare_cents AS DOUBLE) / 100.0 AS gross_fare_amount,
       CAST(tip_cents AS DOUBLE) / 100.0 AS total_tip_amount,
       {r2('card_tip_rate')} AS tip_rate_pct_card,
       CAST(total_cents AS DOUBLE) / 100.0 AS total_revenue_amount,
       CAST(cash_trip_count AS BIGINT) AS cash_trip_count, CAST(card_trip_count AS BIGINT) AS card_trip_count,
       {r2('card_share')} AS card_trip_share_pct
FROM ratios ORDER BY {keys}"""


def _daily_report(**window) -> str:
    return "WITH " + _base(**window) + "," + _sums("trip_date, taxi_type", "trip_date, taxi_type") + _report_select(
        "trip_date, taxi_type"
    )


HARMONISED_COLS = (
    "taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, "
    "passenger_count, trip_distance_miles, payment_type_id, fare_amount, tip_amount, tolls_amount, "
    "total_amount, file_name"
)
TYPED_COLS = (
    "trip_id, taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, "
    "passenger_count, trip_distance_miles, payment_type_id, fare_amount, tip_amount, tolls_amount, total_amount"
)

DAILY_REPORT_SQL = _daily_report()

CLEAN_TRIPS_SQL = "WITH " + _base() + " SELECT * FROM staged"

HARMONISE_SCHEMAS_SQL = "WITH " + _base() + f" SELECT {HARMONISED_COLS} FROM harm_avail"

WINDOW_FILTER_SQL = "WITH " + _base() + f""" SELECT {HARMONISED_COLS} FROM harm_avail
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-03-01 00:00:00'"""

VALIDITY_FILTER_SQL = "WITH " + _base(months=f"(SELECT unnest([{MONTHS[1:-1]}]))") + f" SELECT {HARMONISED_COLS} FROM valid"

FILL_DEFAULTS_SQL = "WITH " + _base() + f" SELECT {HARMONISED_COLS} FROM filled"

SURROGATE_KEY_SQL = "WITH " + _base() + """ SELECT DISTINCT taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
  pickup_location_id, dropoff_location_id, fare_amount, total_amount, trip_id FROM ingested"""

TYPED_PROJECTION_SQL = "WITH " + _base() + f" SELECT {TYPED_COLS} FROM typed"

BUSINESS_RULES_SQL = "WITH " + _base() + f" SELECT {TYPED_COLS} FROM ruled"

DEDUPE_TRIPS_SQL = "WITH " + _base() + " SELECT * FROM deduped"

PAYMENT_JOIN_SQL = "WITH " + _base() + " SELECT * FROM labelled"

TRIP_METRICS_SQL = "WITH " + _base() + """ SELECT trip_id, trip_date, taxi_type, pickup_datetime, dropoff_datetime,
  passenger_count, trip_distance_miles, trip_duration_minutes, avg_speed_mph, payment_type_name, fare_amount,
  tip_amount, total_amount, tip_rate_pct FROM metrics"""

OUTLIER_REJECTS_SQL = "WITH " + _base() + """ SELECT trip_id, trip_date, taxi_type, trip_duration_minutes,
  trip_distance_miles, reason FROM metrics WHERE reason IS NOT NULL"""

UNMAPPED_PAYMENT_TRIPS_SQL = "WITH " + _base() + """ SELECT trip_id, trip_date, taxi_type, payment_type_id
  FROM metrics WHERE reason IS NULL AND payment_type_name IS NULL"""

DUPLICATE_TRIP_KEYS_SQL = "WITH " + _base() + """ SELECT taxi_type, pickup_datetime, dropoff_datetime,
  pickup_location_id, dropoff_location_id, total_rounded, count(*) AS row_count,
  count(DISTINCT trip_id) AS distinct_trip_ids
FROM ranked GROUP BY ALL HAVING count(*) > 1"""

DAILY_TOTALS_SQL = "WITH " + _base() + "," + _sums("trip_date, taxi_type", "trip_date, taxi_type") + """
SELECT trip_date, taxi_type, trip_count, total_passengers, CAST(distance_cents AS DOUBLE) / 100.0 AS total_distance_miles,
  total_trip_minutes, mean_minutes AS avg_trip_duration_minutes, CAST(fare_cents AS DOUBLE) / 100.0 AS gross_fare_amount,
  CAST(tip_cents AS DOUBLE) / 100.0 AS total_tip_amount, CAST(total_cents AS DOUBLE) / 100.0 AS total_revenue_amount
FROM ratios"""

PAYMENT_MIX_SQL = "WITH " + _base() + "," + _sums("trip_date, taxi_type", "trip_date, taxi_type") + f"""
SELECT trip_date, taxi_type, cash_trip_count, card_trip_count, CAST(card_tip_cents AS DOUBLE) / 100.0 AS card_tip_amount,
  CAST(card_fare_cents AS DOUBLE) / 100.0 AS card_fare_amount, {r2('card_share')} AS card_trip_share_pct
FROM ratios"""

DAILY_RATIOS_SQL = "WITH " + _base() + "," + _sums("trip_date, taxi_type", "trip_date, taxi_type") + f"""
SELECT trip_date, taxi_type, {r2('speed')} AS avg_speed_mph, {r2('card_tip_rate')} AS tip_rate_pct_card FROM ratios"""

MONTHLY_REPORT_SQL = (
    "WITH " + _base() + "," + _sums("1, 2", "strftime(trip_date, '%Y-%m') AS trip_month, taxi_type")
    + _report_select("trip_month, taxi_type")
)

CITYWIDE_DAILY_REPORT_SQL = "WITH " + _base() + "," + _sums("trip_date", "trip_date") + _report_select("trip_date")

PAYMENT_CODE_PROFILE_SQL = "WITH " + _base() + f""" SELECT strftime(pickup_datetime, '%Y-%m') AS trip_month, taxi_type,
  payment_type_id, payment_type_name, count(*) AS trip_count, count_if(tip_amount > 0) AS tipped_trips,
  CAST(sum({cents('tip_amount')}) AS DOUBLE) / 100.0 AS total_tip_amount
FROM labelled GROUP BY ALL"""

REPORT_RECONCILIATION_SQL = "WITH " + _base() + """,
rep AS (SELECT trip_date, taxi_type, count(*) AS trip_count FROM staged GROUP BY ALL),
totals AS (
  SELECT (SELECT count(*) FROM staged) AS staged_rows,
         (SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) FROM rep) AS report_trip_total,
         (SELECT count(*) FROM (SELECT DISTINCT trip_date, taxi_type FROM staged)) AS staged_groups,
         (SELECT count(*) FROM rep) AS report_rows
)
SELECT *, staged_rows = report_trip_total AND staged_groups = report_rows AS matched FROM totals"""

TRIP_ID_COLLISIONS_SQL = "WITH " + _base() + """ SELECT trip_id, count(*) AS tuple_count FROM (
  SELECT DISTINCT trip_id, taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, fare_amount, total_amount FROM ingested) GROUP BY trip_id HAVING count(*) > 1"""

DEDUPE_AUDIT_SQL = "WITH " + _base() + """,
survivors AS (SELECT * FROM ranked WHERE rn = 1),
marked AS (
  SELECT r.taxi_type, CAST(r.pickup_datetime AS DATE) AS trip_date, r.rn,
         (r.trip_id = s.trip_id AND r.vendor_id = s.vendor_id AND r.passenger_count = s.passenger_count
          AND r.trip_distance_miles = s.trip_distance_miles AND r.payment_type_id = s.payment_type_id
          AND r.fare_amount = s.fare_amount AND r.tip_amount = s.tip_amount AND r.tolls_amount = s.tolls_amount
          AND r.total_amount = s.total_amount) AS same
  FROM ranked r JOIN survivors s USING (taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id,
                                        dropoff_location_id, total_rounded)
)
SELECT trip_date, taxi_type, count(*) AS rows_in, count_if(rn = 1) AS rows_kept,
       count_if(rn > 1 AND same) AS exact_removed, count_if(rn > 1 AND NOT same) AS near_removed
FROM marked GROUP BY ALL"""

LATE_ROW_REPORT_SQL = "WITH " + _base() + """ SELECT taxi_type, file_name, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
  count(*) AS row_count FROM harm_avail
WHERE pickup_datetime IS NOT NULL AND strftime(pickup_datetime, '%Y-%m') <> regexp_extract(file_name, '_tripdata_([0-9]{4}-[0-9]{2})[.]parquet$', 1)
GROUP BY ALL"""

INGEST_REJECTS_SQL = "WITH " + _base() + """ SELECT * FROM (SELECT taxi_type, file_name, pickup_datetime, dropoff_datetime, vendor_id,
  passenger_count, trip_distance_miles, fare_amount, total_amount,
  CASE WHEN file_name NOT IN (SELECT file_name FROM avail) OR file_name NOT IN (SELECT file_name FROM run_files)
         THEN 'file_unavailable'
       WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
       WHEN NOT (pickup_datetime >= DATE '2024-01-01' AND pickup_datetime < DATE '2024-07-01') THEN 'outside_window'
       WHEN NOT coalesce(dropoff_datetime > pickup_datetime, false) THEN 'not_after_pickup'
       WHEN NOT coalesce(vendor_id > 0, false) THEN 'bad_vendor'
       WHEN NOT coalesce(passenger_count > 0, false) THEN 'bad_passengers'
       WHEN NOT (coalesce(trip_distance_miles >= 0, false) AND coalesce(fare_amount >= 0, false)
                 AND coalesce(tip_amount >= 0, false) AND coalesce(tolls_amount >= 0, false)
                 AND coalesce(total_amount >= 0, false)) THEN 'bad_amount' END AS reason
FROM harm) WHERE reason IS NOT NULL"""

# Counts the trips under way at every pickup and midnight.
CABS_IN_USE_SQL = "WITH " + _base() + """,
    cabs AS (
        SELECT taxi_type, CAST(pickup_datetime AS DATE) AS trip_date, pickup_datetime AS begins,
            least(dropoff_datetime, date_trunc('day', pickup_datetime) + INTERVAL 1 DAY) AS ends FROM staged
        UNION ALL
        SELECT taxi_type, CAST(dropoff_datetime AS DATE), date_trunc('day', dropoff_datetime), dropoff_datetime FROM staged
        WHERE date_trunc('day', dropoff_datetime) > pickup_datetime AND date_trunc('day', dropoff_datetime) < dropoff_datetime),
    moments AS (SELECT m.trip_date, m.taxi_type, m.begins AS moment, count(*) AS n
        FROM (SELECT DISTINCT trip_date, taxi_type, begins FROM cabs) m JOIN cabs c
        ON c.trip_date = m.trip_date AND c.taxi_type = m.taxi_type AND c.begins <= m.begins AND m.begins < c.ends GROUP BY ALL)
    SELECT trip_date, taxi_type, max(n) AS peak_cabs, arg_max(moment, (n, -epoch_us(moment))) AS peak_at,
        (SELECT sum(epoch_us(ends) - epoch_us(begins)) FROM cabs c WHERE c.trip_date = m.trip_date AND c.taxi_type = m.taxi_type) / 86400e6 AS mean_cabs
    FROM moments m GROUP BY trip_date, taxi_type"""

SEED_PAYMENT_LOOKUP_SQL = (
    "SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types"
)

CHECK_PAYMENT_LOOKUP_SQL = """
SELECT 'payment_lookup' AS table_name, check_name, column_name, observed, 0::BIGINT AS expected, observed = 0 AS passed
FROM (
  SELECT 'not_null' AS check_name, 'payment_type_id' AS column_name, count_if(payment_type_id IS NULL) AS observed FROM payment_types
  UNION ALL SELECT 'unique', 'payment_type_id', count(payment_type_id) - count(DISTINCT payment_type_id) FROM payment_types
  UNION ALL SELECT 'not_null', 'payment_type_name', count_if(payment_type_name IS NULL) FROM payment_types
)"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries whose result SQL can state exactly."""
    return {
        "daily_report": DAILY_REPORT_SQL,
        "clean_trips": CLEAN_TRIPS_SQL,
        "harmonise_schemas": HARMONISE_SCHEMAS_SQL,
        "window_filter": WINDOW_FILTER_SQL,
        "validity_filter": VALIDITY_FILTER_SQL,
        "fill_defaults": FILL_DEFAULTS_SQL,
        "surrogate_key": SURROGATE_KEY_SQL,
        "typed_projection": TYPED_PROJECTION_SQL,
        "business_rules": BUSINESS_RULES_SQL,
        "dedupe_trips": DEDUPE_TRIPS_SQL,
        "payment_join": PAYMENT_JOIN_SQL,
        "trip_metrics": TRIP_METRICS_SQL,
        "outlier_rejects": OUTLIER_REJECTS_SQL,
        "unmapped_payment_trips": UNMAPPED_PAYMENT_TRIPS_SQL,
        "duplicate_trip_keys": DUPLICATE_TRIP_KEYS_SQL,
        "daily_totals": DAILY_TOTALS_SQL,
        "payment_mix": PAYMENT_MIX_SQL,
        "daily_ratios": DAILY_RATIOS_SQL,
        "monthly_report": MONTHLY_REPORT_SQL,
        "citywide_daily_report": CITYWIDE_DAILY_REPORT_SQL,
        "payment_code_profile": PAYMENT_CODE_PROFILE_SQL,
        "report_reconciliation": REPORT_RECONCILIATION_SQL,
        "trip_id_collisions": TRIP_ID_COLLISIONS_SQL,
        "dedupe_audit": DEDUPE_AUDIT_SQL,
        "late_row_report": LATE_ROW_REPORT_SQL,
        "ingest_rejects": INGEST_REJECTS_SQL,
        "cabs_in_use": CABS_IN_USE_SQL,
        "seed_payment_lookup": SEED_PAYMENT_LOOKUP_SQL,
        "check_payment_lookup": CHECK_PAYMENT_LOOKUP_SQL,
        "restart_after_stop": _daily_report(end="2024-03-31"),
        "full_refresh_rebuild": _daily_report(start="2024-04-01", services=("yellow",)),
        "incremental_day_rebuild": INCREMENTAL_DAY_REBUILD_SQL,
        "monthly_backfill_loop": MONTHLY_BACKFILL_SQL,
        "daily_scheduled_runs": MONTHLY_BACKFILL_SQL,
        "streaming_clean": CLEAN_TRIPS_SQL,
        "streaming_daily_report": DAILY_REPORT_SQL,
    }


# Rows loaded by month-bound runs: a row counts only when its file's month is its pickup month.
MONTHLY_BACKFILL_SQL = _daily_report(
    extra="AND strftime(pickup_datetime, '%Y-%m') = regexp_extract(file_name, '_tripdata_([0-9]{4}-[0-9]{2})[.]parquet$', 1)"
)

# Jan-Mar plus Mar 15-Apr 30 (the second run reads the March and April files).
INCREMENTAL_DAY_REBUILD_SQL = _daily_report(
    end="2024-04-30",
    extra="AND (pickup_datetime < DATE '2024-04-01' AND regexp_extract(file_name, '_tripdata_([0-9]{4}-[0-9]{2})', 1) <= '2024-03'"
    " OR pickup_datetime >= DATE '2024-03-15' AND regexp_extract(file_name, '_tripdata_([0-9]{4}-[0-9]{2})', 1) >= '2024-03')",
)
