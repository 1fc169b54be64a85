"""Reference SQL (DuckDB dialect) stating what the trip queries return.

Each constant is a standalone query over views named like the tables
(`trip_records`, `run_reports`).  Tests run them in DuckDB on small inputs and
compare with the Spark plans.  They are deliberately naive (window functions,
no partial aggregation) so that they state the semantics, not a plan.
"""

from __future__ import annotations

# Failure flags of the ten checks: a check fails only when its condition is FALSE.
_FLAGS = """
flags AS (
  SELECT *,
    coalesce(NOT (fare_amount >= 0.0), false) AS f_fare_non_negative,
    coalesce(NOT (trip_distance >= 0.01), false) AS f_positive_distance,
    coalesce(NOT (passenger_count BETWEEN 1 AND 6), false) AS f_passenger_count_range,
    coalesce(NOT (tpep_pickup_datetime < tpep_dropoff_datetime), false) AS f_pickup_before_dropoff,
    trip_id IS NULL AS f_required_trip_id,
    tpep_pickup_datetime IS NULL AS f_required_tpep_pickup_datetime,
    tpep_dropoff_datetime IS NULL AS f_required_tpep_dropoff_datetime,
    fare_amount IS NULL AS f_required_fare_amount,
    trip_distance IS NULL AS f_required_trip_distance,
    _corrupt_record IS NOT NULL AS f_schema_corruption
  FROM trip_records
)"""

_CHECKS = ["fare_non_negative", "positive_distance", "passenger_count_range", "pickup_before_dropoff",
           "required_trip_id", "required_tpep_pickup_datetime", "required_tpep_dropoff_datetime",
           "required_fare_amount", "required_trip_distance", "schema_corruption"]
_ANY_FAILED = "(" + " OR ".join(f"f_{c}" for c in _CHECKS) + ")"
_ERRORS = ("list_filter([" + ", ".join(f"CASE WHEN f_{c} THEN '{c}' END" for c in _CHECKS)
           + "], lambda x: x IS NOT NULL)")
_DATA = ["trip_id", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
         "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
         "pickup_zone", "dropoff_zone", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
         "payment_type", "trip_type", "ingestion_date"]
_DATA_LIST = ", ".join(_DATA)
_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in _DATA
                 if c not in ("trip_id", "tpep_dropoff_datetime", "ingestion_date"))

_VALID = f"""
valid AS (SELECT {_DATA_LIST} FROM flags WHERE NOT {_ANY_FAILED})"""

_DURATION = ("((epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000))"
             " / 60.0")
_SILVER = f"""
latest AS (
  SELECT {_DATA_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY ingestion_date, trip_id
                                 ORDER BY tpep_dropoff_datetime DESC NULLS LAST, {_TIE}) AS rn
    FROM valid) WHERE rn = 1
),
silver AS (
  SELECT * EXCLUDE (payment_type, trip_type), upper(payment_type) AS payment_type, upper(trip_type) AS trip_type,
    {_DURATION} AS trip_duration_minutes,
    CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS route_date,
    CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
    CASE WHEN trip_distance > 0 AND {_DURATION} <> 0
         THEN trip_distance / (({_DURATION}) / 60.0) END AS trip_speed_estimate,
    CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
  FROM latest
)"""

_KEPT = f"""
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id
                                 ORDER BY tpep_dropoff_datetime DESC NULLS LAST, ingestion_date DESC NULLS LAST,
                                          {_TIE}) AS rn
    FROM valid) WHERE rn = 1
)"""


def _money(column: str) -> str:
    """Exact sum of the finite values, rounded half up to 2 places, as a double."""
    return f"CAST(round(sum(TRY_CAST({column} AS DECIMAL(28,6))), 2) AS DOUBLE)"


def _mean(column: str) -> str:
    """Exact mean of the finite values, rounded half up to 2 places, as a double."""
    units = f"CAST(sum(TRY_CAST({column} AS DECIMAL(28,6))) * 1000000 AS HUGEINT)"
    n = f"CAST(count(TRY_CAST({column} AS DECIMAL(28,6))) AS HUGEINT)"
    q = f"((200 * abs({units}) + 1000000 * {n}) // (2000000 * {n}))"
    return f"CASE WHEN {n} > 0 THEN sign({units}) * CAST({q} AS DOUBLE) / 100.0 END"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


VALIDATION_COUNTERS = _with(_FLAGS) + (
    "SELECT ingestion_date, CAST(count_if(NOT " + _ANY_FAILED + ") AS BIGINT) AS valid_rows, "
    "CAST(count_if(" + _ANY_FAILED + ") AS BIGINT) AS invalid_rows, "
    + ", ".join(f"CAST(count_if(f_{c}) AS BIGINT) AS {c}" for c in _CHECKS)
    + " FROM flags GROUP BY ingestion_date")

VALID_TRIPS = _with(_FLAGS, _VALID) + "SELECT * FROM valid"

QUARANTINED_TRIPS = _with(_FLAGS) + (
    f"SELECT {_DATA_LIST}, _corrupt_record, {_ERRORS} AS validation_errors, "
    f"array_to_string({_ERRORS}, ',') AS validation_reason FROM flags WHERE {_ANY_FAILED}")

VALIDATION_TAGS = _with(_FLAGS) + (
    f"SELECT trip_id, ingestion_date, tpep_dropoff_datetime, fare_amount, {_ERRORS} AS validation_errors, "
    f"array_to_string({_ERRORS}, ',') AS validation_reason FROM flags")

QUARANTINE_REASON_BREAKDOWN = _with(_FLAGS) + (
    f"SELECT ingestion_date, array_to_string({_ERRORS}, ',') AS validation_reason, "
    f"CAST(count(*) AS BIGINT) AS rows FROM flags WHERE {_ANY_FAILED} GROUP BY ALL")

RULE_FARE_NON_NEGATIVE = _with(_FLAGS) + (
    "SELECT trip_id, ingestion_date, fare_amount, NOT f_fare_non_negative AS passed FROM flags")
RULE_POSITIVE_DISTANCE = _with(_FLAGS) + (
    "SELECT trip_id, ingestion_date, trip_distance, NOT f_positive_distance AS passed FROM flags")
RULE_PASSENGER_RANGE = _with(_FLAGS) + (
    "SELECT trip_id, ingestion_date, passenger_count, NOT f_passenger_count_range AS passed FROM flags")
RULE_PICKUP_BEFORE_DROPOFF = _with(_FLAGS) + (
    "SELECT trip_id, ingestion_date, tpep_pickup_datetime, tpep_dropoff_datetime, "
    "NOT f_pickup_before_dropoff AS passed FROM flags")
RULE_REQUIRED_COLUMNS = _with(_FLAGS) + (
    "SELECT trip_id, ingestion_date, "
    + ", ".join(f"NOT f_required_{c} AS required_{c}" for c in
                ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "trip_distance"])
    + " FROM flags")
RULE_SCHEMA_CORRUPTION = _with(_FLAGS) + (
    "SELECT trip_id, ingestion_date, NOT f_schema_corruption AS passed FROM flags")
RULE_FAILURES_BY_VENDOR_DAY = _with(_FLAGS) + (
    "SELECT ingestion_date, vendor_id, check_name, failures, rows FROM ("
    "SELECT ingestion_date, vendor_id, CAST(count(*) AS BIGINT) AS rows, "
    + ", ".join(f"CAST(count_if(f_{c}) AS BIGINT) AS {c}" for c in _CHECKS)
    + " FROM flags GROUP BY ALL) UNPIVOT (failures FOR check_name IN ("
    + ", ".join(_CHECKS) + ")) WHERE failures > 0")

TRIP_DURATION_MINUTES = (
    f"SELECT trip_id, ingestion_date, tpep_pickup_datetime, tpep_dropoff_datetime, {_DURATION} "
    "AS trip_duration_minutes FROM trip_records")
TRIP_ROUTE_DATE = ("SELECT trip_id, ingestion_date, tpep_pickup_datetime, "
                   "CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS route_date FROM trip_records")
TRIP_PICKUP_HOUR = ("SELECT trip_id, ingestion_date, tpep_pickup_datetime, "
                    "CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour FROM trip_records")
TRIP_SPEED_ESTIMATE = (
    f"SELECT trip_id, ingestion_date, trip_distance, {_DURATION} AS trip_duration_minutes, "
    f"CASE WHEN trip_distance > 0 AND {_DURATION} <> 0 THEN trip_distance / (({_DURATION}) / 60.0) END "
    "AS trip_speed_estimate FROM trip_records")
TRIP_FARE_PER_MILE = ("SELECT trip_id, ingestion_date, fare_amount, trip_distance, "
                      "CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile "
                      "FROM trip_records")
CATEGORY_NORMALIZE = ("SELECT trip_id, ingestion_date, upper(payment_type) AS payment_type, "
                      "upper(trip_type) AS trip_type FROM trip_records")

LATEST_TRIP_VERSION = _with(_FLAGS, _VALID, _SILVER) + "SELECT * FROM latest"
SILVER_TRIPS = _with(_FLAGS, _VALID, _SILVER) + (
    f"SELECT {_DATA_LIST}, trip_duration_minutes, route_date, pickup_hour, trip_speed_estimate, fare_per_mile "
    "FROM silver")

DAILY_VENDOR_REVENUE = _with(_FLAGS, _VALID, _SILVER) + (
    f"SELECT ingestion_date, route_date, vendor_id, {_money('fare_amount')} AS total_fare, "
    f"{_money('tip_amount')} AS total_tip, CAST(count(*) AS BIGINT) AS trip_count FROM silver GROUP BY ALL")
ZONE_DISTANCE_SUMMARY = _with(_FLAGS, _VALID, _SILVER) + (
    f"SELECT ingestion_date, route_date, pickup_zone, {_mean('trip_distance')} AS avg_distance, "
    "CAST(count(*) AS BIGINT) AS trip_count FROM silver GROUP BY ALL")
PICKUP_HOUR_TRENDS = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT ingestion_date, route_date, pickup_hour, CAST(count(*) AS BIGINT) AS trip_count "
    "FROM silver GROUP BY ALL")
PAYMENT_TYPE_SUMMARY = _with(_FLAGS, _VALID, _SILVER) + (
    f"SELECT ingestion_date, route_date, payment_type, {_money('fare_amount')} AS total_fare, "
    "CAST(count(*) AS BIGINT) AS trip_count FROM silver GROUP BY ALL")
SILVER_GOLD_RECONCILIATION = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT ingestion_date, CAST(count(*) AS BIGINT) AS silver_rows, CAST(count(*) AS BIGINT) AS vendor_trips, "
    "CAST(count(*) AS BIGINT) AS zone_trips, CAST(count(*) AS BIGINT) AS hour_trips, "
    "CAST(count(*) AS BIGINT) AS payment_trips FROM silver GROUP BY ingestion_date")

COLUMN_NULL_PROFILE = (
    "SELECT ingestion_date, substring(column_name, 3) AS column_name, null_count, rows FROM ("
    "SELECT ingestion_date, CAST(count(*) AS BIGINT) AS rows, "
    + ", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS \"n_{c}\"" for c in _DATA + ["_corrupt_record"])
    + " FROM trip_records GROUP BY ingestion_date) UNPIVOT INCLUDE NULLS (null_count FOR column_name IN ("
    + ", ".join(f'"n_{c}"' for c in _DATA + ["_corrupt_record"]) + "))")
PAYMENT_TYPE_VARIANTS = ("SELECT payment_type, upper(payment_type) AS normalized, CAST(count(*) AS BIGINT) AS rows "
                         "FROM trip_records GROUP BY payment_type")
TRIP_DURATION_HISTOGRAM = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT route_date, CAST(5 * floor(trip_duration_minutes / 5) AS INTEGER) AS bucket_start_minutes, "
    "CAST(count(*) AS BIGINT) AS trips FROM silver GROUP BY ALL")
LATE_ARRIVAL_PROFILE = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT ingestion_date, CAST(ingestion_date - route_date AS INTEGER) AS days_late, "
    "CAST(count(*) AS BIGINT) AS trips FROM silver GROUP BY ALL")
ZONE_PAIR_FLOWS = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT route_date, pickup_zone, dropoff_zone, CAST(count(*) AS BIGINT) AS trip_count, "
    f"{_money('fare_amount')} AS total_fare FROM silver GROUP BY ALL")
ZONE_REVENUE_TOP5 = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT route_date, pickup_zone, total_fare, rank FROM ("
    "SELECT *, CAST(rank() OVER (PARTITION BY route_date ORDER BY total_fare DESC) AS INTEGER) AS rank FROM ("
    f"SELECT route_date, pickup_zone, {_money('fare_amount')} AS total_fare FROM silver "
    "WHERE pickup_zone IS NOT NULL GROUP BY ALL) WHERE total_fare IS NOT NULL) WHERE rank <= 5")
CROSS_BATCH_REDELIVERIES = (
    "SELECT trip_id, CAST(count(DISTINCT ingestion_date) AS BIGINT) AS batch_count, min(ingestion_date) AS "
    "first_batch, max(ingestion_date) AS last_batch, CAST(count(*) AS BIGINT) AS row_count FROM trip_records "
    "WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(DISTINCT ingestion_date) >= 2")
DUPLICATE_PROFILE_PER_BATCH = (
    "WITH d AS (SELECT DISTINCT * FROM trip_records), "
    "v AS (SELECT ingestion_date, trip_id, count(*) AS versions FROM d GROUP BY ALL) "
    "SELECT b.ingestion_date, b.rows, b.trips, b.null_id_rows, b.rows - dd.distinct_rows AS copy_rows, "
    "vv.versioned_trips FROM ("
    "SELECT ingestion_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips, "
    "CAST(count_if(trip_id IS NULL) AS BIGINT) AS null_id_rows FROM trip_records GROUP BY ALL) b "
    "JOIN (SELECT ingestion_date, CAST(count(*) AS BIGINT) AS distinct_rows FROM d GROUP BY ALL) dd "
    "USING (ingestion_date) "
    "JOIN (SELECT ingestion_date, CAST(count_if(trip_id IS NOT NULL AND versions >= 2) AS BIGINT) "
    "AS versioned_trips FROM v GROUP BY ALL) vv USING (ingestion_date)")
MULTI_BATCH_VENDOR_REVENUE = _with(_FLAGS, _VALID, _KEPT) + (
    "SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS route_date, vendor_id, "
    f"{_money('fare_amount')} AS total_fare, {_money('tip_amount')} AS total_tip, "
    "CAST(count(*) AS BIGINT) AS trip_count FROM kept GROUP BY ALL")
ZONE_DISTANCE_ALL_BATCHES = _with(_FLAGS, _VALID, _KEPT) + (
    f"SELECT pickup_zone, {_mean('trip_distance')} AS avg_distance, CAST(count(*) AS BIGINT) AS trip_count "
    "FROM kept GROUP BY ALL")
ROLLING_VENDOR_REVENUE_7D = _with(_FLAGS, _VALID, _KEPT) + (
    "SELECT d.route_date, d.vendor_id, "
    "CAST(round(sum(TRY_CAST(k.fare_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS fare_7d, "
    "CAST(count(*) AS BIGINT) AS trips_7d FROM "
    "(SELECT DISTINCT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS route_date, vendor_id FROM kept) d "
    "JOIN (SELECT *, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS rd FROM kept) k "
    "ON k.vendor_id IS NOT DISTINCT FROM d.vendor_id AND k.rd BETWEEN d.route_date - 6 AND d.route_date "
    "GROUP BY d.route_date, d.vendor_id")

VENDOR_QUALITY_SCORECARD = _with(_FLAGS) + (
    "SELECT vendor_id, CAST(date_trunc('week', ingestion_date) AS DATE) AS week_start, "
    "CAST(count(*) AS BIGINT) AS rows, CAST(count_if(" + _ANY_FAILED + ") AS BIGINT) AS invalid_rows, "
    "count_if(" + _ANY_FAILED + ") / count(*) AS invalid_share, "
    "CAST(count(_corrupt_record) AS BIGINT) AS corrupt_rows, "
    "CASE " + " ".join(
        f"WHEN count_if(f_{c}) > 0 AND count_if(f_{c}) = greatest("
        + ", ".join(f"count_if(f_{d})" for d in _CHECKS) + ")"
        + "".join(f" AND count_if(f_{c}) > count_if(f_{e})" for e in _CHECKS[:i])
        + f" THEN '{c}'" for i, c in enumerate(_CHECKS))
    + " END AS most_failed_check FROM flags GROUP BY ALL")

# Run reports: the file name must match and the body must be one JSON object.
_REPORTS = """
reports AS (
  SELECT report_path, body::JSON AS doc FROM run_reports
  WHERE regexp_matches(regexp_extract(report_path, '([^/]*)$', 1), '^pipeline_metrics_.*\\.json$')
    AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)"""

RUN_REPORT_READ = _with(_REPORTS) + (
    "SELECT report_path, doc->>'ingestion_date' AS ingestion_date, "
    "TRY_CAST(doc->>'start_time' AS DOUBLE) AS start_time, TRY_CAST(doc->>'end_time' AS DOUBLE) AS end_time, "
    "CAST(coalesce(json_array_length(doc->'steps'), 0) AS INTEGER) AS step_count, "
    "TRY_CAST(doc->'stats'->'ingestion'->>'records_read' AS BIGINT) AS records_read, "
    "TRY_CAST(doc->'stats'->'ingestion'->>'corrupt_records' AS BIGINT) AS corrupt_records, "
    "TRY_CAST(doc->'stats'->'validation'->>'valid_rows' AS BIGINT) AS valid_rows, "
    "TRY_CAST(doc->'stats'->'validation'->>'invalid_rows' AS BIGINT) AS invalid_rows, "
    "TRY_CAST(doc->'stats'->'silver'->>'rows' AS BIGINT) AS silver_rows, "
    "CAST(coalesce(len(json_keys(doc->'stats'->'gold')), 0) AS INTEGER) AS gold_tables FROM reports")

_REPORT_FIELDS = (
    "CAST(coalesce(json_array_length(doc->'steps'), 0) AS INTEGER) AS step_count, "
    "TRY_CAST(doc->'stats'->'ingestion'->>'records_read' AS BIGINT) AS records_read, "
    "TRY_CAST(doc->'stats'->'validation'->>'valid_rows' AS BIGINT) AS valid_rows, "
    "TRY_CAST(doc->'stats'->'validation'->>'invalid_rows' AS BIGINT) AS invalid_rows, "
    "TRY_CAST(doc->'stats'->'silver'->>'rows' AS BIGINT) AS silver_rows")


def _present(path: str) -> str:
    """The JSON path holds a value other than null."""
    return f"coalesce(json_type(doc, '{path}'), 'NULL') <> 'NULL'"


LATEST_RUN_REPORTS = _with(_REPORTS) + (
    "SELECT rank, report_path, ingestion_date, step_count, records_read, valid_rows, invalid_rows, silver_rows "
    "FROM (SELECT CAST(row_number() OVER (ORDER BY regexp_extract(report_path, '([^/]*)$', 1) DESC, "
    "report_path DESC) AS INTEGER) AS rank, report_path, doc->>'ingestion_date' AS ingestion_date, "
    + _REPORT_FIELDS + " FROM reports) WHERE rank <= 5")

INCOMPLETE_RUNS = _with(_REPORTS) + (
    "SELECT report_path, doc->>'ingestion_date' AS ingestion_date, "
    "CAST(coalesce(json_array_length(doc->'steps'), 0) AS INTEGER) AS step_count, "
    "CASE WHEN json_array_length(doc->'steps') > 0 THEN json_extract_string(doc, '$.steps[#-1].name') END "
    "AS last_step FROM reports WHERE " + _present("$.stats.ingestion") + " AND NOT " + _present("$.stats.gold"))

RUN_STEP_DURATIONS = _with(_REPORTS) + (
    "SELECT s.name AS step_name, CAST(count(*) AS BIGINT) AS step_runs, sum(s.duration_seconds) AS total_seconds, "
    "avg(s.duration_seconds) AS avg_seconds, max(s.duration_seconds) AS max_seconds FROM ("
    "SELECT unnest(json_transform(doc->'steps', '[{\"name\": \"VARCHAR\", \"duration_seconds\": \"DOUBLE\"}]')) "
    "AS s FROM reports) GROUP BY s.name")

VALIDATION_COUNTER_HISTORY = _with(_REPORTS) + (
    "SELECT ingestion_date, report_path, valid_rows, invalid_rows, " + ", ".join(_CHECKS) + " FROM ("
    "SELECT doc->>'ingestion_date' AS ingestion_date, report_path, "
    + ", ".join(f"TRY_CAST(doc->'stats'->'validation'->>'{c}' AS BIGINT) AS {c}"
                for c in ["valid_rows", "invalid_rows", *_CHECKS])
    + ", row_number() OVER (PARTITION BY doc->>'ingestion_date' ORDER BY TRY_CAST(doc->>'end_time' AS DOUBLE) "
    "DESC NULLS LAST, report_path DESC) AS rn FROM reports WHERE doc->>'ingestion_date' IS NOT NULL "
    "AND json_type(doc, '$.stats.validation') = 'OBJECT') WHERE rn = 1")

# Raw lines: text without one trailing carriage return, and whether it is a record.
_HEADER = ",".join(_DATA)
_LINES = f"""
lines AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM trip_lines
),
records AS (SELECT * FROM lines WHERE text <> '' AND text <> '{_HEADER}')"""

HEADER_MISMATCH_FILES = _with(_LINES) + (
    f"SELECT file_name, batch_date, text AS first_line FROM lines WHERE line_no = 1 AND text <> '{_HEADER}'")

DUPLICATE_LINES_PER_BATCH = _with(_LINES) + (
    "SELECT batch_date, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT text) AS BIGINT) AS "
    "distinct_records, CAST(count(*) - count(DISTINCT text) AS BIGINT) AS repeated_lines FROM records "
    "GROUP BY batch_date")

MISSING_BATCH_DAYS = _with(_LINES) + (
    "SELECT CAST(d.day AS DATE) AS batch_date, CAST(coalesce(f.files, 0) AS BIGINT) AS files, "
    "CAST(coalesce(r.records, 0) AS BIGINT) AS records FROM "
    "(SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS day FROM trip_lines) d "
    "LEFT JOIN (SELECT batch_date, count(DISTINCT file_name) AS files FROM trip_lines GROUP BY ALL) f "
    "ON f.batch_date = CAST(d.day AS DATE) "
    "LEFT JOIN (SELECT batch_date, count(*) AS records FROM records GROUP BY ALL) r "
    "ON r.batch_date = CAST(d.day AS DATE)")

IMPLAUSIBLE_TRIPS_PER_BATCH = _with(_FLAGS, _VALID, _SILVER) + (
    "SELECT ingestion_date, CAST(count(*) AS BIGINT) AS silver_rows, "
    "CAST(count_if(trip_speed_estimate > 100.0) AS BIGINT) AS over_speed, "
    "CAST(count_if(trip_duration_minutes > 480.0) AS BIGINT) AS long_trips, "
    "CAST(count_if(trip_duration_minutes = 0.0) AS BIGINT) AS instant_trips FROM silver GROUP BY ingestion_date")

# Stored layers read back: the same rows as the queries they store.
QUARANTINE_WRITE = QUARANTINED_TRIPS
VALIDATION_REPORT_WRITE = VALIDATION_COUNTERS
SILVER_WRITE = SILVER_TRIPS

_GOLD_TABLES = [
    ("daily_vendor_revenue", DAILY_VENDOR_REVENUE),
    ("zone_distance_summary", ZONE_DISTANCE_SUMMARY),
    ("pickup_hour_trends", PICKUP_HOUR_TRENDS),
    ("payment_type_summary", PAYMENT_TYPE_SUMMARY),
]

GOLD_WRITE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ingestion_date, route_date, CAST(count(*) AS BIGINT) AS rows "
    f"FROM ({sql}) GROUP BY ingestion_date, route_date" for name, sql in _GOLD_TABLES)

RUN_AUDIT_RECORD = (
    "SELECT c.ingestion_date, c.records_read, c.corrupt_records, c.valid_rows, c.invalid_rows, "
    "coalesce(s.silver_rows, 0) AS silver_rows, "
    + ", ".join(f"coalesce(g{i}.n, 0) AS {name}_rows" for i, (name, _) in enumerate(_GOLD_TABLES))
    + " FROM (" + _with(_FLAGS) + "SELECT ingestion_date, CAST(count(*) AS BIGINT) AS records_read, "
    "CAST(count(_corrupt_record) AS BIGINT) AS corrupt_records, "
    f"CAST(count_if(NOT {_ANY_FAILED}) AS BIGINT) AS valid_rows, "
    f"CAST(count_if({_ANY_FAILED}) AS BIGINT) AS invalid_rows FROM flags GROUP BY ingestion_date) c "
    "LEFT JOIN (SELECT ingestion_date, CAST(count(*) AS BIGINT) AS silver_rows FROM (" + SILVER_TRIPS
    + ") GROUP BY ingestion_date) s USING (ingestion_date) "
    + " ".join(f"LEFT JOIN (SELECT ingestion_date, CAST(count(*) AS BIGINT) AS n FROM ({sql}) "
               f"GROUP BY ingestion_date) g{i} USING (ingestion_date)" for i, (_, sql) in enumerate(_GOLD_TABLES)))
