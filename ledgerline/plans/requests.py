"""Request log jobs over the whole table (the streams live in ``streaming``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.requests import (
    clients_in_periods,
    daily_clients,
    distinct_clients_per_day,
    errors_by_route_hour,
    merged_days,
    request_records,
)
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.store import VersionedTable


def request_log_records(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised log records, appended to the run's log folder."""
    ws = Workspace(spark, tables, "request_log_records")
    path = ws.path("request_log")
    request_records(ws.table("request_log")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_clients_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct client addresses and exact requests per UTC day."""
    ws = Workspace(spark, tables, "approx_distinct_clients_per_day")
    return distinct_clients_per_day(request_records(ws.table("request_log")))


def add_requests(summaries: VersionedTable, requests: DataFrame) -> None:
    """Add requests to the stored summary of their days."""
    new = daily_clients(request_records(requests))
    summaries.write(merged_days(summaries.read(), new) if summaries.latest_version() else new)


def distinct_clients_per_period(spark: SparkSession, tables: str) -> DataFrame:
    """Clients of the 7, 30 and 90 days up to every day with a request, from stored daily summaries."""
    ws = Workspace(spark, tables, "distinct_clients_per_period")
    summaries = VersionedTable(spark, ws.path("daily_clients"))
    add_requests(summaries, ws.table("request_log"))
    stored = summaries.read()
    periods = stored.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, (7, 30, 90)))).alias("days"))
    return clients_in_periods(stored, periods)


def request_errors_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and failures per route and hour over the whole table."""
    ws = Workspace(spark, tables, "request_errors")
    return errors_by_route_hour(request_records(ws.table("request_log")))


# Normalised request records (DuckDB; the session time zone is UTC).
REQUEST_RECORDS_SQL = """
WITH r AS (
  SELECT ts,
         CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
              THEN trim(split_part(forwarded_for, ',', 1), ' ') ELSE coalesce(remote_addr, 'unknown') END AS client_ip,
         method,
         regexp_replace(regexp_replace(
           CASE WHEN starts_with(split_part(uri, '?', 1), '/index.php') THEN substr(split_part(uri, '?', 1), 11)
                ELSE split_part(uri, '?', 1) END, '/{2,}', '/', 'g'), '(.)/$', '\\1') AS p,
         status, coalesce(substr(user_agent, 1, 255), 'unknown') AS user_agent, message
  FROM request_log)
SELECT CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, client_ip, method, CASE WHEN p = '' THEN '/' ELSE p END AS route,
       status, user_agent, message,
       '[' || strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '] ' || client_ip || ' ' || method || ' ' ||
       CASE WHEN p = '' THEN '/' ELSE p END || ' ' || CAST(status AS VARCHAR) || ' ' || user_agent || ' ' || message
         AS line
FROM r
"""

# Requests and failures per UTC hour and route (DuckDB).
REQUEST_ERRORS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, route, count(*) AS requests,
       CAST(count_if(status BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count_if(status >= 500) AS BIGINT) AS server_errors
FROM ({REQUEST_RECORDS_SQL}) GROUP BY 1, 2
"""

# Visits: a client's requests with less than 30 minutes between neighbours (DuckDB).
CLIENT_VISITS_SQL = f"""
WITH r AS (
  SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS first
  FROM ({REQUEST_RECORDS_SQL}) WINDOW w AS (PARTITION BY client_ip ORDER BY ts)),
v AS (SELECT *, sum(first::INT) OVER (PARTITION BY client_ip ORDER BY ts) AS visit FROM r)
SELECT client_ip, min(ts) AS first_at, max(ts) AS last_at, count(*) AS requests,
       count(DISTINCT route) AS routes, CAST(count_if(status >= 400) AS BIGINT) AS errors
FROM v GROUP BY client_ip, visit
"""
