"""Request log records and per-route, per-hour failure counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.requests import client_ip, log_line, route, user_agent, utc_day, utc_hour_start

RECORD_COLUMNS = ["ts", "client_ip", "method", "route", "status", "user_agent", "message", "line"]


def request_records(requests: DataFrame) -> DataFrame:
    """One normalised record per request row; repeated rows stay repeated."""
    r = requests.select(
        "ts",
        client_ip().alias("client_ip"),
        "method",
        route("uri").alias("route"),
        "status",
        user_agent().alias("user_agent"),
        "message",
    )
    return r.withColumn(
        "line",
        log_line(F.col("ts"), F.col("client_ip"), F.col("method"), F.col("route"), F.col("status"),
                 F.col("user_agent"), F.col("message")),
    )


def errors_by_route_hour(records: DataFrame) -> DataFrame:
    """Requests, 4xx and 5xx per UTC hour and route."""
    s = F.col("status")
    return records.groupBy(utc_hour_start(F.col("ts")).alias("hour_start"), "route").agg(
        F.count("*").alias("requests"),
        F.count_if((s >= 400) & (s <= 499)).alias("client_errors"),
        F.count_if(s >= 500).alias("server_errors"),
    )


def distinct_clients_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients and exact request count per UTC day."""
    return records.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("client_ip", rsd).cast("double").alias("clients_estimate"),
        F.count("*").alias("requests"),
    )


def client_visits(records: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Requests grouped into visits: a client's requests with less than ``gap`` between neighbours.

    The same expression serves a whole table and a stream, whose state holds one entry
    per visit and so can extend and join visits however late a request arrives.
    """
    session = F.session_window("ts", f"{gap} -1 microseconds")  # a pause of exactly the gap ends a visit
    return records.groupBy(session, "client_ip").agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.count("*").alias("requests"),
        F.size(F.collect_set("route")).cast("bigint").alias("routes"),
        F.count_if(F.col("status") >= 400).alias("errors"),
    ).drop("session_window")


def daily_clients(records: DataFrame, precision: int = 14) -> DataFrame:
    """One row per UTC day: a sketch of its distinct clients, and its requests.

    Sketches take up to ``2 ** precision`` bytes and can be merged, so that a client seen
    on several days counts once.  Estimates are within 3 % in 999 of 1,000 cases.
    """
    return records.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("client_ip", precision).alias("clients"), F.count("*").alias("requests")
    )


def merged_days(summaries: DataFrame, more: DataFrame) -> DataFrame:
    """The summaries of two sets of requests as one row per day."""
    return summaries.unionByName(more).groupBy("day").agg(
        F.hll_union_agg("clients").alias("clients"), F.sum("requests").alias("requests")
    )


def clients_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct clients and requests of every period, given as ``last_day`` and ``days``.

    Periods are cut into their days, which are joined to the summaries; the log is not read.
    """
    day = F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), F.col("last_day"))).alias("day")
    return periods.select("last_day", "days", day).join(summaries, "day").groupBy("last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients_estimate"),
        F.sum("requests").alias("requests"),
    )
