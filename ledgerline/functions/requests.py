"""API request records: client address, normalised route, log line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest user agent kept in a log record.
USER_AGENT_LIMIT = 255
SCRIPT_PREFIX = "/index.php"


def client_ip() -> Column:
    """First forwarded hop (outer spaces removed), else remote address, else ``unknown``."""
    ff = F.col("forwarded_for")
    first_hop = F.trim(F.substring_index(ff, ",", 1))
    return F.when(ff.isNotNull() & (ff != ""), first_hop).otherwise(
        F.coalesce(F.col("remote_addr"), F.lit("unknown"))
    )


def route(uri: Column | str = "uri") -> Column:
    """Path without query string and script prefix, ``/`` runs collapsed, no trailing ``/``."""
    u = F.col(uri) if isinstance(uri, str) else uri
    path = F.substring_index(u, "?", 1)
    path = F.when(path.startswith(SCRIPT_PREFIX), F.substring(path, len(SCRIPT_PREFIX) + 1, 1 << 30)).otherwise(path)
    path = F.regexp_replace(path, "/{2,}", "/")
    path = F.regexp_replace(path, "(.)/$", "$1")
    return F.when(path == "", F.lit("/")).otherwise(path)


def user_agent() -> Column:
    return F.coalesce(F.substring(F.col("user_agent"), 1, USER_AGENT_LIMIT), F.lit("unknown"))


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour holding ``ts`` starts."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's zone and its clock changes."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400)).cast("int")
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.concat_ws(" ", utc_day(ts).cast("string"), clock)


def log_line(ts: Column, ip: Column, method: Column, rt: Column, status: Column, ua: Column, msg: Column) -> Column:
    return F.format_string(
        "[%s] %s %s %s %d %s %s",
        utc_text(ts), ip, method, rt, status, ua, msg,
    )
