"""Staging request bodies: JSON arrays of row objects, unpacked into rows.

Each element of a body is parsed into a variant of its own, so the size limit of a
variant holds for one row object, never for a whole body.  Elements that are objects
become rows of ``(payload_id, element_pos, fields)``; scalar elements are skipped.
An empty body gives no rows; an invalid body, or one that is not an array,
gives no rows and is reported as rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS_TYPE = "map<string,string>"


def _parsed(payloads: DataFrame, body: str) -> DataFrame:
    return payloads.withColumn("_items", F.from_json(body, "array<variant>"))


def payload_rows(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """One row per object element of every valid body."""
    p = _parsed(payloads, body).where(F.col("_items").isNotNull())
    return (
        p.select(F.col(id_col).alias("payload_id"), F.posexplode("_items").alias("element_pos", "_item"))
        .withColumn("fields", F.try_variant_get("_item", "$", FIELDS_TYPE))
        .where(F.col("fields").isNotNull())
        .select("payload_id", F.col("element_pos").cast("bigint"), "fields")
    )


def rejected_payloads(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """Bodies that are neither empty nor a JSON array, with the reason."""
    p = _parsed(payloads, body).where(F.col("_items").isNull() & (F.trim(F.col(body)) != ""))
    valid = F.from_json(body, "map<string,variant>").isNotNull() | F.try_parse_json(F.col(body)).isNotNull()
    reason = F.when(valid, "not_an_array").otherwise("invalid_json")
    return p.select(F.col(id_col).alias("payload_id"), reason.alias("reason"))
