"""Bring stored tables to the current layout and repair keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import parse_amount
from ledgerline.functions.dates import parse_date_text
from ledgerline.specs import TESTS, DatasetSpec


def conform_columns(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Columns in spec order; a column missing from an older layout is NULL.

    Present columns keep their values in the spec's type; dates and amounts that
    were stored as text are read like those of the exports.  Rows are neither
    added nor removed.
    """
    present = dict(df.dtypes)

    def value(name: str, dtype: str) -> Column:
        if name not in present:
            return F.lit(None).cast(dtype)
        if present[name] == "string" and dtype == "date":
            return parse_date_text(name)
        if present[name] == "string" and dtype.startswith("decimal"):
            return parse_amount(name).cast(dtype)
        return F.col(name).cast(dtype)

    return df.select([value(c.name, c.dtype).alias(c.name) for c in spec.columns])


def repair_null_keys(df: DataFrame, spec: DatasetSpec = TESTS) -> DataFrame:
    """NULL address and location key parts become ``''``; serial is left alone."""
    parts = [c for c in spec.respelled]
    if not parts:
        return df
    return df.fillna("", subset=parts)


def conform_test_master(df: DataFrame) -> DataFrame:
    return repair_null_keys(conform_columns(df, TESTS), TESTS)
