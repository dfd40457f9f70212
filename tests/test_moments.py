"""Full rows are looked up for the moments asked for, without moving values that nobody asks for."""

from pyspark.sql import functions as F

from ledgerline.operators import lifetimes as lf
from ledgerline.specs import INVOICES


def test_values_that_files_overwrite_are_not_carried_from_the_starting_master(spark):
    def rows(ids, *more):
        columns = [F.concat(F.lit(c.name), "id").cast(c.dtype) if c.dtype == "string" else F.lit(None).cast(c.dtype) for c in INVOICES.columns]
        return spark.createDataFrame([(i,) for i in ids], "id string").select(*[v.alias(c.name) for v, c in zip(columns, INVOICES.columns)], F.col("id").alias("_k0"), *more)

    master = rows("ab", F.lit(False).alias("_late"), F.lit(None).cast("string").alias("_stored")).drop(*INVOICES.overwritten)
    staged = rows("xy", F.lit(1).cast("bigint").alias("ord"), F.when(F.col("id") == "x", 1).otherwise(2).cast("bigint").alias("row_no")).drop("_k0")
    held = spark.createDataFrame([("a", 1, 2, 0, None), ("b", 1, 1, 0, None)], "_k0 string, ord bigint, row_no bigint, start bigint, start_row bigint")
    found = lf.rows_at(lf.Lifetimes(INVOICES, [], master, staged, held, None), held)
    texts = [c for c in INVOICES.overwritten if INVOICES.dtype(c) == "string"]
    assert texts and {(r["_k0"], r["note"], r[texts[0]]) for r in found.collect()} == {("a", "notea", f"{texts[0]}y"), ("b", "noteb", f"{texts[0]}x")}


def test_only_file_rows_that_moments_name_are_looked_up(spark):
    rows = spark.range(1, 400).select((F.col("id") % 2 + 1).alias("ord"), F.col("id").alias("row_no"))
    wanted = [(2, 1), (2, 63), (1, 64), (2, 127), (1, 128), (1, 63), (0, None)]  # no file 1 has row 63
    found = lf._listed(rows, spark.createDataFrame(wanted, "ord bigint, row_no bigint"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 64), (1, 128), (2, 1), (2, 63), (2, 127)]
