"""What a series of exports tells: payments, ageing debt and completed tests.

Each export is a complete snapshot on its day, so a record's history is its rows in
file order.  The windows run per record and hold at most one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import OUTER_SPACE, parse_date_text
from ledgerline.functions.requests import utc_day
from ledgerline.operators.staging import first_per_key, match_key
from ledgerline.specs import INVOICES, TESTS

MONEY_SUM = "decimal(20,2)"


def dated_files(routed: DataFrame, stated_date: Column) -> DataFrame:
    """``export_file``, ``received_at`` and ``file_date``: the stated date, else the day of receipt in UTC."""
    return routed.select(
        F.col("file_name").alias("export_file"),
        "received_at",
        F.coalesce(stated_date, utc_day(F.col("received_at"))).alias("file_date"),
    )


def numbered_files(files: DataFrame, staged: DataFrame) -> DataFrame:
    """The files that have staged rows, as ``place`` 1 to ``places`` in order of their dates.

    The window holds one row per uploaded file, not data rows.
    """
    present = files.join(staged.select("export_file").distinct(), "export_file", "left_semi")
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy("file_date", "received_at", "export_file"))
    return present.select("export_file", "file_date", place.alias("place"), F.count("*").over(every).alias("places"))


def invoice_payments(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Per invoice: when it was owed, how often it came back, and what was paid down.

    ``paid_down`` adds up every fall from one known amount to the next.  ``cleared``
    says that the last file no longer lists the invoice.
    """
    rows = first_per_key(staged.where("invoice <> ''").select("export_file", "row_no", "invoice", "total_amount"), INVOICES)
    rows = rows.join(numbered_files(files, staged), "export_file")
    order = Window.partitionBy("invoice").orderBy("place")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    fall = F.last("total_amount", ignorenulls=True).over(earlier) - F.col("total_amount")
    rows = rows.withColumn("fall", F.when(fall > 0, fall)).withColumn(
        "returned", F.col("place") - F.lag("place").over(order) > 1
    )
    priced = F.when(F.col("total_amount").isNotNull(), F.col("place"))
    return rows.groupBy("invoice").agg(
        F.min_by("file_date", "place").alias("first_seen"),
        F.max_by("file_date", "place").alias("last_seen"),
        F.count("*").alias("files"),
        F.count_if("returned").alias("returns"),
        F.min_by("total_amount", priced).alias("first_amount"),
        F.max_by("total_amount", priced).alias("last_amount"),
        F.coalesce(F.sum("fall"), F.lit(0)).cast(MONEY_SUM).alias("paid_down"),
        (F.max("place") < F.max("places")).alias("cleared"),
    )


def debt_age(days: Column) -> Column:
    return (
        F.when(days.isNull(), "unknown")
        .when(days <= 0, "not_due")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("over_90")
    )


def receivables_by_age(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and age of debt on its day: the number of invoices and the money owed."""
    rows = first_per_key(staged.select("export_file", "row_no", "invoice", "due_date", "total_amount"), INVOICES)
    age = F.datediff("file_date", parse_date_text("due_date"))
    return (
        rows.join(files, "export_file")
        .groupBy(F.col("export_file").alias("file_name"), "file_date", debt_age(age).alias("bucket"))
        .agg(
            F.count("*").alias("invoices"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("balance"),
        )
    )


def completed_tests(staged: DataFrame, files: DataFrame) -> DataFrame:
    """One row per test whose date a file shows for the first time, with its delay.

    A test counts when its date is later than all that earlier files show for the
    assembly; the first known date does not.  It was due on the date that the latest
    earlier file with one gives.
    """
    columns = ["export_file", "row_no", *TESTS.key, "water_purveyor", "last_tested_on", "next_test_due"]
    rows = first_per_key(staged.select(*columns), TESTS).join(numbered_files(files, staged), "export_file")
    earlier = Window.partitionBy(*match_key(TESTS)).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("known", F.max("last_tested_on").over(earlier)).withColumn(
        "due_on", F.last("next_test_due", ignorenulls=True).over(earlier)
    )
    return seen.where("last_tested_on > known").select(
        F.col("export_file").alias("file_name"),
        F.col("customer_address_line_1").alias("address"),
        "serial",
        F.col("assembly_location").alias("location"),
        "water_purveyor",
        F.col("last_tested_on").alias("tested_on"),
        "due_on",
        F.datediff("last_tested_on", "due_on").alias("days_late"),
    )


def payments_after_contact(staged: DataFrame, files: DataFrame, edits: DataFrame) -> DataFrame:
    """Per invoice contacted while open: the first contact, and when the next payment showed.

    A contact is an edit with a note.  A payment shows in the first later file that lacks
    the invoice (``cleared``) or asks for less than was owed at the contact.  An invoice's
    files are gathered into its row, at most one entry per file.
    """
    order = numbered_files(files, staged)
    rows = first_per_key(staged.where("invoice <> ''").select("export_file", "row_no", "invoice", "total_amount"), INVOICES)
    rows = rows.join(order, "export_file")
    held = rows.groupBy("invoice").agg(
        F.array_sort(F.collect_list(F.struct("place", F.col("total_amount").alias("amount")))).alias("held"), F.max("places").alias("places")
    )
    noted = edits.where((F.col("dataset") == INVOICES.name) & (F.col("note") != ""))
    noted = noted.select(F.col("record_key").alias("invoice"), "seq", utc_day(F.col("received_at")).alias("day")).distinct()
    # The last file dated up to each day with a contact; files of a day are one row here.
    days = order.groupBy(F.col("file_date").alias("day")).agg(F.max("place").alias("place"))
    days = days.unionByName(noted.select("day").distinct(), allowMissingColumns=True).groupBy("day").agg(F.max("place").alias("place"))
    up_to = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    days = days.select("day", F.max("place").over(up_to).alias("last_place"))
    noted = noted.join(days, "day").join(held, "invoice")
    open_then = F.exists("held", lambda h: h["place"] == F.col("last_place"))
    first = noted.where(open_then).groupBy("invoice").agg(
        F.min_by(F.struct("day", "last_place"), "day").alias("first"), F.first("held").alias("held"), F.first("places").alias("places")
    ).select("invoice", F.col("first.day").alias("contacted_on"), F.col("first.last_place").alias("since"), "held", "places")
    known = F.filter("held", lambda h: (h["place"] <= F.col("since")) & h["amount"].isNotNull())
    first = first.withColumn("owed", F.get(known, F.size(known) - 1)["amount"])
    later = F.filter(F.sequence(F.col("since"), F.col("places")), lambda p: p > F.col("since"))
    missing = F.array_min(F.array_except(later, F.transform("held", lambda h: h["place"])))
    less = F.array_min(F.transform(F.filter("held", lambda h: (h["place"] > F.col("since")) & (h["amount"] < F.col("owed"))), lambda h: h["place"]))
    first = first.withColumns({"missing": missing, "paid_place": F.least(missing, less)})
    dates = order.select(F.col("place").alias("paid_place"), F.col("file_date").alias("paid_on"))
    first = first.join(dates, "paid_place", "left")
    during = (F.col("day") >= F.col("contacted_on")) & (F.col("paid_on").isNull() | (F.col("day") < F.col("paid_on")))
    every = noted.select("invoice", "seq", "day").join(first.drop("held"), "invoice").where(during)
    return every.groupBy("invoice", "contacted_on", "owed", "paid_on", "paid_place", "missing").agg(F.count_distinct("seq").alias("contacts")).select(
        "invoice", "contacted_on", "owed", "contacts", "paid_on", F.datediff("paid_on", "contacted_on").alias("days_to_payment"),
        F.coalesce(F.col("paid_place") == F.col("missing"), F.lit(False)).alias("cleared"),
    )


SITE = {
    "address": "service_location_address_line_1", "city": "service_location_city",
    "state": "service_location_state", "zip": "service_location_zip",
}


def test_trips(master: DataFrame, days: int = 30) -> DataFrame:
    """Trips per site, each covering all assemblies due within ``days`` of the first one not yet covered.

    Where trips start depends on a site's due dates alone, so its assemblies are first
    reduced to one row per date, and only dates are gone through in order.
    """
    place = {name: F.lower(F.btrim(F.coalesce(column, F.lit("")), F.lit(OUTER_SPACE))) for name, column in SITE.items()}
    rows = master.where(F.col("next_test_due").isNotNull()).withColumns(place).where(F.col("address") != "")
    site = list(SITE)
    due = rows.groupBy(*site).agg(F.array_sort(F.collect_set("next_test_due")).alias("dates"))

    def add(trips: Column, date: Column) -> Column:
        open_ = F.get(trips, F.size(trips) - 1)
        covered = F.coalesce(date <= F.date_add(open_["first"], days), F.lit(False))
        return F.concat(trips, F.array(F.struct(F.when(covered, open_["first"]).otherwise(date).alias("first"), date.alias("date"))))

    none = F.array().cast("array<struct<first:date,date:date>>")
    trips = due.select(*site, F.explode(F.aggregate("dates", none, add)).alias("trip"))
    trips = trips.select(*site, F.col("trip.first").alias("first_due"), F.col("trip.date").alias("next_test_due"))
    return rows.join(trips, [*site, "next_test_due"]).groupBy(*site, "first_due").agg(
        F.max("next_test_due").alias("last_due"), F.count("*").alias("tests"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("price"), F.array_sort(F.collect_set("serial")).alias("serials"),
    ).select(*site, "first_due", "last_due", "tests", "price", "serials")
