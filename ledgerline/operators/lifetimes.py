"""When each row was in a master, and what it held at any moment.

Snapshot files and staff edits change a master in order of arrival.  A row enters it
with the starting master or with the first file that lists its key, and stays while
every following file lists the key: that is one *life* of the key.  While it lives, the
files' values replace the source columns, and edits replace the note and action date.

The history therefore needs no replaying.  ``held`` notes for every key and file only the
position of the key's row and the life it belongs to.  An edit meets the life of its key
that holds the last file received before the edit.  Full rows are looked up in the staging
table and the starting master only for the moments that a result asks for.

File 0 stands for the starting master.  Edits that arrive at the same time as a file meet
the file's master; edits among themselves go by arrival, then by ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date_text
from ledgerline.operators.edits import APPLIED, INVALID, NOT_FOUND, edit_keys, is_valid
from ledgerline.operators.layout import repair_null_keys
from ledgerline.operators.replay import FileStep, applied_steps, canonical_keys, digest, kept_columns
from ledgerline.operators.sync import COUNT_COLUMNS, annotation_default
from ledgerline.specs import DatasetSpec

EDITS = (
    "seq bigint, dataset string, record_key string, address string, location string, note string, action_date string, "
    "edited_by string, received_at timestamp"
)


@dataclass
class Lifetimes:
    """``master`` and ``staged`` carry the key numbers ``_k0``...; ``edits`` are distinct and placed after their file."""

    spec: DatasetSpec
    steps: list[FileStep]
    master: DataFrame
    staged: DataFrame
    held: DataFrame
    edits: DataFrame

    @property
    def keys(self) -> list[str]:
        return [f"_k{i}" for i in range(len(self.spec.key))]

    @property
    def last(self) -> int:
        return self.steps[-1].order if self.steps else 0

    def file_names(self) -> DataFrame:
        """``ord`` and ``file_name``, one row per file."""
        rows = [(s.order, s.file_name) for s in self.steps]
        return self.master.sparkSession.createDataFrame(rows, "ord bigint, file_name string")


def file_before(received_at: Column, steps: list[FileStep]) -> Column:
    """The order of the last file received up to a time, 0 if none; files come in order of receipt."""
    times = F.array(*[F.lit(s.received_at) for s in steps]) if steps else F.array().cast("array<timestamp>")
    return F.size(F.filter(times, lambda t: t <= received_at)).cast("bigint")


def lifetimes(
    master: DataFrame, staged: DataFrame, steps: list[FileStep], edits: DataFrame | None, spec: DatasetSpec, folder: str,
    digests: bool = False,
) -> Lifetimes:
    """Work out all lives; the tables they are read from are written under ``folder``.

    ``master`` is the stored master, NULL key parts included: no edit matches these until
    the first file repairs them.  ``staged`` holds the staged rows of ``steps`` with
    ``snapshot_order``.  An empty file is refused.  With ``digests``, ``held`` also tells
    whether a row's values differ from those of the file before.
    """
    spark, keys = master.sparkSession, [f"_k{i}" for i in range(len(spec.key))]
    steps = applied_steps(steps)
    if edits is None:
        edits = spark.createDataFrame([], EDITS)

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key])
    master = master.select("*", missing.alias("_late"), F.struct(*spec.key).alias("_stored"))
    master = repair_null_keys(master, spec).withColumn("_copy", F.monotonically_increasing_id())  # fixed once written
    own = edits.where(F.col("dataset") == spec.name).dropDuplicates(["seq"]).select(
        "seq", "dataset", "edited_by", "received_at", *[F.col(c).alias(k) for c, k in zip(edit_keys(spec), spec.key)],
        F.coalesce("note", F.lit("")).alias("new_note"), parse_date_text("action_date").alias("new_action_date"),
        F.coalesce(is_valid(spec), F.lit(False)).alias("valid"), file_before(F.col("received_at"), steps).alias("ord"),
    )
    spellings = canonical_keys([master, staged, own.where("valid")], spec)
    if spellings is not None:
        spellings = written(spellings, "keys")

    def keyed(frame: DataFrame) -> DataFrame:
        if spellings is None:
            return frame.withColumns({k: F.col(c) for k, c in zip(keys, spec.key)})
        as_spelled = spellings.select(*[F.col(c).alias(f"_x{i}") for i, c in enumerate(spec.key)], *keys)
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_x{i}")) for i, c in enumerate(spec.key)])
        return frame.join(as_spelled, same, "left").drop(*[f"_x{i}" for i in range(len(keys))])

    values = digest(spec.overwritten) if digests else F.lit(0).cast("bigint")
    master = written(keyed(master).withColumn("_digest", values), "master")
    own = written(keyed(own), "edits")
    staged = staged.withColumn("ord", F.col("snapshot_order").cast("bigint")).drop("snapshot_order")
    # Of a key staged twice in a file, the first row counts.
    rows = keyed(staged.select("ord", F.struct("row_no", values.alias("digest")).alias("row"), *spec.key))
    rows = rows.groupBy(*keys, "ord").agg(F.min("row").alias("row"), F.lit(1).cast("bigint").alias("copies"))
    first = master.groupBy(*keys).agg(F.count("*").alias("copies")).withColumn("ord", F.lit(0).cast("bigint"))
    rows = rows.select(*keys, "ord", "row.row_no", "row.digest", "copies").unionByName(first, allowMissingColumns=True)
    by_file = Window.partitionBy(*keys).orderBy("ord")
    before = F.lag("ord").over(by_file)
    begins = before.isNull() | (before < F.col("ord") - 1)
    # Each window holds one key's narrow rows, at most one per file.
    held = rows.withColumns({"begins": begins, "next_ord": F.lead("ord").over(by_file), "old_digest": F.lag("digest").over(by_file)})
    life = F.max(F.when(F.col("begins"), F.struct("ord", "row_no", "copies"))).over(by_file.rowsBetween(Window.unboundedPreceding, 0))
    held = held.withColumn("life", life).select(
        *keys, "ord", "row_no", F.col("life.ord").alias("start"), F.col("life.row_no").alias("start_row"), "life.copies",
        (F.coalesce("next_ord", F.lit(-1)) != F.col("ord") + 1).alias("ends"), "digest",
        (~F.col("begins") & (F.col("digest") != F.col("old_digest"))).alias("changed"),
    )
    return Lifetimes(spec, steps, master, staged, written(held, "held"), own)


def _listed(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """The file rows that ``moments`` name, told by one bit each, so that wide rows nobody asks for stay where they are."""
    word, bit = F.floor(F.col("row_no") / 64).alias("_word"), "cast(pmod(row_no, 64) as int)"
    bits = moments.where("ord > 0").groupBy("ord", word).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), ["ord", "_word"]).where(f"getbit(_bits, {bit}) = 1").drop("_word", "_bits")


def rows_at(h: Lifetimes, moments: DataFrame, few: DataFrame | None = None) -> DataFrame:
    """The master's rows at ``moments``, which are rows of ``held`` with any further columns.

    Notes and action dates are those that the row's life began with.  Keys that the
    starting master holds several times give several rows, told apart by ``_copy``, those
    with a NULL key part marked ``_late``.  ``few`` names the
    same moments, or more, if most file rows are not among them.
    """
    spec, kept = h.spec, kept_columns(h.spec)
    file_columns = [c for c in spec.names if c in h.staged.columns]

    def at_start(name: str) -> Column:
        if name in spec.staff and not (spec.new_row_annotations == "staged" and name in file_columns):
            return annotation_default(name, spec.dtype(name))
        return F.col(name) if name in file_columns else F.lit(None).cast(spec.dtype(name))

    begun = h.staged.select(F.col("ord").alias("start"), F.col("row_no").alias("start_row"), *[at_start(c).alias(c) for c in kept])
    from_file = moments.where("start > 0").join(begun, ["start", "start_row"]).withColumn("_late", F.lit(False))
    if not spec.overwritten:
        return moments.where("start = 0").join(h.master, h.keys).unionByName(from_file, allowMissingColumns=True)
    # What the files overwrite is read from the file of the moment alone, not carried along from the start.
    from_master = moments.where("start = 0 and ord > 0").join(h.master.drop("_stored", *spec.overwritten), h.keys)
    now = h.staged.select("ord", "row_no", *spec.overwritten)
    if few is not None:
        now = _listed(now, few)
    rows = from_master.unionByName(from_file, allowMissingColumns=True).join(now, ["ord", "row_no"], "left")
    return rows.unionByName(moments.where("ord = 0").join(h.master, h.keys), allowMissingColumns=True)


def met(h: Lifetimes) -> DataFrame:
    """Valid edits with the moment of ``held`` at which they met their key; others are left out."""
    return h.edits.where("valid").drop(*h.spec.key).join(h.held, [*h.keys, "ord"])


def with_last_edit(h: Lifetimes, rows: DataFrame) -> DataFrame:
    """``rows`` of ended or present lives with the note and action date that their last edit left."""
    newest, values = F.struct("received_at", "seq"), F.struct("new_note", "new_action_date")
    last = met(h).groupBy(*h.keys, "start").agg(
        F.max_by(values, newest).alias("_any"), F.max_by(values, F.when(F.col("ord") > 0, newest)).alias("_repaired")
    )
    rows = rows.join(last, [*h.keys, "start"], "left")
    edit = F.when(F.col("_late"), F.col("_repaired")).otherwise(F.col("_any"))
    rows = rows.withColumn("_edit", edit)
    edited = F.col("_edit").isNotNull()
    return rows.withColumns({
        "note": F.when(edited, F.col("_edit.new_note")).otherwise(F.col("note")),
        "action_date": F.when(edited, F.col("_edit.new_action_date")).otherwise(F.col("action_date")),
    }).drop("_any", "_repaired", "_edit")


def final_rows(h: Lifetimes) -> DataFrame:
    """The master after all files and edits, with ``start``, the file that each row came with.

    Without any file, NULL key parts stay as they are stored.
    """
    rows = with_last_edit(h, rows_at(h, h.held.where(F.col("ord") == h.last)))
    if h.last or not h.spec.respelled:
        return rows
    return rows.withColumns({c: F.col(f"_stored.{c}") for c in h.spec.respelled})


def outcomes(h: Lifetimes) -> DataFrame:
    """Per edit: the last file before it, whether it was invalid, not found or applied, and the rows it matched."""
    copies = h.master.groupBy(*h.keys).agg(F.count("*").alias("copies"), F.count_if(~F.col("_late")).alias("whole"))
    found = met(h).select("seq", *h.keys, "ord", "start").join(copies, h.keys, "left")
    matched = F.when(F.col("start") > 0, 1).when(F.col("ord") > 0, F.col("copies")).otherwise(F.col("whole"))
    found = found.select("seq", matched.cast("bigint").alias("n"))
    every = h.edits.select("seq", "dataset", "ord", "valid").join(h.file_names(), "ord", "left").join(found, "seq", "left")
    some = F.coalesce(F.col("n"), F.lit(0)) > 0
    outcome = F.when(~F.col("valid"), INVALID).when(some, APPLIED).otherwise(NOT_FOUND)
    return every.select("seq", "dataset", "file_name", outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_matched"))


def rows_met(h: Lifetimes) -> DataFrame:
    """Every edit beside each full row it matched, as the row stood just before the edit.

    ``file_name`` is the last file applied by then.  The note and action date are those
    of the last edit before in the same life, else those the life began with.
    """
    order = ["received_at", "seq"]
    moments = met(h).drop("copies", "digest", "changed")
    left = F.struct(*order, "ord", "new_note", "new_action_date")
    # What the edits between two files left is carried on over the files, one narrow row each,
    # so that no task has to order all edits of a key that is edited very often.
    between = moments.groupBy(*h.keys, "start", "ord").agg(F.max(left).alias("left"))
    earlier = Window.partitionBy(*h.keys, "start").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    carried = between.select(*h.keys, "start", "ord", F.last("left").over(earlier).alias("carried"))
    near = F.lag(left).over(Window.partitionBy(*h.keys, "start", "ord").orderBy(*order))
    moments = moments.withColumn("near", near).join(carried, [*h.keys, "start", "ord"])
    moments = moments.withColumn("previous", F.coalesce("near", "carried")).drop("near", "carried")
    rows = rows_at(h, moments, few=met(h)).where(~F.col("_late") | (F.col("ord") > 0))
    # Edits before the first file did not reach rows with a NULL key part.
    known = F.col("previous").isNotNull() & (~F.col("_late") | (F.col("previous.ord") > 0))
    rows = rows.withColumns({
        "note": F.when(known, F.col("previous.new_note")).otherwise(F.col("note")),
        "action_date": F.when(known, F.col("previous.new_action_date")).otherwise(F.col("action_date")),
    })
    return rows.join(h.file_names(), "ord", "left")


def file_counts(h: Lifetimes) -> DataFrame:
    """Per file: rows deleted, matched, changed, inserted and left after; ``h`` needs digests.

    The first file's values are compared with each row of the starting master.
    """
    here, stays = F.col("copies"), F.col("start") < F.col("ord")
    found = h.held.where("ord > 0").groupBy("ord").agg(
        F.sum(F.when(stays, here)).alias("matched"), F.sum(F.when(stays & F.col("changed"), here)).alias("changed"),
        F.count_if(~stays).alias("inserted"), F.sum(here).alias("rows_after"),
    )
    gone = h.held.where(F.col("ends")).groupBy((F.col("ord") + 1).alias("ord")).agg(F.sum(here).alias("deleted"))
    kept = h.held.where("ord = 1 and start = 0").select(*h.keys, "ord", "digest")
    first = h.master.join(kept, h.keys).groupBy("ord").agg(F.count_if(F.col("digest") != F.col("_digest")).alias("first"))
    out = h.file_names()
    for part in (found, gone, first):
        out = out.join(part, "ord", "left")
    counts = {"deleted": F.col("deleted"), "matched": F.col("matched"), "inserted": F.col("inserted"), "rows_after": F.col("rows_after")}
    counts["changed"] = F.coalesce("changed", F.lit(0)) + F.coalesce("first", F.lit(0))
    numbers = [F.coalesce(counts[c], F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    return out.select(F.lit(h.spec.name).alias("dataset"), "file_name", F.col("ord").alias("snapshot_order"), *numbers)


def annotated() -> Column:
    return (F.coalesce("note", F.lit("")) != "") | F.col("action_date").isNotNull()


def deleted_rows(h: Lifetimes) -> DataFrame:
    """Rows that a file deleted, as they then stood, with the file's order as ``deleted``.

    One row per deletion, so a record that comes and goes appears each time.
    """
    ended = h.held.where(F.col("ends") & (F.col("ord") < h.last))
    return with_last_edit(h, rows_at(h, ended)).withColumn("deleted", F.col("ord") + 1)


def lost_notes(h: Lifetimes, same: Column) -> DataFrame:
    """Annotations that a deletion destroyed although the record came back without any.

    ``same`` tells a record by columns of the master.  A row without annotations gets
    those of the record's rows that the latest file up to its own insertion deleted.
    Returns the row's columns with ``lost_note``, ``lost_action_date`` and ``deleted_by``.
    """
    bare = final_rows(h).where((F.col("start") > 0) & ~annotated()).select("*", same.alias("_same"))
    ended = deleted_rows(h).where(annotated()).select(
        same.alias("_same"), F.col("deleted").alias("_deleted"), F.col("note").alias("lost_note"), F.col("action_date").alias("lost_action_date")
    )
    # The latest deletion up to each insertion, found over at most two narrow rows per record and file.
    wanted = bare.select("_same", F.col("start").alias("at")).distinct().withColumn("_deleted", F.lit(None).cast("bigint"))
    events = wanted.unionByName(ended.select("_same", F.col("_deleted").alias("at"), "_deleted").distinct())
    up_to = Window.partitionBy("_same").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    latest = events.withColumn("latest", F.max("_deleted").over(up_to)).where("_deleted is null and latest is not null")
    bare = bare.join(latest.select("_same", F.col("at").alias("start"), F.col("latest").alias("_deleted")), ["_same", "start"])
    names = h.file_names().select(F.col("ord").alias("_deleted"), F.col("file_name").alias("deleted_by"))
    return bare.join(ended, ["_same", "_deleted"]).join(names, "_deleted").drop("_same", "_deleted")
