"""Jobs that follow staff notes through syncs and edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import collated
from ledgerline.operators.lifetimes import lost_notes, rows_met
from ledgerline.operators.moves import master_with_notes, moved_rows, with_carried_notes
from ledgerline.plans.branch import text_fields
from ledgerline.plans.history import all_lives, lives
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import TESTS, DatasetSpec


def key_columns(spec: DatasetSpec) -> list[Column]:
    """``record_key``, ``address`` and ``location`` of a master's rows; ``''`` where a dataset has none."""
    parts = ("serial", "customer_address_line_1", "assembly_location") if spec is TESTS else (spec.key[0],)
    parts = [F.coalesce(p, F.lit("")) if i else F.col(p) for i, p in enumerate(parts)]
    parts += [F.lit("")] * (3 - len(parts))
    return [part.alias(name) for part, name in zip(parts, ("record_key", "address", "location"))]


def restore_lost_notes(spark: SparkSession, tables: str) -> DataFrame:
    """Notes and action dates that a sync destroyed although the record came back without any.

    An assembly is known by its serial, so a note is also found after a new address
    made the sync take the assembly for another one.
    """
    ws = Workspace(spark, tables, "restore_lost_notes")
    parts = []
    for h in all_lives(ws):
        spec = h.spec
        same = collated("serial", spec.collation) if spec is TESTS else F.col(spec.key[0])
        found = lost_notes(h, same)
        parts.append(found.select(F.lit(spec.name).alias("dataset"), *key_columns(spec), "lost_note", "lost_action_date", "deleted_by"))
    return reduce(DataFrame.unionByName, parts)


def edit_audit_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Every staff edit beside the full worklist row as it stood when the edit arrived."""
    ws = Workspace(spark, tables, "edit_audit_trail")
    parts = []
    for h in all_lives(ws):
        rows = rows_met(h)
        fields = text_fields(rows.select(h.spec.names))
        parts.append(rows.select(
            "seq", "dataset", "edited_by", "received_at", "file_name", fields.alias("met"), "new_note", "new_action_date"
        ))
    return reduce(DataFrame.unionByName, parts)


def keep_notes_of_moved_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Assemblies whose corrected address or location made a sync replace their row, with the note they keep.

    The test master that all files leave, notes carried over, is written as a new version.
    """
    ws = Workspace(spark, tables, "keep_notes_of_moved_tests")
    found = lives(ws, TESTS, with_edits=False)
    moves = with_carried_notes(found, moved_rows(found), ws.path("moves"))
    ws.store(TESTS).write(master_with_notes(found, moves), {"file_name": found.steps[-1].file_name if found.steps else None})
    return moves.join(found.file_names(), "ord").select(
        "file_name", "new.serial",
        F.col("old.customer_address_line_1").alias("old_address"), F.col("old.assembly_location").alias("old_location"),
        F.col("new.customer_address_line_1").alias("new_address"), F.col("new.assembly_location").alias("new_location"),
        "score", "note", "action_date",
    )
