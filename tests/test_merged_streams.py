"""Streams of exports and edits together, and of exports in parts, delivered out of order."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.snapshots import staged_rows
from ledgerline.plans.workspace import Workspace
from ledgerline.sources.store import VersionedTable
from ledgerline.specs import QUOTES, TESTS
from ledgerline.streaming.merged import ChangeLog, edit_results, merged_batch_writer, start_merged_stream
from ledgerline.streaming.parts import ARRIVALS, part_batch_writer, part_report, start_part_stream
from ledgerline.streaming.sources import run_until_caught_up, stream_table
from tests import reference as ref
from tests.test_lifetimes import Model
from tests.test_streams import land


@pytest.mark.parametrize("spec", [QUOTES, TESTS], ids=lambda s: s.name)
def test_changes_apply_by_arrival_however_delivered(spark, small, tmp_path, spec):
    ws, model = Workspace(spark, small, "test_merged"), Model(spark, small, spec)
    files = sorted(r["file_name"] for r in ws.routed(spec).collect())
    exports, edits = ws.exports(spec), ws.table("worklist_edits")
    # Later exports land before earlier ones, and half of the edits before all others; some are sent twice.
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    land(spark, exports, tmp_path / "a", "exports", [F.col("export_file").isin(files[1::2]), F.col("export_file").isin(files[::2])])
    land(spark, edits, tmp_path / "b", "edits", [F.col("seq") % 200 == 0, (F.col("seq") % 200 != 0) | (F.col("seq") % 600 == 0)])

    def run():
        store = VersionedTable(spark, ws.path("master"), ws.raw_master(spec))
        run_until_caught_up(start_merged_stream(
            stream_table(spark, str(tmp_path / "a"), "exports"), stream_table(spark, str(tmp_path / "b"), "edits"),
            lambda: ws.routed(spec), spec, store, ws.path("checkpoint"), ws.path("changes"),
        ))
        return store

    store = run()
    got = [r.asDict() for r in store.read().collect()]
    assert ref.as_tuples(got, spec.names) == ref.as_tuples(model.state, spec.names)
    judged = [(r.seq, r.file_name, r.outcome, r.rows_matched) for r in edit_results(store, ws.path("changes", "outcomes")).collect()]
    assert {r for r in judged} == set(model.outcomes)
    versions = store.versions()
    assert len(versions) == 2 and run().versions() == versions  # a restart applies nothing again


def test_an_export_waits_for_its_parts_and_those_before_it(spark, small, tmp_path):
    ws = Workspace(spark, small, "test_parts")
    names = [r["file_name"] for r in ws.routed(QUOTES).orderBy("snapshot_order").take(3)]

    def routed():
        return ws.routed(QUOTES).where(F.col("file_name").isin(names))

    rows = ws.exports(QUOTES).where(F.col("export_file").isin(names)).withColumns({
        "part": F.col("row_no") % 2, "parts": F.lit(2), "landed_at": F.timestamp_seconds(F.lit(1_800_000_000) + F.col("row_no") % 2),
    })
    late = (F.col("export_file") == names[1]) & (F.col("part") == 1)
    land(spark, rows.withColumn("landed_at", F.when(late, F.timestamp_seconds(F.lit(1_900_000_000))).otherwise(F.col("landed_at"))),
         tmp_path, "parts", [~late & (F.col("part") == 0), ~late & (F.col("part") == 1), late])

    def run(files):
        store = ws.store(QUOTES)
        run_until_caught_up(start_part_stream(
            stream_table(spark, files, "parts"), routed, QUOTES, store, ws.path("checkpoint"), ws.path("held")
        ))
        return store

    parts = sorted(tmp_path.glob("parts.parquet*"))
    kept = parts[2].rename(tmp_path / "later")
    first = run(str(tmp_path))
    assert [h["file_name"] for h in first.history()] == names[:1]
    report = {r["file_name"]: r for r in part_report(routed(), first, ws.path("held"), QUOTES).collect()}
    assert report[names[1]]["complete_at"] is None and report[names[2]]["complete_at"] and report[names[2]]["applied_at"] is None
    kept.rename(parts[2])
    store = run(str(tmp_path))
    assert [h["file_name"] for h in store.history()] == names and run(str(tmp_path)).versions() == store.versions()
    report = {r["file_name"]: r for r in part_report(routed(), store, ws.path("held"), QUOTES).collect()}
    assert report[names[2]]["applied_at"] == report[names[1]]["complete_at"] > report[names[2]]["complete_at"]
    staged = [r.asDict() for r in staged_rows(ws, QUOTES).collect()]
    master = [r.asDict() for r in ws.master(QUOTES).collect()]
    state, _, _ = ref.replay(master, [s for s in staged if s["export_file"] in names], QUOTES, list(enumerate(names, 1)))
    assert ref.as_tuples([r.asDict() for r in store.read().collect()], QUOTES.names) == ref.as_tuples(state, QUOTES.names)


def counted(batch, rows):
    """``batch``, adding to ``rows`` whenever a row of it is computed."""
    def count(parts):
        for part in parts:
            rows.add(part.num_rows)
            yield part

    return batch.mapInArrow(count, batch.schema)


def test_a_batch_of_parts_is_computed_once(spark, small, tmp_path):
    ws, rows = Workspace(spark, small, "test_parts_once"), spark.sparkContext.accumulator(0)
    (tmp_path / "metadata").write_text('{"id": "once"}')
    landed = ws.exports(QUOTES).withColumns({"part": F.lit(0), "parts": F.lit(2), "landed_at": F.timestamp_seconds(F.lit(1_800_000_000))})
    held = ChangeLog(spark, ws.path("held"))
    part_batch_writer(ws.store(QUOTES), lambda: ws.routed(QUOTES), QUOTES, held, str(tmp_path))(counted(landed, rows), 0)
    assert rows.value == landed.count()
    files = {r["export_file"] for r in landed.select("export_file").distinct().collect()}
    assert {r["file_name"] for r in held.read("parts", ARRIVALS).collect()} == files


def test_a_batch_of_changes_is_computed_once_per_kind(spark, small, tmp_path):
    ws, rows = Workspace(spark, small, "test_changes_once"), spark.sparkContext.accumulator(0)
    (tmp_path / "metadata").write_text('{"id": "once"}')
    changes = ws.exports(QUOTES).select(F.struct("*").alias("export")).unionByName(
        ws.table("worklist_edits").drop("edited_at").select(F.struct("*").alias("edit")), allowMissingColumns=True
    )
    store = VersionedTable(spark, ws.path("master"), ws.raw_master(QUOTES))
    log = ChangeLog(spark, ws.path("log"))
    merged_batch_writer(store, lambda: ws.routed(QUOTES), QUOTES, log, str(tmp_path), ws.path("outcomes"))(counted(changes, rows), 0)
    assert store.versions() == [1] and rows.value == 2 * changes.count()
