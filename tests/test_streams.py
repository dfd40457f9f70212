"""Streams equal the batch results, across batch boundaries, redelivery and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import edits as edit_ops
from ledgerline.operators.requests import errors_by_route_hour, request_records
from ledgerline.plans.workspace import Workspace
from ledgerline.operators.staging import stage
from ledgerline.specs import INVOICES, QUOTES, TESTS
from ledgerline.sources.store import VersionedTable
from ledgerline.streaming import edits as edit_stream
from ledgerline.streaming import requests as request_stream
from ledgerline.streaming.snapshots import start_snapshot_stream
from ledgerline.streaming.sources import run_until_caught_up, stream_table
from tests import reference as ref


def land(spark, df, folder, name, conditions):
    """Write ``df`` as several landed parquet files, one per condition, in order."""
    for i, cond in enumerate(conditions):
        tmp = f"{folder}/_tmp{i}"
        df.where(cond).coalesce(1).write.parquet(tmp)
        part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
        os.rename(f"{tmp}/{part}", f"{folder}/{name}.parquet.{i:03d}")


@pytest.mark.parametrize("spec", [INVOICES, QUOTES, TESTS], ids=lambda s: s.name)
def test_snapshot_stream_equals_file_by_file_sync_and_survives_restart(spark, small, tmp_path, spec):
    ws = Workspace(spark, small, "test_stream")
    exports = ws.exports(spec)
    files = sorted(r[0] for r in exports.select("export_file").distinct().collect())
    # Three landed files, each holding whole exports, so batches carry several snapshots.
    land(spark, exports, tmp_path, "exports", [F.col("export_file").isin(files[i::3]) for i in range(3)])
    store = ws.store(spec)
    checkpoint = ws.path("checkpoint")

    def run():
        q = start_snapshot_stream(stream_table(spark, str(tmp_path), "exports"), lambda: ws.routed(spec), spec, store,
                                  checkpoint, ws.path("counts"))
        run_until_caught_up(q)

    run()
    versions = store.versions()
    staged = [r.asDict() for r in
              __import__("ledgerline.plans.snapshots", fromlist=["x"]).staged_rows(ws, spec).collect()]
    orders = [(r.snapshot_order, r.file_name) for r in ws.routed(spec).collect()]
    # Files land in three groups; within the stream they apply in arrival order.
    arrival = []
    for i in range(3):
        arrival += sorted((o, n) for o, n in orders if n in files[i::3])
    expected_state = [r.asDict() for r in ws.master(spec).collect()]
    if spec.collation:
        expected_state = ref.repair(expected_state, spec)
    for o, n in arrival:
        rows = [r for r in staged if r["export_file"] == n]
        expected_state, _, _ = ref.sync(expected_state, rows, spec)
    got = [r.asDict() for r in store.read().collect()]
    assert ref.as_tuples(got, spec.names) == ref.as_tuples(expected_state, spec.names)
    assert len(versions) == len(arrival)
    assert [h["file_name"] for h in store.history()] == [n for _, n in arrival]

    # A restart on the same checkpoint applies nothing again.
    store2 = VersionedTable(spark, store.root, ws.master(spec))
    store = store2
    run()
    assert store2.versions() == versions


def test_edit_stream_is_order_and_redelivery_proof(spark, small, tmp_path):
    ws = Workspace(spark, small, "test_edit_stream")
    edits = ws.table("worklist_edits")
    # Edits land in two interleaved halves, then a redelivered copy of some rows.
    land(spark, edits, tmp_path, "worklist_edits",
         [F.xxhash64("seq") % 2 == 0, F.xxhash64("seq") % 2 != 0, F.xxhash64("seq") % 5 == 0])
    specs = (INVOICES, QUOTES, TESTS)
    masters = {s.name: VersionedTable(spark, ws.path("m", s.name), ws.raw_master(s)) for s in specs}
    states = {s.name: VersionedTable(spark, ws.path("s", s.name)) for s in specs}
    q = edit_stream.start_edit_stream(stream_table(spark, str(tmp_path), "worklist_edits"), specs, masters, states,
                                      ws.path("ck"), ws.path("outcomes"))
    run_until_caught_up(q)
    got = edit_stream.annotation_rows(masters, specs)
    expected = None
    for s in specs:
        applied = edit_ops.apply_edits(ws.raw_master(s), edit_ops.latest_edits(edits, s), s).select(
            F.lit(s.name).alias("dataset"), edit_ops.edit_key_text(s).alias("key_text"), "note", "action_date")
        expected = applied if expected is None else expected.unionByName(applied)
    assert sorted(map(tuple, got.collect()), key=ref.sort_key) == sorted(map(tuple, expected.collect()),
                                                                          key=ref.sort_key)
    # A restart on the same checkpoint applies nothing again.
    before = {n: t.versions() for n, t in masters.items()}
    masters = {s.name: VersionedTable(spark, ws.path("m", s.name), ws.raw_master(s)) for s in specs}
    states = {s.name: VersionedTable(spark, ws.path("s", s.name)) for s in specs}
    q = edit_stream.start_edit_stream(stream_table(spark, str(tmp_path), "worklist_edits"), specs, masters, states,
                                      ws.path("ck"), ws.path("outcomes"))
    run_until_caught_up(q)
    assert {n: t.versions() for n, t in masters.items()} == before


def test_request_streams_equal_batch(spark, small, tmp_path):
    ws = Workspace(spark, small, "test_request_stream")
    log = ws.table("request_log")
    land(spark, log, tmp_path, "request_log", [F.col("ts") >= "2025-12-01", F.col("ts") < "2025-12-01"])
    out = ws.path("records")
    q = request_stream.start_record_stream(stream_table(spark, str(tmp_path), "request_log"), out, ws.path("ck1"))
    run_until_caught_up(q)
    # Restart: nothing is appended twice.
    q = request_stream.start_record_stream(stream_table(spark, str(tmp_path), "request_log"), out, ws.path("ck1"))
    run_until_caught_up(q)
    got = spark.read.parquet(out)
    assert got.exceptAll(request_records(log)).isEmpty() and request_records(log).exceptAll(got).isEmpty()

    table = VersionedTable(spark, ws.path("errors"))
    q = request_stream.start_error_count_stream(stream_table(spark, str(tmp_path), "request_log"), table,
                                                ws.path("ck2"))
    run_until_caught_up(q)
    batch = errors_by_route_hour(request_records(log))
    assert table.read().exceptAll(batch).isEmpty() and batch.exceptAll(table.read()).isEmpty()


def test_tables_of_many_part_files_sync_whole_exports(spark, small, tmp_path):
    ws = Workspace(spark, small, "test_parts")
    name = "quote_exports"
    ws.exports(QUOTES).repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")  # every export is split
    store = ws.store(QUOTES)

    def run(files_per_trigger):
        exports = stream_table(spark, str(tmp_path), name, files_per_trigger)
        run_until_caught_up(start_snapshot_stream(exports, lambda: ws.routed(QUOTES), QUOTES, store,
                                                  ws.path("ck"), ws.path("counts")))

    run(None)
    assert len(store.versions()) == ws.routed(QUOTES).count()
    last = ws.exports(QUOTES).where(F.col("export_file") == ws.latest_file(QUOTES))
    keys = stage(last, QUOTES).select("quote").distinct()
    assert {r[0] for r in store.read().select("quote").collect()} == {r[0] for r in keys.collect()}

    # A part that lands late is reported, not lost.
    last.limit(3).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="landed after it was applied"):
        run(None)


def test_edits_of_earlier_batches_supersede_and_a_new_checkpoint_loses_nothing(spark, small, tmp_path):
    ws = Workspace(spark, small, "test_edit_batches")
    master = ws.raw_master(INVOICES)
    key = master.first()["invoice"]
    schema = ws.table("worklist_edits").schema
    masters = {INVOICES.name: VersionedTable(spark, ws.path("m"), master)}
    states = {INVOICES.name: VersionedTable(spark, ws.path("s"))}

    def send(seq, note, checkpoint):
        # Made-up edits of one invoice.
        row = dict(seq=seq, dataset="invoices", record_key=key, note=note)
        folder = tmp_path / str(checkpoint)
        spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.mode("append").parquet(
            f"{folder}/worklist_edits.parquet")
        q = edit_stream.start_edit_stream(stream_table(spark, str(folder), "worklist_edits"), [INVOICES], masters,
                                          states, ws.path("ck", str(checkpoint)), ws.path("outcomes"))
        run_until_caught_up(q)
        return {r[0] for r in masters["invoices"].read().where(F.col("invoice") == key).select("note").collect()}

    assert send(10, "later", 1) == {"later"}
    assert send(5, "earlier", 1) == {"later"}
    outcomes = spark.read.parquet(ws.path("outcomes"))
    assert {(r.seq, r.outcome) for r in outcomes.collect()} == {(10, "applied"), (5, "superseded")}
    versions = masters["invoices"].versions()
    assert send(10, "later", 1) == {"later"} and masters["invoices"].versions() == versions
    assert send(11, "newest", 2) == {"newest"}
