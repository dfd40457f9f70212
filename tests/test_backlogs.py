"""A stream that finds many small files takes them together, not one batch each."""

import pytest

from ledgerline.plans import streams
from ledgerline.sources.tables import MASTER_TABLES, read_table


@pytest.mark.parametrize("job", [streams.client_visits, streams.stream_request_log, streams.request_errors_by_route_hour, streams.stream_worklist_edits])
def test_many_small_files_make_one_batch(spark, small, tmp_path, monkeypatch, job):
    for name in ("request_log", "worklist_edits", *MASTER_TABLES.values()):
        read_table(spark, small, name).repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    wait, batches = streams.run_until_caught_up, []

    def counted(query):
        wait(query)
        batches.extend(p["batchId"] for p in query.recentProgress if p["numInputRows"])

    monkeypatch.setattr(streams, "run_until_caught_up", counted)
    got, want = job(spark, str(tmp_path)), job(spark, small)
    assert len(batches) == 2  # one for each folder
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
