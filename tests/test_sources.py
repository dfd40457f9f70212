"""File sources: workbooks, CSV folders and JSON request bodies."""

import datetime as dt
import io
import zipfile

import pytest

from ledgerline.sources.csv_files import read_csv_records
from ledgerline.sources.json_payloads import payload_rows, rejected_payloads

# Made-up cell text for the tests: markup, quotes, outer spaces, line breaks,
# accents, a control character and text that looks like an escape.
ODD_TEXT = [' "quoted" ', "a,b", "line1\nline2\r\nline3", "Café Lumière", "<b>x</b> & y", "tab\there",
            "bell\x07", "_x0041_ literal", "  "]


def _part(xml: str) -> str:
    return '<?xml version="1.0" encoding="UTF-8"?>' + xml


def test_csv_folder_round_trip(spark, tmp_path):
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    header = ["name", "invoice", "total_amount", "created_on", "status"]
    files = {
        "quotes_a.csv": [[t, str(i), None, "", "open"] for i, t in enumerate(ODD_TEXT)],
        "quotes_b.csv": [["<a href=\"/q?a>b\">77</a>", None, "$1,234.50", "01/02/2026", None]],
    }
    for name, rows in files.items():
        text = "\n".join([",".join(field(h) for h in header)] + [",".join(field(v) for v in r) for r in rows]) + "\n"
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    schema = ", ".join(f"`{c}` string" for c in header)
    got = {(r.file_name, r.row_no): tuple(r[c] for c in header)
           for r in read_csv_records(spark, str(tmp_path), schema).collect()}
    expected = {(n, i): tuple(r) for n, rows in files.items() for i, r in enumerate(rows, 1)}
    assert got == expected


def test_tasks_share_a_csv_file_whose_fields_hold_line_breaks(spark, tmp_path):
    # Made-up cells for the test: quotes, commas and line breaks, and a quote that opens no field.
    texts = ["plain", 'a "b", c', "x\ny\r\nz", "\n\n", '"', ",\n,", "é" * 50]
    rows = [(str(i), texts[i % 7] * (1 + i % 3)) for i in range(400)]
    lines = ['k,note', *(f'{k},"' + t.replace('"', '""') + '"' for k, t in rows), '400,3/4" pipe', "", "401,end"]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode("utf-8"))
    (tmp_path / "windows.csv").write_bytes(b'K,Note\r\n1,"a\r\nb"\r\n')
    sizes = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        found = read_csv_records(spark, str(tmp_path), "k string, note string")
        assert found.rdd.getNumPartitions() > 20
        got = {(r.file_name, r.row_no): (r.k, r.note) for r in found.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = {("large.csv", i): r for i, r in enumerate([*rows, ("400", '3/4" pipe'), ("401", "end")], 1)}
    assert got == want | {("windows.csv", 1): ("1", "a\nb")}


def test_json_payloads(spark):
    bodies = [
        ("file1", '[{"invoice": "1", "note": "a \\"b\\"\\n"}, {"invoice": "2"}]'),
        ("empty", ""),
        ("blank", "   "),
        ("bad", "not json"),
        ("object", '{"invoice": "1"}'),
        ("mixed", '[1, {"invoice": "x"}, "s", null, [], {}]'),
    ]
    df = spark.createDataFrame(bodies, "payload_id string, body string")
    got = sorted((r.payload_id, r.element_pos, dict(r.fields)) for r in payload_rows(df).collect())
    assert got == [
        ("file1", 0, {"invoice": "1", "note": 'a "b"\n'}),
        ("file1", 1, {"invoice": "2"}),
        ("mixed", 1, {"invoice": "x"}),
        ("mixed", 5, {}),
    ]
    assert sorted(map(tuple, rejected_payloads(df).collect())) == [("bad", "invalid_json"), ("object", "not_an_array")]
