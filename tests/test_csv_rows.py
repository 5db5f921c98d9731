"""CSV files of one folder with different headers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tessera.jobs import catalog
from tessera.sources.csv_rows import read_csv_rows
from tessera.sources.tables import Warehouse

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n3,\n")
    (tmp_path / "b.csv").write_text("y,x\n5,6\n")
    (tmp_path / "c d+e.csv").write_text("x,y,z\n7,8,9\n")
    (tmp_path / "e.csv").write_text("x,y\n0,0\n")
    rows = read_csv_rows(spark, str(tmp_path), "manual", DAY).collect()
    assert sorted((r.filename, r.row_number, json.loads(r.row_data)) for r in rows) == [
        ("a.csv", 1, {"x": "1", "y": "2"}), ("a.csv", 2, {"x": "3", "y": None}),
        ("b.csv", 1, {"y": "5", "x": "6"}), ("c d+e.csv", 1, {"x": "7", "y": "8", "z": "9"}),
        ("e.csv", 1, {"x": "0", "y": "0"})]


def test_quoted_cells_come_back_and_reach_csv_staging(spark, tmp_path):
    """Made-up cells with commas, doubled quotes and a line break."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('k,v\n1,"p, ""q"", r"\n2,"two\nlines"\n3,plain\n')
    root = f"{tmp_path}/warehouse"
    for _ in range(2):
        rows = catalog.ingest_csv(spark, f"{tmp_path}/in", "made-up", root=root).orderBy("row_number").collect()
        assert [json.loads(r.row_data)["v"] for r in rows] == ['p, "q", r', "two\nlines", "plain"]
        assert [r.row_number for r in rows] == [1, 2, 3]
    assert Warehouse(spark, root).read("csv_staging").count() == 6
