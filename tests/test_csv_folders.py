"""Published CSV folders: parsing part lines by header name, type inference and JSON export."""

import json

import pyarrow.parquet as pq
import pytest

from pulsegrid import catalog
from pulsegrid.operators import csvlines
from pulsegrid.schemas import CSV_LINE, WIDE_READING
from tests.conftest import data_dir


def _lines(spark, files, folder="f"):
    rows = [(folder, name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CSV_LINE)


def brute_parts(rows, folder):
    """Python reading of a folder's parts: header by name, empty cell null."""
    files = {}
    for r in rows:
        if r["folder"] == folder and r["file_name"].endswith(".csv"):
            files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = []
    for name, lines in files.items():
        lines = [(n, l[:-1] if l.endswith("\r") else l) for n, l in sorted(lines)]
        lines = [(n, l) for n, l in lines if l != ""]
        if not lines:
            continue
        header = lines[0][1].split(",")
        for n, l in lines[1:]:
            cells = l.split(",")
            out.append((name, n, {h: (cells[i] if i < len(cells) and cells[i] != "" else None) for i, h in enumerate(header)}))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_union_by_name_matches_python(spark, scale):
    base = data_dir(scale)
    rows = pq.read_table(f"{base}/csv_part_lines.parquet").to_pylist()
    want = brute_parts(rows, "readings_wide")
    got = catalog.union_csv_parts_by_name(spark, base).collect()
    assert len(got) == len(want)
    by_key = {(r.file_name, r.line_no): r for r in got}
    for name, n, cells in want:
        g = by_key[(name, n)]
        assert g.Sensor_ID == (None if cells.get("Sensor_ID") is None else int(cells["Sensor_ID"]))
        assert g.Timestamp == cells.get("Timestamp")
        for m in ["Latitude", "Longitude", "Temperature", "Humidity", "Speed"]:
            text = cells.get(m)
            assert (g[m] is None) == (text is None)
            if text is not None:
                assert g[m] == pytest.approx(float(text), rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_json_matches_python(spark, scale):
    base = data_dir(scale)
    rows = pq.read_table(f"{base}/csv_part_lines.parquet").to_pylist()
    for folder in ["readings_wide", "avg_temperature", "max_speed"]:
        want = brute_parts(rows, folder)
        got = catalog.export_published_json(spark, base, folder).collect()
        assert len(got) == len(want)
        by_key = {(r.file_name, r.line_no): json.loads(r.record) for r in got}
        for name, n, cells in want:
            rec = by_key[(name, n)]
            for k, text in cells.items():
                if text is None:
                    assert rec[k] is None
                elif isinstance(rec[k], str):
                    assert rec[k] == text
                else:
                    assert rec[k] == pytest.approx(float(text))


def test_read_csv_folder_types(spark):
    got = catalog.read_csv_folder(spark, data_dir("sf0.01"))
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == [
        ("Latitude", "double"), ("Longitude", "double"), ("Avg_Temperature", "double")]
    counts = catalog.read_csv_folder(spark, data_dir("sf0.01"), "max_speed")
    assert dict((f.name, f.dataType.simpleString()) for f in counts.schema.fields)["Sensor_ID"] == "bigint"


def test_reordered_header_only_and_stray_files(spark):
    # Made-up parts: reordered columns, carriage returns, a header-only part and a stray text file.
    lines = _lines(spark, {
        "part-0.csv": ["a,b", "1,x", ""],
        "part-1.csv": ["b,a\r", "y,2\r"],
        "part-2.csv": ["a,b"],
        "notes.txt": ["a,b", "9,z"],
    })
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    got = sorted((r.a, r.b) for r in csvlines.union_by_name(lines, schema).collect())
    assert got == [(1, "x"), (2, "y")]
    with pytest.raises(csvlines.HeaderMismatch):
        csvlines.read_single_header(lines)


def test_missing_csv_raises(spark):
    lines = _lines(spark, {"notes.txt": ["a"]})
    with pytest.raises(csvlines.NoCsvFiles):
        csvlines.read_single_header(lines)
    with pytest.raises(csvlines.NoCsvFiles):
        csvlines.json_records(lines)


def test_published_text_keeps_its_line_breaks(spark, scratch_dir):
    texts = ["a\nb", "a\rb", "a\r\nb", "\n", "\r", 'say "x"\n, then', "a\\", '\\"', "", None, " a ", "2026-05-07 08:00:00"]  # made up for this test
    rows = [(i, t, 1.5, None, float("nan"), 0.1, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, WIDE_READING).repartition(3).write.parquet(f"{scratch_dir}/wide_readings.parquet")
    back = catalog.publish_readings_csv(spark, scratch_dir).orderBy("Sensor_ID").collect()
    assert [(r.Sensor_ID, r.Timestamp) for r in back] == list(enumerate(texts))


def test_headers_that_reach_the_driver_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(csvlines.folder_headers, "__defaults__", (3,))
    lines = lambda n: spark.createDataFrame(
        [("f", f"{i}.csv", line, text) for i in range(n) for line, text in ((1, f"a,b{i}"), (2, "1,2"))], "folder string, file_name string, line_no int, line string")
    assert csvlines.json_records(lines(3), "f").count() == 3
    with pytest.raises(csvlines.TooManyHeaders):
        csvlines.json_records(lines(4), "f")
    with pytest.raises(csvlines.HeaderMismatch):
        csvlines.read_single_header(lines(2), "f")
