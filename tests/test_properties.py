"""Property tests of number helpers against Python, many values per Spark job."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsegrid.functions.jsonwire import digit_string_to_int
from pulsegrid.functions.numbers import cast_sensor_tag, float_text

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.floats(width=32, allow_nan=False, allow_infinity=False), min_size=50, max_size=400))
def test_float_text_is_the_shortest_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x float")
    got = [r.s for r in df.select(float_text(F.col("x")).alias("s")).collect()]
    for v, s in zip(values, got):
        f = np.float32(v)
        assert np.float32(float(s)) == f
        if 1e-3 <= abs(f) < 1e7 or f == 0:
            assert s == np.format_float_positional(f, unique=True, trim="0")
        assert "." in s


def _python_digits(text):
    if text is None or not text.isascii() or not text.isdigit():
        return None
    n = int(text)
    return n if n < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 +-a.", max_size=12),
                          st.integers(0, 2**40).map(str), st.integers(0, 999).map(lambda n: "000" + str(n))),
                min_size=50, max_size=400))
def test_digit_strings_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(digit_string_to_int(F.col("t")).alias("n")).collect()]
    assert got == [_python_digits(t) for t in texts]
    tags = [r.n for r in df.select(cast_sensor_tag(F.col("t")).alias("n")).collect()]
    assert tags == [_python_digits(t.strip()) if t is not None else None for t in texts]


MEASURES = ["Latitude", "Longitude", "Temperature", "Humidity", "Speed"]
TAGS = ["1", " 2", "03", "", None, "x", "0"]


def _tag_to_int(tag):
    if tag is None:
        return None
    t = tag.strip()
    return int(t) if t.isascii() and t.isdigit() and int(t) < 2**31 else None


record = st.tuples(
    st.sampled_from(TAGS),
    st.integers(0, 2),
    st.integers(0, 999_999),
    st.sampled_from(MEASURES + ["Pressure", None]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 100, allow_nan=False)),
)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=120))
def test_pivot_matches_brute_force(spark, recs):
    import datetime as dt
    import math

    from pulsegrid.operators.points import pivot_records
    from pulsegrid.schemas import POINT_RECORD

    base = dt.datetime(2026, 5, 7, 8, 0, 0)
    rows = []
    for seq, (tag, sec, micros, field, value) in enumerate(recs):
        t = base + dt.timedelta(seconds=sec, microseconds=micros)
        rows.append(("m", tag, t, field, value, seq * 7 % 1000, t.date()))
    got = {
        (r.Sensor_ID, r.Timestamp): tuple(r[m] for m in MEASURES)
        for r in pivot_records(spark.createDataFrame(rows, POINT_RECORD)).collect()
    }
    want = {}
    best = {}
    for _, tag, t, field, value, seq, _ in rows:
        key = (_tag_to_int(tag), t.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S"))
        want.setdefault(key, [None] * 5)
        if field in MEASURES and value is not None and not math.isnan(value):
            i = MEASURES.index(field)
            if (key, i) not in best or best[(key, i)] < (t, seq):
                best[(key, i)] = (t, seq)
                want[key][i] = float(np.float32(value))
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == tuple(values)


json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_infinity=False),
    st.sampled_from(["7", "007", "", "abc", "12.5", "23.5", "n/a", "2026-05-07 08:00:00",
                     "2026-05-07T08:00:00Z", "2026-02-30 08:00:00", "2026-05-07 08:00:00.5"]),
    st.lists(st.integers(0, 3), max_size=2),
)
body = st.tuples(
    st.dictionaries(st.sampled_from(["Sensor_ID", "sensor_id", "Timestamp", "Latitude", "Longitude",
                                     "Temperature", "Humidity", "Speed", "Pressure"]), json_value),
    st.integers(0, 3),
)


@SETTINGS
@given(st.lists(body, min_size=20, max_size=150))
def test_classification_matches_python_json(spark, bodies):
    import datetime as dt
    import json

    from pulsegrid.operators.messages import classify_messages
    from pulsegrid.schemas import TOPIC_MESSAGE
    from tests.test_messages import brute_reason

    texts = []
    for obj, mode in bodies:
        text = json.dumps(obj)
        if mode == 1:
            text = text[: max(1, len(text) // 2)]  # deliberately truncated
        elif mode == 2:
            text = json.dumps(obj, separators=(",", ":"))
        texts.append(text.encode("utf-8"))
    rows = [(None, t, "t", 0, i, dt.datetime(2026, 5, 7), 0) for i, t in enumerate(texts)]
    got = [r.reason for r in classify_messages(spark.createDataFrame(rows, TOPIC_MESSAGE)).orderBy("offset").collect()]
    assert got == [brute_reason(t)[0] for t in texts]


COLUMNS = ["a", "b", "c"]
csv_file = st.tuples(
    st.permutations(COLUMNS).flatmap(lambda cols: st.integers(1, 3).map(lambda n: cols[:n])),
    st.lists(st.lists(st.one_of(st.just(""), st.integers(-50, 50).map(str), st.sampled_from(["x", "1.5"])),
                      min_size=3, max_size=3), max_size=6),
    st.booleans(),
    st.booleans(),
)


@SETTINGS
@given(st.lists(csv_file, min_size=1, max_size=5))
def test_csv_parts_align_by_header_like_python(spark, files):
    from pyspark.sql import types as T

    from pulsegrid.operators.csvlines import union_by_name
    from pulsegrid.schemas import CSV_LINE

    rows, want = [], []
    for i, (header, data, crlf, blank_line) in enumerate(files):
        name = f"part-{i}.csv"
        end = "\r" if crlf else ""
        lines = [",".join(header) + end] + [",".join(r[: len(header)]) + end for r in data]
        if blank_line:
            lines.insert(1, "")
        rows += [("f", name, n + 1, line) for n, line in enumerate(lines)]
        line_no = 2 + int(blank_line)
        for r in data:
            cells = dict(zip(header, r[: len(header)]))
            if ",".join(r[: len(header)]) != "":
                # A row that prints as an empty line is an empty line, and empty lines are skipped.
                want.append((name, line_no, *[cells.get(c) or None for c in COLUMNS]))
            line_no += 1
    schema = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])
    got = [tuple(r) for r in union_by_name(spark.createDataFrame(rows, CSV_LINE), schema).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
