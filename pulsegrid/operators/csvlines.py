"""Parse the lines of published CSV folders, matching columns by header name.

Input is a table of lines: ``folder, file_name, line_no, line`` (see
:func:`pulsegrid.sources.csv_folder.read_text_lines` for reading it from
disk). Each file's first non-empty line is its header. Data lines are joined
to their file's header, one small row per file, so parts whose columns come
in another order still align, and a column a part lacks is null there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.operators.aggregates import avg_temperature_by_location, max_speed_by_sensor
from pulsegrid.schemas import WIDE_READING

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|nan|inf|Inf|Infinity)$"


class NoCsvFiles(FileNotFoundError):
    """The folder holds no ``.csv`` file."""


class HeaderMismatch(ValueError):
    """Parts of one folder start with different headers."""


class TooManyHeaders(ValueError):
    """Parts of one folder start with more different headers than a folder of one table has."""


# Different headers that one folder's parts may have.
MAX_HEADERS = 1000


def csv_lines(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """The lines of ``.csv`` files, without a trailing carriage return, empty lines dropped."""
    df = lines if folder is None else lines.where(F.col("folder") == F.lit(folder))
    df = df.where(F.col("file_name").endswith(".csv"))
    return df.select(
        "folder", "file_name", "line_no", F.regexp_replace("line", "\r$", "").alias("line")
    ).where(F.col("line") != "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line and that line's number."""
    return lines.groupBy("folder", "file_name").agg(
        F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no")
    )


def data_cells(lines: DataFrame) -> DataFrame:
    """Every data line as ``names`` (its file's header cells) and ``cells``."""
    headers = file_headers(lines)
    data = lines.join(headers, ["folder", "file_name"]).where(F.col("line_no") > F.col("header_no"))
    return data.select(
        "folder",
        "file_name",
        "line_no",
        F.split("header", ",", -1).alias("names"),
        F.split("line", ",", -1).alias("cells"),
    )


def cell(name: str) -> Column:
    """The text under header ``name`` in this line; null when empty or when the file lacks it."""
    pos = F.array_position(F.col("names"), F.lit(name))
    text = F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))
    return F.when(text != "", text)


def typed_value(name: str, data_type: T.DataType) -> Column:
    """The cell under ``name`` parsed as ``data_type``; text that does not parse is null."""
    text = cell(name)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def typed_cell(name: str, data_type: T.DataType) -> Column:
    return typed_value(name, data_type).alias(name)


def union_by_name(lines: DataFrame, schema: T.StructType, folder: str | None = None) -> DataFrame:
    """UNION ALL of every part, columns matched by header name and typed by ``schema``.

    Header-only parts add no row; no row is dropped or merged.
    """
    cells = data_cells(csv_lines(lines, folder))
    return cells.select("file_name", "line_no", *[typed_cell(f.name, f.dataType) for f in schema.fields])


def folder_headers(lines: DataFrame, limit: int = MAX_HEADERS) -> list[str]:
    """The distinct header lines of a folder's parts, a handful; raises :class:`TooManyHeaders` beyond ``limit``."""
    headers = [r["header"] for r in file_headers(lines).select("header").distinct().limit(limit + 1).collect()]
    if len(headers) > limit:
        raise TooManyHeaders(f"more than {limit} different headers, such as {sorted(headers)[:2]}")
    return headers


def infer_types(cells: DataFrame, names: list[str]) -> dict[str, T.DataType]:
    """Per column: BIGINT when every non-null cell is an integer, DOUBLE when a number, else STRING.

    One aggregate over the whole folder yields a single row of flags.
    """
    if not names:
        return {}
    flags = []
    for i, name in enumerate(names):
        text = cell(name)
        is_int = text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
        is_num = text.rlike(_NUMBER_TEXT)
        seen = F.max(text.isNotNull())
        flags += [
            F.coalesce(F.min(F.when(text.isNotNull(), is_int)), F.lit(True)).alias(f"i{i}"),
            F.coalesce(F.min(F.when(text.isNotNull(), is_num)), F.lit(True)).alias(f"n{i}"),
            F.coalesce(seen, F.lit(False)).alias(f"s{i}"),
        ]
    row = cells.agg(*flags).collect()[0]
    out: dict[str, T.DataType] = {}
    for i, name in enumerate(names):
        if not row[f"s{i}"]:
            out[name] = T.StringType()
        elif row[f"i{i}"]:
            out[name] = T.LongType()
        elif row[f"n{i}"]:
            out[name] = T.DoubleType()
        else:
            out[name] = T.StringType()
    return out


def _header_names(headers: list[str]) -> list[str]:
    names: list[str] = []
    for h in headers:
        for n in h.split(","):
            if n not in names:
                names.append(n)
    return names


def read_single_header(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Read a folder whose parts share one header, with types inferred over the whole folder.

    Raises :class:`NoCsvFiles` when there is no ``.csv`` part and
    :class:`HeaderMismatch` when parts' headers differ.
    """
    parts = csv_lines(lines, folder)
    headers = folder_headers(parts)
    if not headers:
        raise NoCsvFiles(f"no csv file in folder {folder!r}")
    if len(headers) > 1:
        raise HeaderMismatch(f"parts of folder {folder!r} have different headers: {headers[:2]}")
    names = _header_names(headers)
    cells = data_cells(parts)
    types = infer_types(cells, names)
    return cells.select(*[typed_cell(n, types[n]) for n in names])


def json_records(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """One JSON record per data line with every column of the folder, aligned by header name.

    Integer columns give JSON integers, number columns JSON numbers, others
    strings; nulls are explicit. Raises :class:`NoCsvFiles` when the folder
    has no ``.csv`` part and :class:`TooManyHeaders` when its parts have more than
    :data:`MAX_HEADERS` different headers.
    """
    parts = csv_lines(lines, folder)
    headers = folder_headers(parts)
    if not headers:
        raise NoCsvFiles(f"no csv file in folder {folder!r}")
    names = _header_names(headers)
    cells = data_cells(parts)
    types = infer_types(cells, names)
    values = []
    for n in names:
        v = typed_value(n, types[n])
        if isinstance(types[n], T.DoubleType):
            v = F.when(~F.isnan(v), v)
        values.append(v.alias(n))
    record = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return cells.select("folder", "file_name", "line_no", record.alias("record"))


def verify_published_tables(lines: DataFrame) -> DataFrame:
    """Keys at which the published average-temperature and maximum-speed folders disagree with the published readings.

    One row per wrong key: ``table_name`` (the folder), the key, ``problem`` (``missing``, ``unexpected``, ``repeated``
    or ``different``), the ``expected`` value and the ``published`` one, null unless one line has the key. Averages may
    differ by a relative 1e-9. Raises :class:`NoCsvFiles` when a folder has no ``.csv`` file.
    """
    for folder in ("readings_wide", "avg_temperature", "max_speed"):
        if lines.where((F.col("folder") == folder) & F.col("file_name").endswith(".csv")).isEmpty():
            raise NoCsvFiles(f"no csv file in folder {folder!r}")
    wide = union_by_name(lines, WIDE_READING, "readings_wide")
    return _compared(lines, "avg_temperature", "Avg_Temperature", avg_temperature_by_location(wide)).unionByName(
        _compared(lines, "max_speed", "Max_Speed", max_speed_by_sensor(wide)))


def _compared(lines: DataFrame, folder: str, value: str, expected: DataFrame) -> DataFrame:
    """Both sides are added up by key, in which null equals null, so repeated lines never meet in one task."""
    keys = [c for c in expected.columns if c != value]
    one, none, absent = F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), F.lit(None).cast("double")
    number = F.col(value).cast("double")
    published = union_by_name(lines, expected.schema, folder)
    both = expected.select(*keys, one.alias("e"), none.alias("p"), number.alias("expected"), absent.alias("published")).union(
        published.select(*keys, none, one, absent, number))
    key = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in "ep"], *[F.max(c).alias(c) for c in ("expected", "published")])
    near = F.abs(F.col("expected") - F.col("published")) <= 1e-9 * F.abs("expected")
    equal = F.col("expected").eqNullSafe(F.col("published")) | F.coalesce(near, F.lit(False))
    problem = (
        F.when(F.col("p") == 0, "missing").when(F.col("e") == 0, "unexpected").when(F.col("p") > 1, "repeated").when(~equal, "different"))
    own = lambda c, kind: (F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c)
    return key.withColumn("problem", problem).where("problem IS NOT NULL").select(
        F.lit(folder).alias("table_name"), own("Sensor_ID", "int"), own("Latitude", "float"), own("Longitude", "float"),
        "problem", "expected", F.when(F.col("p") == 1, F.col("published")).alias("published"))
