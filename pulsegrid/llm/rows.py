"""Plain helpers for Python code that Spark runs on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """Only the id and the text, as ``id`` and ``text``; a null text becomes empty."""
    return docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), *more)


def each_batch(
    df: DataFrame,
    schema: str,
    rows: Callable[..., Iterable[tuple]],
    kept: tuple[str, ...] = ("id",),
    inputs: tuple[str, ...] = ("text",),
) -> DataFrame:
    """Apply ``rows`` to the ``inputs`` of every Arrow batch, one list per column.

    It gives a tuple per row, with the columns of ``schema``; the columns in ``kept``
    come before them. Memory is that of one batch and its results.
    """
    fields = arrow_fields(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(name).to_pylist() for name in inputs]
            columns = zip(*rows(*lists)) if batch.num_rows else [[]] * len(fields)
            arrays = [batch.column(k) for k in kept]
            arrays += [pa.array(c, type=t) for c, (_, t) in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *(n for n, _ in fields)])

    types = dict(df.dtypes)
    return df.mapInArrow(apply, ", ".join([*(f"`{k}` {types[k]}" for k in kept), schema]))


def each_text(df: DataFrame, schema: str, row: Callable[[str], tuple], kept: tuple[str, ...] = ("id",)) -> DataFrame:
    """Apply ``row`` to every text; see :func:`each_batch`."""
    return each_batch(df, schema, lambda texts: map(row, texts), kept)


_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def arrow_fields(schema: str) -> list[tuple[str, pa.DataType]]:
    return [(name, _TYPES[kind]) for name, kind in (part.split() for part in schema.split(","))]


def each_group(
    df: DataFrame, key: str, schema: str, rows: Callable[[dict[str, list]], list[tuple]]
) -> DataFrame:
    """Apply ``rows`` to all rows of each value of ``key``, given as a list per column.

    The groups must be small: each is held in memory. Spark sorts them, and Python reads them
    one after the other, which costs far less per group than a call for each.
    """
    fields = arrow_fields(schema)
    names = df.columns

    def result(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, found = None, {n: [] for n in names}, []
        for batch in batches:
            keys = batch.column(key).to_pylist()
            columns = {n: batch.column(n) for n in names}
            start = 0
            for end in range(1, len(keys) + 1):
                if end < len(keys) and keys[end] == keys[start]:
                    continue
                if keys[start] != current and group[key]:
                    found += rows(group)
                    group = {n: [] for n in names}
                current = keys[start]
                for n in names:
                    group[n] += columns[n].slice(start, end - start).to_pylist()
                start = end
            yield result(found)
            found = []
        yield result(rows(group) if group[key] else [])

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
