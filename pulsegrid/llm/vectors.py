"""Embeddings as vectors of whole numbers, which add and multiply exactly in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_integers(rows: DataFrame, vector_column: str, scale: int, offset: int = 0, name: str = "vector") -> DataFrame:
    """Add ``name``: every entry c of a vector as floor(scale * c) + offset, a long.

    Rows without a vector, with a null, NaN or infinite entry, or with one too large for a long are left out.
    """
    vector, limit = F.col(f"`{vector_column}`"), F.lit(2.0**62 / scale)
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False)))  # NaN is above any limit
    return rows.where(usable).withColumn(name, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column without nulls, whose lists have one length, as a matrix with a row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
