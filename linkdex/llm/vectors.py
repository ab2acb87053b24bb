"""Vectors packed into blocks, so that work between vectors is matrix work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are not null, not empty and hold finite numbers only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def packed(rows: DataFrame, keys: list[str], columns: list[str], vector: str) -> DataFrame:
    """One row for each combination of ``keys``: arrays of ``columns`` and one
    array with all vectors end to end.  The keys must bound the group size."""
    group = rows.groupBy(*keys).agg(F.collect_list(F.struct(*columns, vector)).alias("rows"))
    return group.select(*keys, *(F.col(f"rows.{c}").alias(c) for c in columns), F.flatten(f"rows.{vector}").alias(vector))


def values(cell: pa.Scalar) -> np.ndarray:
    """The numbers of a list cell."""
    return cell.values.to_numpy(zero_copy_only=False)
