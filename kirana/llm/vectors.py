"""Vectors with whole-number components, as the vector operators read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.stored import stored

#: Components are below this in size, so that sums of squares stay exact.
LARGEST = 2**15


def whole_vectors(df: DataFrame, scale: int, *others: Column | str) -> DataFrame:
    """Rows with a complete vector (``embedding``) as ``values``, each
    component x being floor(scale * x), next to ``others`` and a number for
    the row (row). The table is written out, so the numbers are fixed.

    Vectors that are null, or hold null, NaN or infinite components, are left
    out. A component of ``LARGEST`` or more in size is an error.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def scaled(x: Column) -> Column:
        size = F.when(F.abs(x) < LARGEST, x.cast("double") * scale)
        return F.coalesce(F.floor(size), F.raise_error(F.lit("a component is too large")).cast("long")).cast("int")

    whole = df.where(F.col("embedding").isNotNull() & F.forall("embedding", usable))
    return stored(whole.select(F.monotonically_increasing_id().alias("row"), *others,
                               F.transform("embedding", scaled).alias("values")), "vectors")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as a matrix. Shorter vectors are filled up with zeros."""
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out
