"""Vectors of numbers as whole numbers: 256 times each component, rounded down, so that all later arithmetic is exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
#: Largest magnitude of a component after scaling; sums of products of such numbers stay exact.
LARGEST = 1 << 22


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole(column: pa.Array, width: int | None = None) -> np.ndarray:
    """One row of scaled components for each vector, as floats without a fraction; shorter vectors end in zeros.

    A component beyond ``LARGEST`` / 256 is an error.
    """
    sizes = column.value_lengths().to_numpy()
    width = max(width or 0, int(sizes.max(initial=0)))
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(flat).max(initial=0) > LARGEST:
        raise ValueError(f"vector component beyond {LARGEST // SCALE}")
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows
