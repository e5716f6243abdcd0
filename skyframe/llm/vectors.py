"""Arrow columns of number lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of integer lists, at least ``width`` wide; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out
