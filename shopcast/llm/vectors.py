"""What the operators on embeddings share: choosing sound vectors and handing them to numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256  # whole steps per unit of a component
LARGEST = 1 << 26  # steps; squared distances then fit into 64 bits


def sound_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, v) with components in double precision.

    Vectors that are missing, empty or hold a missing or non-finite component are left out.
    """
    v = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.filter(finite & (F.size(v) > 0)).select(F.col(f"`{id_col}`").alias("vec_id"), v.alias("v"))


def in_steps(v: Column) -> Column:
    """Each component x as the whole number floor(256 * x); one of 2**26 steps or more ends the job with an error."""
    too_large = F.raise_error(F.lit(f"a component is too large: {LARGEST} steps or more")).cast("long")
    return F.transform(v, lambda x: F.when(F.abs(x) < LARGEST / STEPS, F.floor(x * STEPS)).otherwise(too_large))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
