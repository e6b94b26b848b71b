"""What vector operations share: which vectors count, and dealing rows into blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows in double precision."""
    return np.stack(vectors.to_list()).astype("f8")


def block_of(row_id: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(row_id), blocks).cast("int")
