"""Checks and samples of embedding columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is not null, has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_size(rows: DataFrame, vector: str) -> int:
    """The commonest number of components (the smallest, if several are); 0 for no rows."""
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sizes["size"] if sizes else 0


def sample_vectors(rows: DataFrame, vector: str, total: int, most: int, seed: int) -> np.ndarray:
    """About ``most`` of ``total`` vectors, chosen by a hash, as a matrix on the driver."""
    share = min(1.0, most / max(1, total))
    drawn = F.pmod(F.xxhash64(F.lit(seed), vector), F.lit(1 << 30)) < int(share * (1 << 30))
    return matrix(rows.where(drawn).select(vector).toPandas()[vector])


def matrix(vectors: pd.Series) -> np.ndarray:
    """A series of equally long vectors as rows in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.empty((0, 0))
