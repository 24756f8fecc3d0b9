"""Feedback loops: apply a step until no row re-enters.

Each round applies ``step`` to the rows still in the loop; rows satisfying
``leaves`` are emitted, the others feed the next round.  The re-entering rows are
checkpointed to the shared checkpoint folder every round, so lineage stays short
and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from itertools import count
from typing import Callable

from pyspark.sql import Column, DataFrame

from eventflow.session import checkpoint_root


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], leaves: Column,
            max_rounds: int | None = None) -> DataFrame:
    """Run the loop to completion and return every row that left it, across all rounds.

    With ``max_rounds``, a loop that takes longer ends with an error.
    """
    checkpoint_root(df.sparkSession)
    emitted = None
    current = df
    for _ in count() if max_rounds is None else range(max_rounds):
        stepped = step(current)
        out = stepped.where(leaves)
        emitted = out if emitted is None else emitted.unionByName(out)
        again = stepped.where(~leaves).checkpoint(eager=True)
        if again.isEmpty():
            return emitted
        current = again
    raise RuntimeError(f"loop did not finish within {max_rounds} rounds")
