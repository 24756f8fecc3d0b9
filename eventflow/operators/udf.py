"""Extension points for caller-supplied logic, run with Arrow-batched pandas.

* :func:`table_function` - a Python UDTF applied laterally to every row.
* :func:`map_with_resource` - a row function with per-task setup and teardown.
* :func:`aggregate_with` / :func:`reduce_with` - caller-defined mergeable aggregates;
  partial accumulators are built per partition before the shuffle, so a hot key
  moves one accumulator per partition, not its rows.
* :func:`apply_per_window` - a function receiving each window's bounds and rows.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import reduce
from typing import Any, Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType


def table_function(df: DataFrame, udtf_class, arg_cols: Sequence[str], keep: Sequence[str] = (),
                   name: str | None = None) -> DataFrame:
    """Apply a Python UDTF class to every row laterally, keeping ``keep`` columns beside its output.

    The function is registered under ``name`` (default: the class name) and the
    input is exposed to SQL as a uniquely named temporary view.
    """
    import uuid

    from pyspark.sql.functions import udtf

    fn = udtf_class if hasattr(udtf_class, "func") else udtf(udtf_class)
    fn_name = name or fn.func.__name__.lower()
    df.sparkSession.udtf.register(fn_name, fn)
    view = f"table_function_input_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    keep_sql = ", ".join(f"t.`{c}`" for c in keep)
    args = ", ".join(f"t.`{c}`" for c in arg_cols)
    return df.sparkSession.sql(
        f"SELECT {keep_sql + ', ' if keep_sql else ''}f.* FROM {view} t, LATERAL {fn_name}({args}) f")


def map_with_resource(df: DataFrame, open_resource: Callable[[], Any],
                      fn: Callable[[Any, pd.DataFrame], pd.DataFrame], schema,
                      close_resource: Callable[[Any], None] | None = None) -> DataFrame:
    """Run ``fn(resource, batch)`` over Arrow batches with one resource per task.

    ``open_resource`` runs once when a task starts and ``close_resource`` once when
    it ends, even if ``fn`` fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if close_resource is not None:
                close_resource(resource)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> tuple`` of output values.

    ``add_rows(acc, rows) -> acc`` takes all rows of a key in an Arrow batch at once.  Where it is
    given, ``add`` is not called, and no Python code runs for each row.
    """

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any] | None
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    add_rows: Callable[[Any, pa.RecordBatch], Any] | None = None


def _rows_per_key(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each key of a batch with its rows, in their order."""
    if not batch.num_rows:
        return
    codes = np.zeros(batch.num_rows, dtype=np.int64)
    for key in keys:
        column = batch.column(key).dictionary_encode("encode")
        codes = codes * len(column.dictionary) + column.indices.to_numpy()
        codes = np.unique(codes, return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    rows = batch.take(pa.array(order))
    starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        part = rows.slice(start, stop - start)
        yield tuple(part.column(key)[0].as_py() for key in keys), part


def aggregate_with(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                   acc: Accumulator, result_schema: str | StructType) -> DataFrame:
    """Aggregate groups with a caller-defined accumulator.

    Each partition folds its rows into one accumulator per key (``add`` or ``add_rows``); only
    these partial accumulators are shuffled by key and combined (``merge``) before
    ``result`` produces the output columns that follow ``keys``.
    """
    keys = list(keys)
    in_schema = df.select(*keys).schema
    partial_schema = StructType(list(in_schema.fields) + [StructField("_acc", BinaryType())])

    # Arrow rows keep whole-number keys exact where some are null; pandas would make them doubles.
    arrow_schema = to_arrow_schema(partial_schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            if acc.add_rows is not None:
                for k, rows in _rows_per_key(batch, keys):
                    accs[k] = acc.add_rows(accs[k] if k in accs else acc.create(), rows)
                continue
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                accs[k] = acc.add(accs[k] if k in accs else acc.create(), row)
        if accs:
            yield pa.RecordBatch.from_pylist(
                [{**dict(zip(keys, k)), "_acc": pickle.dumps(a)} for k, a in accs.items()],
                schema=arrow_schema)

    partials = df.select(*keys, *[c for c in value_cols if c not in keys]).mapInArrow(
        fold, partial_schema)
    out_fields = (result_schema if isinstance(result_schema, StructType)
                  else StructType.fromDDL(result_schema))
    full_schema = StructType(list(in_schema.fields) + list(out_fields.fields))

    def combine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = None
        for blob in group["_acc"]:
            part = pickle.loads(blob)
            total = part if total is None else acc.merge(total, part)
        return pd.DataFrame([list(key) + list(acc.result(total))],
                            columns=[f.name for f in full_schema.fields])

    return partials.groupBy(*keys).applyInPandas(combine, full_schema)


def reduce_with(df: DataFrame, keys: Sequence[str], value_col: str,
                fn: Callable[[Any, Any], Any], result_type: str) -> DataFrame:
    """Reduce each group's ``value_col`` with a caller's associative ``fn(a, b)``."""
    # An accumulator is a list with the value so far, or an empty one.
    def fold(a: list, values: list) -> list:
        return [reduce(fn, a + values)]

    acc = Accumulator(create=list, add=None, merge=fold, result=lambda a: (a[0],),
                      add_rows=lambda a, rows: fold(a, rows.column(value_col).to_pylist()))
    return aggregate_with(df, keys, [value_col], acc, f"{value_col} {result_type}")


def apply_per_window(df: DataFrame, keys: Sequence[str], t_col: str, size_ms: int,
                     fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame],
                     schema: str | StructType) -> DataFrame:
    """Hand each tumbling window's bounds and rows to ``fn(key, start_ms, end_ms, rows)``.

    The function may return any number of rows matching ``schema``.  A window's
    rows are processed together in one task, so very large windows need memory
    to match.
    """
    keys = list(keys)
    staged = df.withColumn("_window_start", (F.floor(F.col(t_col) / size_ms) * size_ms)
                           .cast("long"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start = int(key[-1])
        return fn(tuple(key[:-1]), start, start + size_ms, rows.drop(columns=["_window_start"]))

    return staged.groupBy(*keys, "_window_start").applyInPandas(run, schema)
