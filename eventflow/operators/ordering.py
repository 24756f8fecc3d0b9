"""Distributed scans in arrival or event order.

Many stream results depend on order: a watermark is the largest event time seen
so far, a running count is the number of earlier occurrences, a session starts
where the gap to the previous row is large.  A plain ``Window.orderBy(seq)``
without a partition moves every row to one task, and a window partitioned by a
hot key does the same for that key.  :func:`scan` avoids both with a two-level
prefix scan:

1. Rows get a bucket id that never decreases along the order: buckets are
   contiguous ranges of the leading order column, cut at approximate quantiles so
   they hold similar numbers of rows.
2. Each (key, bucket) is scanned with a window, in parallel over all buckets.
3. Each (key, bucket) is also reduced to one summary row; a window over these
   summaries (at most one row per bucket and key) yields what all earlier (or,
   for reverse scans, later) buckets contribute.
4. The two parts are combined per row.

Only the scan operators below are supported; all are associative, which is what
makes the split exact.  A hot key is spread over as many tasks as there are
buckets, and nothing is collected to the driver except the bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET_COL = "_order_bucket"

_OPS = ("sum", "max", "min", "xor", "nearest", "collect")


@dataclass(frozen=True)
class Scan:
    """One scanned column.

    ``op`` is ``sum``, ``max``, ``min``, ``xor`` (of long values, as for running
    fingerprints), ``nearest`` or ``collect``; ``nearest`` is
    the closest non-null value in scan direction (the latest one before a row for a
    forward scan, the next one after it for a reverse scan) and ``collect`` gathers
    all values so far into an array in no particular order (sort it afterwards).  ``inclusive`` decides whether
    the row itself takes part; ``reverse`` scans from the end.
    """

    name: str
    op: str
    value: Column
    inclusive: bool = True
    reverse: bool = False

    def __post_init__(self):
        if self.op not in _OPS:
            raise ValueError(f"unknown scan op {self.op!r}; use one of {_OPS}")


def default_buckets(df: DataFrame) -> int:
    """Bucket count: one range per shuffle partition (and at least one per core).

    Jobs over large tables size ``spark.sql.shuffle.partitions`` to the data, so a
    bucket then holds about one shuffle partition's worth of rows; pass an explicit
    count to :func:`scan` to override.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism, 2)


def with_order_buckets(df: DataFrame, order_col: str, buckets: int | None = None,
                       bucket_col: str = BUCKET_COL) -> DataFrame:
    """Add a bucket id that is monotone non-decreasing in ``order_col``.

    Boundaries are approximate quantiles of ``order_col``, so buckets hold similar
    row counts whatever the distribution.  Computing them is one pass over that
    single column; only the ``buckets - 1`` boundaries reach the driver.  The
    column must be numeric; nulls go to the first bucket, as they sort first.
    """
    from pyspark.ml.feature import Bucketizer

    n = buckets or default_buckets(df)
    as_double = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
    if n <= 1:
        return df.withColumn(bucket_col, F.lit(0))
    tmp = "_order_value"
    staged = df.withColumn(tmp, as_double)
    probs = [i / n for i in range(1, n)]
    bounds = staged.approxQuantile(tmp, probs, 1.0 / (4 * n))
    inner = sorted({b for b in bounds if b not in (float("inf"), float("-inf"))})
    if not inner:
        return df.withColumn(bucket_col, F.lit(0))
    splits = [float("-inf")] + inner + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=bucket_col,
                            handleInvalid="keep")
    return (bucketizer.transform(staged)
            .withColumn(bucket_col, F.col(bucket_col).cast("int"))
            .drop(tmp))


def _within_frame(spec: Scan, w):
    if spec.reverse:
        start = Window.currentRow if spec.inclusive else 1
        return w.rowsBetween(start, Window.unboundedFollowing)
    end = Window.currentRow if spec.inclusive else -1
    return w.rowsBetween(Window.unboundedPreceding, end)


def _window_value(spec: Scan, v: Column, w) -> Column:
    frame = _within_frame(spec, w)
    if spec.op == "sum":
        return F.sum(v).over(frame)
    if spec.op == "max":
        return F.max(v).over(frame)
    if spec.op == "min":
        return F.min(v).over(frame)
    if spec.op == "xor":
        return F.bit_xor(v).over(frame)
    if spec.op == "collect":
        return F.collect_list(v).over(frame)
    if spec.reverse:
        return F.first(v, ignorenulls=True).over(frame)
    return F.last(v, ignorenulls=True).over(frame)


def _bucket_summary(spec: Scan, v: Column, order_struct: Column) -> Column:
    if spec.op == "sum":
        return F.sum(v)
    if spec.op == "max":
        return F.max(v)
    if spec.op == "min":
        return F.min(v)
    if spec.op == "xor":
        return F.bit_xor(v)
    if spec.op == "collect":
        return F.collect_list(v)
    ranked = F.when(v.isNotNull(), order_struct)
    return F.min_by(v, ranked) if spec.reverse else F.max_by(v, ranked)


def _carry_value(spec: Scan, v: Column, w) -> Column:
    """What the buckets strictly before (or after) contribute, from the summaries."""
    if spec.reverse:
        frame = w.rowsBetween(1, Window.unboundedFollowing)
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
    if spec.op == "sum":
        return F.sum(v).over(frame)
    if spec.op == "max":
        return F.max(v).over(frame)
    if spec.op == "min":
        return F.min(v).over(frame)
    if spec.op == "xor":
        return F.bit_xor(v).over(frame)
    if spec.op == "collect":
        return F.flatten(F.collect_list(v).over(frame))
    if spec.reverse:
        return F.first(v, ignorenulls=True).over(frame)
    return F.last(v, ignorenulls=True).over(frame)


def _combine(spec: Scan, within: Column, carried: Column) -> Column:
    if spec.op == "sum":
        return F.coalesce(within, F.lit(0)) + F.coalesce(carried, F.lit(0))
    if spec.op == "max":
        return F.greatest(within, carried)
    if spec.op == "min":
        return F.least(within, carried)
    if spec.op == "xor":
        return F.coalesce(within, F.lit(0)).bitwiseXOR(F.coalesce(carried, F.lit(0)))
    if spec.op == "collect":
        return F.when(carried.isNull(), within).otherwise(F.concat(carried, within))
    return F.coalesce(within, carried)


def scan(df: DataFrame, order_by: Sequence[str], specs: Sequence[Scan],
         partition_by: Sequence[str] = (), buckets: int | None = None,
         bucketed: bool = False) -> DataFrame:
    """Add one column per :class:`Scan`, computed in ``order_by`` order per partition key.

    ``order_by`` should identify rows uniquely within a key (add the arrival
    sequence as the last column); ties would otherwise be broken arbitrarily.  The
    leading order column must be numeric.  Pass ``bucketed=True`` when ``df``
    already carries :data:`BUCKET_COL` from :func:`with_order_buckets` (to reuse one
    set of boundaries across several scans).  With ``buckets=1`` each key is scanned whole in one
    task, which suits keys of few rows.
    """
    keys = list(partition_by)
    order = [F.col(c) for c in order_by]
    staged = df if bucketed else with_order_buckets(df, order_by[0], buckets)
    value_cols = {f"_scan_v_{s.name}": s.value for s in specs}
    whole = buckets == 1 and not bucketed
    # Keys scanned whole need no join, and rows that already lie together by key are not shuffled again.
    part = [F.col(k) for k in keys]
    if keys and not whole:
        # One struct key: never null itself, equal when all fields are equal or
        # both null, and the same expression partitions the window, the summary
        # aggregate and the join, so the rows are shuffled only once.
        value_cols["_scan_key"] = F.struct(*part)
        part = [F.col("_scan_key")]
    staged = staged.withColumns(value_cols)

    w_rows = Window.partitionBy(*part, F.col(BUCKET_COL)).orderBy(*order)
    within = {f"_scan_in_{s.name}": _window_value(s, F.col(f"_scan_v_{s.name}"), w_rows)
              for s in specs}
    rows = staged.withColumns(within)
    if whole:
        # Nothing lies before the only bucket.
        none = {s.name: F.lit(None).cast(rows.schema[f"_scan_in_{s.name}"].dataType) for s in specs}
        return (rows.withColumns({s.name: _combine(s, F.col(f"_scan_in_{s.name}"), none[s.name]) for s in specs})
                .drop(*value_cols, *within, BUCKET_COL))

    order_struct = F.struct(*order)
    summaries = staged.groupBy(*part, F.col(BUCKET_COL)).agg(
        *[_bucket_summary(s, F.col(f"_scan_v_{s.name}"), order_struct).alias(f"_scan_b_{s.name}")
          for s in specs])
    w_buckets = Window.partitionBy(*part).orderBy(BUCKET_COL)
    carried = summaries.select(
        *([F.col("_scan_key").alias("_scan_k")] if keys else []),
        F.col(BUCKET_COL).alias("_scan_bucket"),
        *[_carry_value(s, F.col(f"_scan_b_{s.name}"), w_buckets).alias(f"_scan_c_{s.name}")
          for s in specs])

    if keys:
        cond = [rows["_scan_key"] == carried["_scan_k"],
                rows[BUCKET_COL] == carried["_scan_bucket"]]
    else:
        # One summary row per bucket: the table size is bounded by the bucket count.
        carried = F.broadcast(carried)
        cond = [rows[BUCKET_COL] == carried["_scan_bucket"]]
    joined = rows.join(carried, on=cond, how="left")
    out = joined.withColumns({
        s.name: _combine(s, F.col(f"_scan_in_{s.name}"), F.col(f"_scan_c_{s.name}"))
        for s in specs})
    drop = (list(value_cols) + list(within) + [f"_scan_c_{s.name}" for s in specs]
            + ["_scan_k", "_scan_bucket"])
    out = out.drop(*drop)
    return out if bucketed else out.drop(BUCKET_COL)


def _with_carried(df: DataFrame, specs: Sequence[Scan], carried: DataFrame | None,
                  keys: Sequence[str]) -> DataFrame:
    """Add ``_from_<name>`` for each scan: what earlier rows of the same key contribute."""
    if any(s.reverse for s in specs):
        raise ValueError("values are carried forward only")
    if carried is None:
        return df.withColumns({f"_from_{s.name}": F.lit(None) for s in specs})
    if not keys:
        row = carried.first()
        return df.withColumns({f"_from_{s.name}": F.lit(row[s.name] if row else None) for s in specs})
    held = carried.select(F.struct(*keys).alias("_held"), *[F.col(s.name).alias(f"_from_{s.name}") for s in specs])
    return df.join(held, F.struct(*[df[k] for k in keys]) == held["_held"], "left").drop("_held")


def scan_on(df: DataFrame, order_by: Sequence[str], specs: Sequence[Scan], carried: DataFrame | None,
            partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """:func:`scan` that goes on from earlier rows.

    ``carried`` holds the partition columns and one column per scan, as :func:`carry` gives them
    for all rows so far; None means that there were none.
    """
    found = _with_carried(scan(df, order_by, specs, partition_by, buckets), specs, carried, partition_by)
    return found.withColumns({s.name: _combine(s, F.col(s.name), F.col(f"_from_{s.name}")) for s in specs}
                             ).drop(*[f"_from_{s.name}" for s in specs])


def carry(df: DataFrame, order_by: Sequence[str], specs: Sequence[Scan], carried: DataFrame | None,
          partition_by: Sequence[str] = ()) -> DataFrame:
    """What later rows need to know: the partition columns and each scan's value after all rows of ``df``.

    Keys without a row in ``df`` are left out; their carried values stay as they are.
    """
    order = F.struct(*order_by)
    ends = df.groupBy(*partition_by).agg(*[_bucket_summary(s, s.value, order).alias(s.name) for s in specs])
    found = _with_carried(ends, specs, carried, partition_by)
    return found.select(*partition_by, *[_combine(s, F.col(s.name), F.col(f"_from_{s.name}")).alias(s.name) for s in specs])


def aggregate_changelog(df: DataFrame, order_by: Sequence[str], specs: Sequence[Scan],
                        partition_by: Sequence[str] = (), flag_col: str = "is_add",
                        buckets: int | None = None) -> DataFrame:
    """Changes of a table that holds running aggregates per key, in the order of ``order_by``.

    A row that changes a key's values gives two lines: one takes back the old values (``flag_col`` false), unless
    the row is the key's first, and one adds the new ones.  Rows that change nothing give none.  At any point,
    the lines added and not taken back are the table.  ``specs`` are inclusive forward scans.
    """
    names = [s.name for s in specs]
    before = [replace(s, name=f"_old_{s.name}", inclusive=False) for s in specs]
    first = Scan("_seen", "sum", F.lit(1).cast("long"), inclusive=False)
    rows = scan(df, order_by, [*specs, *before, first], partition_by, buckets)
    new = F.struct(F.lit(True).alias(flag_col), *names)
    old = F.struct(F.lit(False).alias(flag_col), *[F.col(f"_old_{name}").alias(name) for name in names])
    is_first = F.coalesce("_seen", F.lit(0)) == 0
    same = F.struct(*names) == F.struct(*[F.col(f"_old_{name}").alias(name) for name in names])
    lines = F.when(is_first, F.array(new)).when(~same, F.array(old, new))
    return rows.select(*df.columns, F.explode(lines).alias("_line")).select(*df.columns, "_line.*")


def running_index(df: DataFrame, order_by: Sequence[str], name: str,
                  partition_by: Sequence[str] = (), buckets: int | None = None,
                  weight: Column | None = None, inclusive: bool = True) -> DataFrame:
    """1-based position of each row in ``order_by`` order (per key), or a weighted prefix sum."""
    w = weight if weight is not None else F.lit(1).cast("long")
    return scan(df, order_by, [Scan(name, "sum", w, inclusive=inclusive)],
                partition_by=partition_by, buckets=buckets)


# Rows of a key from which its running lists are made by several tasks, rows per such task, and most tasks.
BUSY_ROWS = 1_000
SHARE_ROWS = 4_096
MOST_SHARES = 32
# Values of running lists that are handed over at once.
LISTED_VALUES = 500_000


def running_lists(df: DataFrame, key: str, arrival: str, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """After every row, the ``value`` of all rows of its key that arrived so far, in ``order_by`` order.

    Columns ``arrival, key, name``.  The result grows with the square of a key's rows, so a busy key's lists are
    dealt over several tasks.  Each of them gets the key's rows once and makes one list after the other
    from them; no list is shuffled or kept.
    """
    busy = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BUSY_ROWS)
    counted = df.select(arrival, key, value, *[c for c in order_by if c != arrival]).join(F.broadcast(busy), key, "left")
    few = scan(counted.where("_n is null"), [arrival], [Scan("_entries", "collect", F.struct(*order_by, F.col(value).alias("_value")))],
               [key], buckets=1)
    few = few.select(arrival, key, F.transform(F.array_sort("_entries"), lambda e: e["_value"]).alias(name))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).sort_by([(c, "ascending") for c in order_by]).combine_chunks()
        values = rows[value].combine_chunks()
        place = np.empty(len(rows), dtype=np.int32)
        place[np.argsort(rows[arrival].to_numpy(), kind="stable")] = np.arange(len(rows), dtype=np.int32)
        own = np.flatnonzero(rows["_own"].to_numpy(zero_copy_only=False))
        at = 0
        while at < len(own):
            begin, held, ends = at, [], [0]
            while at < len(own) and ends[-1] < LISTED_VALUES:
                held.append(np.flatnonzero(place <= place[own[at]]))
                ends.append(ends[-1] + len(held[-1]))
                at += 1
            made = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values.take(pa.array(np.concatenate(held))))
            some = rows.select([arrival, key]).take(pa.array(own[begin:at])).combine_chunks()
            yield pa.RecordBatch.from_arrays([*[c.combine_chunks() for c in some.columns], made], [arrival, key, name])

    shares = F.least(F.ceil(F.col("_n") / SHARE_ROWS), F.lit(MOST_SHARES)).cast("int")
    dealt = (counted.where("_n is not null").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
             .withColumn("_own", F.pmod(F.xxhash64(arrival), shares) == F.col("_share")).drop("_n"))
    tasks = max(default_buckets(df), 8 * df.sparkSession.sparkContext.defaultParallelism)
    many = dealt.repartition(tasks, key, "_share").groupBy(key, "_share").applyInArrow(lists, few.schema)
    return few.unionByName(many)


def distinct_rank(df: DataFrame, col: str, rank_col: str = "rank",
                  partitions: int | None = None, values_per_partition: int = 1_000_000
                  ) -> DataFrame:
    """0-based rank of every distinct value of ``col`` (any orderable type) in ascending order.

    Distinct values are range-partitioned (one partition per ``values_per_partition``
    values, counted first) and the partition ids are fixed by a reliable checkpoint
    to the shared checkpoint folder; each partition's size is summed over the earlier
    partitions (one row per partition) and added to the position within the
    partition.  No task orders more than about ``values_per_partition`` values.
    """
    from pyspark.sql import Window

    values = df.select(col).distinct()
    if partitions is None:
        count = values.count()
        partitions = max(1, min(default_buckets(df), -(-count // values_per_partition)))
    n = partitions
    ranged = (values.repartitionByRange(n, F.col(col))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_offset") + within).cast("long").alias(rank_col)))


def gap_sessions(df: DataFrame, partition_by: Sequence[str], t_col: str, tie_col: str,
                 gap: int, start_col: str = "session_start", buckets: int | None = None,
                 tasks: int | None = None) -> DataFrame:
    """Start of each row's gap session per key, in one pass over the rows.

    Rows of a key ordered by ``(t_col, tie_col)`` belong to one session while
    consecutive times differ by at most ``gap``; ``start_col`` is the time of the
    session's first row.  Buckets of ``t_col`` split every key as in :func:`scan`.
    Per (key, bucket) the summary holds the first and last time and the latest
    session start decided inside the bucket; two small windows over the summaries
    give each bucket the last time and last session start before it, and the rows
    are shuffled only once.  ``tasks`` is the number of tasks that sort them, so a caller who knows the
    size of ``df`` can bound the memory of each; without it Spark's settings decide.
    """
    from pyspark.sql import Window

    keys = list(partition_by)
    staged = with_order_buckets(df, t_col, buckets)
    part = []
    if keys:
        staged = staged.withColumn("_gap_key", F.struct(*[F.col(k) for k in keys]))
        part = [F.col("_gap_key")]
    if tasks:
        staged = staged.repartition(tasks, *part, F.col(BUCKET_COL))
    t = F.col(t_col)
    w = Window.partitionBy(*part, F.col(BUCKET_COL)).orderBy(t, F.col(tie_col))
    rows = staged.withColumn("_prev_in", F.lag(t).over(w))
    inside_start = F.col("_prev_in").isNotNull() & (t - F.col("_prev_in") > gap)
    summaries = rows.groupBy(*part, F.col(BUCKET_COL)).agg(
        F.min(t).alias("_first_t"), F.max(t).alias("_last_t"),
        F.max(F.when(inside_start, t)).alias("_inside_start"))
    before = Window.partitionBy(*part).orderBy(BUCKET_COL).rowsBetween(
        Window.unboundedPreceding, -1)
    with_prev = summaries.withColumn("_carry_last", F.max("_last_t").over(before))
    first_starts = (F.col("_carry_last").isNull() |
                    (F.col("_first_t") - F.col("_carry_last") > gap))
    with_prev = with_prev.withColumn(
        "_bucket_start", F.coalesce(F.col("_inside_start"),
                                    F.when(first_starts, F.col("_first_t"))))
    carried = with_prev.select(
        *([F.col("_gap_key").alias("_c_key")] if keys else []),
        F.col(BUCKET_COL).alias("_c_bucket"), "_carry_last",
        F.max("_bucket_start").over(before).alias("_carry_start"))
    cond = [rows[BUCKET_COL] == carried["_c_bucket"]]
    if keys:
        cond.append(rows["_gap_key"] == carried["_c_key"])
    else:
        carried = F.broadcast(carried)
    joined = rows.join(carried, on=cond, how="left")
    is_start = ((F.col("_prev_in").isNull() &
                 (F.col("_carry_last").isNull() | (t - F.col("_carry_last") > gap))) |
                inside_start)
    so_far = F.max(F.when(is_start, t)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = joined.withColumn(start_col, F.coalesce(so_far, F.col("_carry_start")))
    return out.drop("_prev_in", "_c_key", "_c_bucket", "_carry_last", "_carry_start",
                    "_gap_key", BUCKET_COL)
