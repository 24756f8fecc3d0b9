"""Watermarks and lateness, computed exactly over arrival order.

A stream's watermark after a row is the largest event time seen so far minus a
delay.  In a batch over recorded arrivals it is a prefix maximum in arrival
order, which :func:`eventflow.operators.ordering.scan` computes without sending
all rows to one task.  A row belongs to the event-time window containing it; with
``last = window_end - 1`` the row is

* on time when the watermark before it is below ``last``,
* late but accepted when it lies in ``[last, last + allowed_lateness)``,
* too late otherwise.

So lateness depends on the row's window, not only on its own time.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordering import Scan, scan, with_order_buckets, BUCKET_COL

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def window_start(t: Column, size_ms: int) -> Column:
    """Start of the tumbling window ``[k * size, (k + 1) * size)`` that holds ``t``."""
    return (F.floor(t / F.lit(size_ms)) * F.lit(size_ms)).cast("long")


def with_bounded_watermark(df: DataFrame, seq_col: str, t_col: str, delay_ms: int,
                           wm_col: str = "wm_before", buckets: int | None = None,
                           bucketed: bool = False) -> DataFrame:
    """Add the watermark just before each row: max event time of earlier rows minus ``delay_ms``.

    Null before the first row (minus infinity).  ``delay_ms = 1`` models an
    ascending-timestamp watermark.  With ``bucketed`` the input already carries
    order buckets of ``seq_col`` (they are kept for further scans).
    """
    scanned = scan(df, [seq_col], [Scan("_prior_max", "max", F.col(t_col), inclusive=False)],
                   buckets=buckets, bucketed=bucketed)
    return scanned.withColumn(wm_col, F.col("_prior_max") - F.lit(delay_ms)).drop("_prior_max")


def with_punctuated_watermark(df: DataFrame, seq_col: str, t_col: str, marker: Column,
                              delay_ms: int, wm_col: str = "wm_before",
                              buckets: int | None = None) -> DataFrame:
    """Watermark that moves only right after marker rows.

    After a marker row it becomes the largest event time of all rows so far (the
    marker included) minus ``delay_ms``, if that is higher.  The prefix maximum
    never decreases, so the watermark before a row is the prefix maximum at the
    latest earlier marker, minus the delay.
    """
    staged = with_order_buckets(df, seq_col, buckets)
    with_max = scan(staged, [seq_col], [Scan("_max_so_far", "max", F.col(t_col))],
                    bucketed=True)
    at_markers = scan(with_max, [seq_col],
                      [Scan("_marker_max", "nearest", F.when(marker, F.col("_max_so_far")),
                            inclusive=False)], bucketed=True)
    return (at_markers.withColumn(wm_col, F.col("_marker_max") - F.lit(delay_ms))
            .drop("_max_so_far", "_marker_max", BUCKET_COL))


def is_late(wm: Column, win_start: Column, size_ms: int) -> Column:
    """Whether a row of the window starting at ``win_start`` arrives after the window closed."""
    last = win_start + F.lit(size_ms - 1)
    return F.coalesce(wm >= last, F.lit(False))


def lateness_status(wm: Column, win_start: Column, size_ms: int,
                    allowed_lateness_ms: int) -> Column:
    """``on_time``, ``late_accepted`` or ``too_late`` for a row of the given window."""
    last = win_start + F.lit(size_ms - 1)
    return (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
            .when(wm < last + F.lit(allowed_lateness_ms), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def window_firings(classified: DataFrame, window_col: str, seq_col: str, status_col: str,
                   member_cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Every firing of every window, with all lines the window had received by then.

    A window with on-time rows fires once when the watermark passes its end (or
    at end of input) with those rows; each late-but-accepted row then fires it
    again with everything received so far.  Returns one row per firing and member:
    ``keys, window_col, firing, member_cols``; too-late rows take no part.
    """
    kept = classified.where(F.col(status_col) != TOO_LATE)
    late = kept.where(F.col(status_col) == LATE_ACCEPTED)
    on_time_counts = (kept.where(F.col(status_col) == ON_TIME)
                      .groupBy(*keys, window_col).agg(F.count(F.lit(1)).alias("_n_on")))
    ranked = scan(late, [seq_col], [Scan("_late_rank", "sum", F.lit(1).cast("long"))],
                  partition_by=[*keys, window_col])
    late_firings = (ranked.join(on_time_counts, on=[*keys, window_col], how="left")
                    .select(*keys, window_col,
                            (F.col("_late_rank") + F.when(F.col("_n_on") > 0, 1).otherwise(0))
                            .cast("int").alias("firing"),
                            F.col(seq_col).alias("_fire_seq")))
    first_firings = on_time_counts.select(*keys, window_col, F.lit(1).alias("firing"),
                                          F.lit(None).cast("long").alias("_fire_seq"))
    firings = first_firings.unionByName(late_firings)
    firings = firings.select(*[F.col(k).alias(f"_f_{k}") for k in [*keys, window_col]],
                             "firing", "_fire_seq")
    members = kept.select(*keys, window_col, seq_col, status_col, *[
        c for c in member_cols if c not in (*keys, window_col, seq_col, status_col)])
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in [*keys, window_col]]
    # On-time rows belong to every firing; a late row joins the firings from its own on.
    cond.append((F.col(status_col) == ON_TIME) |
                (F.col("_fire_seq").isNotNull() & (F.col(seq_col) <= F.col("_fire_seq"))))
    joined = members.join(firings, on=cond, how="inner")
    return joined.select(*keys, window_col, "firing",
                         *[c for c in member_cols if c not in (*keys, window_col)])
