"""Per-key logic with state and timers, run by ``transformWithStateInPandas``.

:class:`OrderTimeoutProcessor` is the keyed process behind payment timeouts: per
order it holds the creation time, waits for the deadline with an event-time timer, and
reports payments and expired deadlines.  :func:`run_keyed` applies any
``StatefulProcessor`` to a stream or a table of events; rows of one key are
sorted by the arrival sequence before the processor sees them.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from eventflow.operators.watermark import with_bounded_watermark

ORDER_OUTPUT_SCHEMA = "oid long, status string, create_ms long, pay_ms long"


class OrderTimeoutProcessor(StatefulProcessor):
    """Pair ``create`` with ``pay`` per order, with a timeout ``timeout_ms`` after creation.

    A ``create`` without held state holds the order until its deadline.  A ``pay`` with state
    reports ``paid_on_time`` (before the deadline, which is then off) or ``paid_late``.  Any other
    event drops the order.  An order whose deadline passes is reported as ``timeout``.

    The key is the order or anything that keeps an order's rows together, such as
    :func:`order_block`: each order has its own entry in the key's state, and the key's timer
    stands at the next deadline among them.

    Timers fire only after a micro-batch.  Rows may carry ``wm_before``, the watermark just
    before them; a deadline that it has passed is then reported before the row is handled,
    so a later event in the same micro-batch can't clear it unseen.
    """

    def __init__(self, timeout_ms: int = 9_000):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.orders = handle.getValueState(
            "orders", "oid array<long>, create_ms array<long>, armed array<boolean>, timer_ms long")

    def _held(self) -> tuple[dict, int | None]:
        """Creation time and whether the deadline is still open, by order; and the time of the key's timer."""
        state = self.orders.get()
        if state is None:
            return {}, None
        oids, created, armed, timer_ms = state
        return dict(zip(oids, zip(created, armed))), timer_ms

    def _hold(self, held: dict, timer_ms: int | None) -> None:
        """Store the orders and move the key's timer from ``timer_ms`` to their next deadline."""
        next_ms = min((create_ms + self.timeout_ms for create_ms, armed in held.values() if armed), default=None)
        if next_ms != timer_ms:
            if timer_ms is not None:
                self.handle.deleteTimer(timer_ms)
            if next_ms is not None:
                self.handle.registerTimer(next_ms)
        if held:
            created, armed = zip(*held.values())
            self.orders.update((list(held), list(created), list(armed), next_ms))
        else:
            self.orders.clear()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("event_seq")
        held, timer_ms = self._held()
        out = []
        marks = batch["wm_before"].tolist() if "wm_before" in batch else [float("-inf")] * len(batch)
        for oid, kind, event_ms, mark in zip(batch["oid"].tolist(), batch["event_type"],
                                             batch["event_ms"].tolist(), marks):
            create_ms, armed = held.get(oid, (None, False))
            if armed and mark >= create_ms + self.timeout_ms:
                out.append((oid, "timeout", create_ms, None))
                held[oid] = (create_ms, False)
            if kind == "create" and create_ms is None:
                held[oid] = (event_ms, True)
            elif kind == "pay" and create_ms is not None:
                if event_ms < create_ms + self.timeout_ms:
                    out.append((oid, "paid_on_time", create_ms, event_ms))
                    held[oid] = (create_ms, False)
                else:
                    out.append((oid, "paid_late", create_ms, event_ms))
            else:
                held.pop(oid, None)
        self._hold(held, timer_ms)
        if out:
            yield _order_reports(out)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        held, _ = self._held()
        passed_ms = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        due = {oid: create_ms for oid, (create_ms, armed) in held.items()
               if armed and create_ms + self.timeout_ms <= passed_ms}
        held.update((oid, (create_ms, False)) for oid, create_ms in due.items())
        self._hold(held, None)  # the timer that fired is removed after this call
        if due:
            yield _order_reports([(oid, "timeout", create_ms, None) for oid, create_ms in due.items()])

    def close(self) -> None:
        return None


def _order_reports(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["oid", "status", "create_ms", "pay_ms"]).astype({"pay_ms": "Int64"})


def order_block(oid: str, n_blocks: int) -> Column:
    """The block, of ``n_blocks``, that the order in column ``oid`` belongs to.

    Each key of a stateful stream costs several calls between Spark and Python per micro-batch, each far
    dearer than handling an event.  Keyed by blocks of some hundred orders, a stream shares them.
    """
    return F.pmod(F.xxhash64(oid), F.lit(n_blocks))


class DelayedAlertProcessor(StatefulProcessor):
    """One alert per key a fixed time after its rows came in, by the clock of the stream.

    Rows of a key that arrive in the same micro-batch are due at the same time and give one alert.
    Pending alerts survive a restart of the stream.
    """

    def __init__(self, delay_ms: int = 2_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for _ in rows:
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        yield from ()

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"key": [key[0]], "due_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        return None


def delayed_alerts(rows: DataFrame, key: str, delay_ms: int = 2_000) -> DataFrame:
    """``key`` (as text) and ``due_ms``, once ``delay_ms`` have passed since a row of the stream came in."""
    return run_keyed(rows.select(F.col(key).cast("string").alias("key")), "key", DelayedAlertProcessor(delay_ms),
                     "key string, due_ms long", time_mode="ProcessingTime")


def run_keyed(events: DataFrame, key: str, processor: StatefulProcessor, output_schema: str,
              time_mode: str = "EventTime", event_time_col: str | None = None,
              delay: str = "1 millisecond") -> DataFrame:
    """Apply ``processor`` per ``key``; streams get a watermark on ``event_time_col``.

    In event-time mode rows at or behind the current watermark are dropped before
    the processor sees them, and timers fire once the watermark passes them (a
    micro-batch without new data runs for that).
    """
    if events.isStreaming and event_time_col:
        events = events.withWatermark(event_time_col, delay)
    return events.groupBy(key).transformWithStateInPandas(
        processor, output_schema, "Append", time_mode)


def order_events_with_time(events: DataFrame) -> DataFrame:
    """Order events with an event-time timestamp column ``event_ts`` for watermarking."""
    return events.withColumn("event_ts", F.timestamp_millis("event_ms"))


def recorded_order_feed(events: DataFrame, timeout_ms: int) -> DataFrame:
    """Recorded order events with the feed's progress, closed by a row of no order that passes all deadlines.

    Adds ``wm_before`` (largest event time of earlier arrivals minus 1 ms) and ``feed_ts`` (largest event
    time so far), on which a stream sets its watermark: no row is ever behind it.
    """
    marked = with_bounded_watermark(events.select("event_seq", "oid", "event_type", "event_ms"),
                                    "event_seq", "event_ms", 1)
    # Whole numbers must not be null here: pandas would turn the columns, keys included, into doubles.
    rows = (marked.withColumn("wm_before", F.coalesce("wm_before", F.lit(-1 << 62)))
            .withColumn("feed_ms", F.greatest("event_ms", F.col("wm_before") + 1)))
    end = events.agg(
        (F.max("event_seq") + 1).alias("event_seq"), (F.min("oid") - 1).alias("oid"),
        F.lit(None).cast("string").alias("event_type"), F.max("event_ms").alias("event_ms"),
        F.max("event_ms").alias("wm_before"), (F.max("event_ms") + timeout_ms + 2).alias("feed_ms"))
    return (rows.unionByName(end.where("event_ms is not null"))
            .withColumn("feed_ts", F.timestamp_millis("feed_ms")).drop("feed_ms"))
