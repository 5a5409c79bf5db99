"""Ordered processing of a stream by key: user functions see each key's events in event order, however late these arrive.

A keyed job is a function ``on_event(state, event) -> (state, result)`` and, for what is
still open when no event follows, ``at_end(state) -> result``.  Events are kept in the
query's state for a time, in slices of an hour with the job's own state at the end of
each.  An event that arrives late has its slice done again, and the following slices only
as far as the job's state at their start has changed.  Each slice's results go out as
one row that replaces what was sent for the slice before, so alerts that a late event
disproves are withdrawn.

A timer clears what lies further back than ``lateness``, also for keys that went silent;
rows that arrive even later are left out.  Events, job states and results are JSON, so
that a checkpoint outlives the code's classes.  One task handles all of a key's new
events.  They reach it packed, wait in a temporary file if they are many, and are merged
with the stored ones a slice at a time, each slice once.
"""

from __future__ import annotations

import json
import pickle
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tidepool.streaming.words import latest_per_key, run_to_batches

SLICE_MS = 3_600_000
# The name of the slice that holds the result of ``at_end``.
OPEN = -(1 << 63)
HELD_EVENTS = 100_000
PACKED = "events"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

OnEvent = Callable[[list | None, list], tuple[list | None, list | None]]
AtEnd = Callable[[list | None], list | None]


def packed_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key, the first column, with its events among up to ``HELD_EVENTS`` rows: far fewer rows for a busy key."""
    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(0).combine_chunks().dictionary_encode("encode")
        codes = keys.indices.to_numpy()
        events = list(zip(*(c.to_pylist() for c in table.columns[1:])))
        by_key = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[by_key], prepend=-1))
        packed = [pickle.dumps([events[i] for i in own]) for own in np.split(by_key, starts[1:])]
        return pa.record_batch([keys.dictionary, pa.array(packed, pa.binary())], [table.column_names[0], PACKED])

    held, count = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
        if count >= HELD_EVENTS:
            yield pack(held)
            held, count = [], 0
    if held:
        yield pack(held)


class SlicedEvents:
    """New events of one key by slice; beyond ``HELD_EVENTS`` they wait in a temporary file until their slice is taken."""

    def __enter__(self) -> SlicedEvents:
        self.held, self.count, self.parts, self.file = defaultdict(list), 0, defaultdict(list), None
        return self

    def __exit__(self, *_: object) -> None:
        if self.file:
            self.file.close()

    def add(self, start: int, event: list) -> None:
        self.held[start].append(event)
        self.count += 1
        if self.count >= HELD_EVENTS:
            self.file = self.file or tempfile.TemporaryFile()
            for start, events in self.held.items():
                self.parts[start].append(self.file.tell())
                pickle.dump(events, self.file)
            self.held.clear()
            self.count = 0

    def starts(self) -> set[int]:
        return self.held.keys() | self.parts.keys()

    def take(self, start: int) -> list[list]:
        events = []
        for at in self.parts.pop(start, []):
            self.file.seek(at)
            events += pickle.load(self.file)
        return events + self.held.pop(start, [])


class OrderedReplay(StatefulProcessor):
    """Runs a keyed job over events that may arrive in any order.

    Events come from ``packed_events``.  Their first ``order`` values, event time in
    milliseconds first, give the order and are equal only for copies of one event.
    """

    def __init__(self, key: str, order: int, on_event: OnEvent, at_end: AtEnd | None, forget_ms: int | None):
        self.key, self.order = key, order
        self.on_event, self.at_end, self.forget_ms = on_event, at_end, forget_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The slices in order, and the job's state before the first of them.
        self.index = handle.getValueState("index", "starts array<bigint>, cleared_to bigint, before string")
        self.slices = handle.getMapState("slices", "start bigint", "events string, after string")

    def _merged(self, stored: list[list], fresh: list[list]) -> list[list]:
        """Events in order, copies once."""
        known = {tuple(e[:self.order]): e for e in stored}
        known.update((tuple(e[:self.order]), e) for e in fresh)
        return [known[o] for o in sorted(known)]

    def _sent(self, key: tuple, start: int, results: list[list]) -> Row:
        return Row(**{self.key: key[0], "slice": start, "results": json.dumps(results)})

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known, watermark = self.index.exists(), timerValues.getCurrentWatermarkInMs()
        starts, cleared_to, before = self.index.get() if known else ([], OPEN, "null")
        with SlicedEvents() as fresh:
            for row in rows:
                for *event, arrived in pickle.loads(row[PACKED]):
                    start = event[0] // SLICE_MS * SLICE_MS
                    if start >= cleared_to and (arrived is None or arrived > watermark):
                        fresh.add(start, event)
            touched, stored_starts = fresh.starts(), set(starts)
            starts = sorted(stored_starts | touched)
            state, changed = before, False
            for start in starts:
                stored, after = self.slices.getValue((start,)) if start in stored_starts else ("[]", None)
                if not changed and start not in touched:
                    state = after
                    continue
                events = json.loads(stored)
                if start in touched:
                    events = self._merged(events, fresh.take(start))
                    stored = json.dumps(events)
                now, results = json.loads(state), []
                for event in events:
                    now, result = self.on_event(now, event)
                    if result is not None:
                        results.append(result)
                state = json.dumps(now)
                changed = state != after
                if changed or start in touched:
                    self.slices.updateValue((start,), (stored, state))
                yield self._sent(key, start, results)
        if self.at_end and touched:
            last = self.at_end(json.loads(state))
            yield self._sent(key, OPEN, [] if last is None else [last])
        self._clear(starts, cleared_to, before, watermark, known)

    def _clear(self, starts: list[int], cleared_to: int, before: str, watermark: int, known: bool = True) -> None:
        """Forget the events of slices that the watermark has passed, and set the timer for the next of them.

        A key that was not ``known`` before has no timer yet.
        """
        for timer in list(self.handle.listTimers()) if known else []:
            self.handle.deleteTimer(timer)
        while starts and starts[0] + SLICE_MS <= watermark:
            start, *starts = starts
            before, cleared_to = self.slices.getValue((start,))[1], start + SLICE_MS
            self.slices.removeKey((start,))
        if not starts and self.forget_ms is not None and cleared_to + self.forget_ms <= watermark:
            self.index.clear()
            return
        self.index.update((starts, cleared_to, before))
        if starts or self.forget_ms is not None:
            self.handle.registerTimer(starts[0] + SLICE_MS if starts else cleared_to + self.forget_ms)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.index.exists():
            self._clear(*self.index.get(), timerValues.getCurrentWatermarkInMs())
        return iter([])

    def close(self) -> None:
        pass


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which state with timers needs."""
    previous = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, previous)


def process_by_key(events: DataFrame, key: str, fields: Sequence[str], order: int, clock: str, on_event: OnEvent, result: str,
                   target_dir: str, at_end: AtEnd | None = None, forget_ms: int | None = None, lateness: str = "7 days") -> DataFrame:
    """Drain the stream ``events`` through a keyed job and return all results that hold, with the key.

    ``result`` is the schema of what the job returns, as DDL.  ``clock`` is the timestamp
    column whose greatest value tells how far the stream is; the time at which rows
    arrive serves better than event time, which one wrong clock can push far ahead.  A
    key's last state goes too once it has been silent for ``forget_ms`` beyond ``lateness``;
    without it, that state stays.  Run again with the same ``target_dir``, it goes on where it stopped.
    """
    spark = events.sparkSession
    processor = OrderedReplay(key, order, on_event, at_end, forget_ms)
    schema = StructType([StructField(key, events.schema[key].dataType), StructField("slice", LongType()), StructField("results", StringType())])
    packed = (events.withWatermark(clock, lateness).select(key, *fields, F.unix_millis(clock).alias("_arrived"))
              .mapInArrow(packed_events, StructType([events.schema[key], StructField(PACKED, BinaryType())])))
    sent = packed.groupBy(key).transformWithState(processor, schema, "Update", "EventTime")
    with rocksdb_state(spark):
        run_to_batches(sent, target_dir)
    latest = latest_per_key(spark, target_dir, [key, "slice"], ["results"])
    names = [f.name for f in StructType.fromDDL(result)]
    # The job's lists become structs by position.
    parsed = F.from_json("results", "array<array<string>>")
    rows = latest.select(key, F.explode(parsed).alias("r"))
    types = {f.name: f.dataType for f in StructType.fromDDL(result)}
    return rows.select(key, *[F.col("r")[i].cast(types[n]).alias(n) for i, n in enumerate(names)])
