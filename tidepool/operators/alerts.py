"""Keyed stateful alerts on ordered event tables.

Each operator is the table form of a per-key state machine over events in
(ts, seq) order.  They are built on ``operators.ordered`` so a hot key is
processed in parallel slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import Ordered, ordered_slices


def jump_alerts(df: DataFrame, key: str, ts: str, seq: str, value: str, threshold: float,
                initial: float | None = None, ttl: int | None = None, dedupe: bool = False) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``.

    * ``initial=None``: a key's first row never alerts.
    * ``initial=0.0``: unset state reads as 0.0, so a first row alerts when
      ``abs(value) > threshold``.
    * ``ttl``: state is forgotten when the previous row is more than ``ttl``
      before this one (a gap equal to ``ttl`` keeps it); forgotten state reads
      as ``initial``.

    Adds ``diff``.  ``dedupe`` drops exact copies sharing ``seq`` on the way.
    """
    o = ordered_slices(df, [key], [ts, seq], ts, dedupe).with_neighbours([ts, value], "_prev")
    prev_ts, prev_v = F.col("_prev")[ts], F.col("_prev")[value]
    live = prev_v.isNotNull()
    if ttl is not None:
        live = live & (prev_ts >= F.col(ts) - F.lit(ttl))
    base = F.when(live, prev_v)
    if initial is not None:
        base = F.coalesce(base, F.lit(float(initial)))
    out = o.result().withColumn("diff", F.abs(F.col(value) - base))
    return out.where(F.col("diff") > F.lit(threshold)).drop("_prev")


def running_count_above(df: DataFrame, key: str, ts: str, seq: str, value: str, threshold: float,
                        out: str = "high_count", dedupe: bool = False) -> DataFrame:
    """For each row above ``threshold``, how many such rows its key has had so far."""
    high = df.where(F.col(value) > F.lit(threshold))
    o = ordered_slices(high, [key], [ts, seq], ts, dedupe).with_running(out, F.lit(1), "count")
    return o.result()


def running_total(df: DataFrame, key: str, ts: str, seq: str, value: Column, out: str,
                  dedupe: bool = False) -> DataFrame:
    """Running sum of ``value`` per key in (ts, seq) order, including the current row."""
    return ordered_slices(df, [key], [ts, seq], ts, dedupe).with_running(out, value, "sum").result()


def sessions(df: DataFrame, key: str, ts: str, seq: str, gap: int, dedupe: bool = False) -> DataFrame:
    """Tag rows with ``session_start``: a session starts at a key's first row and
    wherever the gap to the previous row exceeds ``gap``."""
    o = ordered_slices(df, [key], [ts, seq], ts, dedupe).with_neighbours([ts], "_prev")
    starts = F.col("_prev").isNull() | (F.col(ts) - F.col("_prev")[ts] > F.lit(gap))
    o = Ordered(o.df.withColumn("_start", F.when(starts, F.col(ts))), o.keys, o.order)
    return o.with_running("session_start", F.col("_start"), "max").result().drop("_prev", "_start")


def rising_alerts(df: DataFrame, key: str, ts: str, seq: str, value: str, delay: int,
                  dedupe: bool = False) -> DataFrame:
    """Timers fired by sustained rises: ``(key, armed_ms, fired_ms)``.

    A rise (value above the previous) arms a timer at ``ts + delay`` unless
    one is pending; a fall cancels a pending timer; an equal value changes
    nothing.  A timer fires at its deadline unless a fall at or before the
    deadline cancelled it; timers pending at the end of input fire.

    The rows of a key are cut into runs at each fall and at each pause longer
    than ``delay``, which no pending timer outlives.  Within a run the armed
    timers are a greedy chain over the run's rise times (a rise arms only after
    the previous deadline has passed), and a timer fires iff its deadline is
    before the fall that ends the run, if one does.  Runs are grouped by
    (key, run), so a hot key is spread over many groups; one group holds the
    rise times of one run.
    """
    o = ordered_slices(df, [key], [ts, seq], ts, dedupe).with_neighbours([ts, value], "_prev", "_next")
    d = o.df
    prev_v, next_v = F.col("_prev")[value], F.col("_next")[value]
    new_run = F.col("_prev").isNull() | (F.col(value) < prev_v) | (F.col(ts) - F.col("_prev")[ts] > delay)
    last = F.col("_next").isNull() | (F.col("_next")[ts] - F.col(ts) > delay)
    d = d.withColumn("_new_run", new_run.cast("int"))
    o = Ordered(d, o.keys, o.order).with_running("_run", F.col("_new_run"), "sum")
    d = o.result()
    rise = F.col("_prev").isNotNull() & (F.col(value) > prev_v)
    run_end = F.when(~last & (next_v < F.col(value)), F.col("_next")[ts])
    per_run = (d.groupBy(key, "_run")
               .agg(F.array_sort(F.collect_list(F.when(rise, F.col(ts)))).alias("_rises"),
                    F.max(run_end).alias("_end"),
                    F.max(last.cast("int")).alias("_open")))
    empty = F.array().cast("array<struct<armed_ms:bigint,fired_ms:bigint>>")
    start = F.struct(empty.alias("timers"), F.lit(None).cast("long").alias("last"))

    def step(acc, t):
        arm = acc["last"].isNull() | (t > acc["last"])
        deadline = t + F.lit(delay)
        return F.when(arm, F.struct(
            F.concat(acc["timers"], F.array(F.struct(t.alias("armed_ms"), deadline.alias("fired_ms"))))
            .alias("timers"),
            deadline.alias("last"))).otherwise(acc)

    chain = F.aggregate("_rises", start, step)["timers"]
    fired = (per_run.select(key, F.col("_end"), F.col("_open"), F.explode(chain).alias("t"))
             .where((F.col("_open") == 1) | (F.col("t.fired_ms") < F.col("_end"))))
    return fired.select(key, F.col("t.armed_ms").alias("armed_ms"), F.col("t.fired_ms").alias("fired_ms"))


def gate_open(readings: DataFrame, switches: DataFrame, key: str, ts: str, seq: str,
              duration: str, dedupe: bool = False) -> DataFrame:
    """Tag each reading with ``is_open``: some switch at ``s`` with duration ``d``
    of its key covers it, ``s <= ts <= s + d``.

    Readings and switches are merged into one ordered stream per key (switches
    before readings at equal time); the gate deadline is the running maximum
    of ``s + d`` over the switches seen so far.  Returns the readings with
    ``is_open`` and the switches tagged ``kind = 'switch'``.
    """
    r = readings.select(F.lit("reading").alias("kind"), F.lit(1).alias("_rank"), F.col(seq).alias("seq"),
                        F.col(key).alias(key), F.col(ts).alias(ts),
                        F.lit(None).cast("long").alias("_deadline"), *[
                            F.col(c) for c in readings.columns if c not in (seq, key, ts)])
    s = switches.select(F.lit("switch").alias("kind"), F.lit(0).alias("_rank"), F.col(seq).alias("seq"),
                        F.col(key).alias(key), F.col(ts).alias(ts),
                        (F.col(ts) + F.col(duration)).alias("_deadline"))
    merged = r.unionByName(s, allowMissingColumns=True)
    o = ordered_slices(merged, [key], [ts, "_rank", "seq"], ts, dedupe).with_running(
        "_gate_until", F.col("_deadline"), "max")
    out = o.result()
    is_open = F.when(F.col("kind") == "switch", F.lit(True)).otherwise(
        F.coalesce(F.col("_gate_until") >= F.col(ts), F.lit(False)))
    return out.withColumn("is_open", is_open).drop("_rank", "_deadline", "_gate_until")
