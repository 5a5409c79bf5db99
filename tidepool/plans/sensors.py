"""Sensor temperature jobs: windows, alerts, lookups, gates and lateness.

Input is the ``readings`` stream as delivered: a redelivered record repeats
its row (same ``seq``), ids may vary in case or spacing (kept exact), and
some fields are null.  Every job first drops copies by ``seq``.  Ordered jobs
run on ``operators.ordered`` so the hot sensor is processed in parallel slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import fresh_work_dir
from tidepool.functions.common import exact_mean, exact_sum, once_per
from tidepool.operators import alerts
from tidepool.operators.aggregates import bucketed_max_sum, int_mean_by_key
from tidepool.operators.joins import inner_join, latest_version, lookup
from tidepool.operators.lateness import arrival_watermark
from tidepool.operators.ordered import ordered_slices
from tidepool.operators.ranking import top_n_per_group
from tidepool.operators.windows import apply_to_windows, tumbling_agg
from tidepool.sources.tables import read_table

KEY, TS, SEQ, TEMP = "sensor_id", "event_ms", "seq", "temperature"


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings with id, event time and temperature present, one row per ``seq``
    (only the columns the jobs use are read and shuffled)."""
    usable = readings.where(F.col(KEY).isNotNull() & F.col(TS).isNotNull() & F.col(TEMP).isNotNull())
    return once_per(usable.select(SEQ, KEY, TS, TEMP), [SEQ])


def _once(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Readings projected to ``seq`` plus ``cols``, one row per ``seq``."""
    return once_per(_readings(spark, data_dir).select(SEQ, *cols), [SEQ])


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_readings(_readings(spark, data_dir))


def _usable_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings with copies still present, for jobs whose result copies do
    not change and ordered jobs that drop them inside their own (sensor, slice)
    partitioning."""
    return (_readings(spark, data_dir)
            .where(F.col(KEY).isNotNull() & F.col(TS).isNotNull() & F.col(TEMP).isNotNull())
            .select(SEQ, KEY, TS, TEMP))


def current_registry(registry: DataFrame) -> DataFrame:
    """Each sensor's current registry entry: newest ``updated_ms`` (null lowest),
    ties to the greatest site, then model."""
    return latest_version(registry, KEY, ["updated_ms", "site", "model"], ["site", "model"])


# -- windows ---------------------------------------------------------------

def sensor_window_min(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Lowest temperature per sensor and 5-second tumbling event-time window."""
    out = tumbling_agg(_usable_copies(spark, data_dir), [KEY], F.timestamp_millis(TS), size,
                       [F.min(TEMP).alias("min_temperature")])
    return out.select(KEY, "window_start", "window_end", "min_temperature")


def sensor_window_mean(spark: SparkSession, data_dir: str, size: str = "15 seconds") -> DataFrame:
    """Reading count and mean temperature per sensor and 15-second window (sum and count)."""
    out = tumbling_agg(_usable(spark, data_dir), [KEY], F.timestamp_millis(TS), size,
                       [F.count(F.lit(1)).alias("readings"), exact_mean(TEMP).alias("mean_temperature")])
    return out.select(KEY, "window_start", "window_end", "readings", "mean_temperature")


def sensor_window_min_max(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Min and max temperature per sensor and 10-second window, with the end in epoch ms."""
    out = tumbling_agg(_usable_copies(spark, data_dir), [KEY], F.timestamp_millis(TS), size,
                       [F.min(TEMP).alias("min_temperature"), F.max(TEMP).alias("max_temperature")])
    return out.select(KEY, "window_start", "min_temperature", "max_temperature",
                      F.unix_millis("window_end").alias("end_ms"))


def site_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per site after enriching readings with the current registry entry."""
    sites = current_registry(read_table(spark, data_dir, "sensor_registry")).select(KEY, "site")
    enriched = lookup(_usable(spark, data_dir), sites, KEY)
    hourly = tumbling_agg(enriched, ["site"], F.timestamp_millis(TS), "1 hour",
                          [F.count(F.lit(1)).alias("readings"),
                           F.count_distinct(KEY).alias("sensors"),
                           exact_mean(TEMP).alias("mean_temperature"),
                           F.min(TEMP).alias("min_temperature"),
                           F.max(TEMP).alias("max_temperature")])
    return hourly.select("site", F.col("window_start").alias("hour_start"), "readings", "sensors",
                         "mean_temperature", "min_temperature", "max_temperature")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per sensor.

    ``percentile_approx`` keeps a bounded quantile summary per sensor (size
    set by ``accuracy``, relative rank error ``1/accuracy``) and merges the
    summaries across partitions; values returned are actual readings.
    """
    q = F.percentile_approx(TEMP, [0.5, 0.95], accuracy)
    return (_usable(spark, data_dir).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(KEY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


# -- keyed aggregates ------------------------------------------------------

def readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per exact sensor id (null ids form one group), copies counted once."""
    return _once(spark, data_dir, KEY).groupBy(KEY).agg(F.count(F.lit(1)).alias("records"))


def temperature_sum_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed reduce: sum and count of non-null temperatures per sensor."""
    rows = _once(spark, data_dir, KEY, TEMP).where(F.col(KEY).isNotNull())
    return rows.groupBy(KEY).agg(F.count(TEMP).alias("n"), exact_sum(TEMP).alias("total"))


def bucketed_max_sum_by_sensor(spark: SparkSession, data_dir: str, buckets: int = 4,
                               zero: float = 10.0) -> DataFrame:
    """Per sensor: max within each of ``buckets`` buckets (floor ``zero``), summed over buckets."""
    # Copies of a record do not change a maximum.
    rows = read_table(spark, data_dir, "readings").where(F.col(KEY).isNotNull() & F.col(TEMP).isNotNull())
    out = bucketed_max_sum(rows, KEY, TEMP, F.pmod(F.col(SEQ), F.lit(buckets)), zero)
    return out.select(KEY, "buckets", "total")


def int_mean_gate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean switch duration per sensor (sum div count, truncating)."""
    switches = once_per(read_table(spark, data_dir, "gate_switches").select(SEQ, KEY, "duration_ms"), [SEQ])
    return int_mean_by_key(switches, KEY, "duration_ms", "switches", "total_ms", "mean_ms")


def readings_above_threshold(spark: SparkSession, data_dir: str, threshold: float = 25.0) -> DataFrame:
    """Records with a temperature strictly above ``threshold`` (other nulls kept)."""
    return _once(spark, data_dir, KEY, TS, TEMP).where(F.col(TEMP) > F.lit(threshold))


def passed_through(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """Write every reading unchanged to ``target_dir``/readings, copies once, and return what was written.

    A job's side output is derived from this main output, so that the two belong together.
    """
    once_per(_readings(spark, data_dir), [SEQ]).write.parquet(f"{target_dir}/readings")
    return spark.read.parquet(f"{target_dir}/readings")


def cold_alarms(readings: DataFrame, below: float = 32.0) -> DataFrame:
    """An alarm message for each usable reading strictly below ``below``."""
    return (usable_readings(readings).where(F.col(TEMP) < F.lit(below))
            .select(SEQ, KEY, TEMP, F.concat(F.lit("Freezing_Alarm_for"), F.col(KEY)).alias("message")))


def cold_reading_alarms(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Pass all readings on to ``target_dir``/readings and freezing alarms to ``target_dir``/alarms, which is returned."""
    target_dir = target_dir or fresh_work_dir(spark, "cold_reading_alarms")
    cold_alarms(passed_through(spark, data_dir, target_dir)).write.parquet(f"{target_dir}/alarms")
    return spark.read.parquet(f"{target_dir}/alarms")


# -- ordered per-sensor state ------------------------------------------------

def temperature_jump_alerts(spark: SparkSession, data_dir: str, threshold: float = 1.7) -> DataFrame:
    """Readings differing from the sensor's previous reading by more than ``threshold``."""
    out = alerts.jump_alerts(_usable_copies(spark, data_dir), KEY, TS, SEQ, TEMP, threshold, dedupe=True)
    return out.select(SEQ, KEY, TS, TEMP, "diff")


def temperature_jump_alerts_from_zero(spark: SparkSession, data_dir: str, threshold: float = 1.7) -> DataFrame:
    """Jump alerts where a sensor's unset previous value reads as 0.0."""
    out = alerts.jump_alerts(_usable_copies(spark, data_dir), KEY, TS, SEQ, TEMP, threshold, initial=0.0, dedupe=True)
    return out.select(SEQ, KEY, TS, TEMP, "diff")


def temperature_jump_alerts_ttl(spark: SparkSession, data_dir: str, threshold: float = 1.7,
                                ttl_ms: int = 3_600_000) -> DataFrame:
    """Jump alerts whose state is forgotten after ``ttl_ms`` without readings."""
    out = alerts.jump_alerts(_usable_copies(spark, data_dir), KEY, TS, SEQ, TEMP, threshold, initial=0.0,
                             ttl=ttl_ms, dedupe=True)
    return out.select(SEQ, KEY, TS, TEMP, "diff")


def rising_temperature_alerts(spark: SparkSession, data_dir: str, delay_ms: int = 1000) -> DataFrame:
    """Timers fired by temperatures that keep rising for ``delay_ms``."""
    return alerts.rising_alerts(_usable_copies(spark, data_dir), KEY, TS, SEQ, TEMP, delay_ms, dedupe=True)


def high_temperature_running_count(spark: SparkSession, data_dir: str, threshold: float = 90.0) -> DataFrame:
    """For each reading above ``threshold``, the sensor's count of such readings so far."""
    out = alerts.running_count_above(_usable_copies(spark, data_dir), KEY, TS, SEQ, TEMP, threshold, dedupe=True)
    return out.select(SEQ, KEY, "high_count")


def rolling_temperature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its sensor's running temperature total (exact decimal sum)."""
    out = alerts.running_total(_usable_copies(spark, data_dir), KEY, TS, SEQ, F.col(TEMP).cast("decimal(30,6)"),
                               "running_total", dedupe=True)
    return out.select(SEQ, KEY, F.col("running_total").cast("double").alias("running_total"))


def first_readings(usable: DataFrame) -> DataFrame:
    """Each sensor's first reading in (event_ms, seq) order, and its reading count.

    A partial ``min_by`` aggregate: the hot sensor is reduced map-side."""
    first = F.min_by(F.struct(F.col(SEQ), F.col(TS), F.col(TEMP)), F.struct(F.col(TS), F.col(SEQ)))
    return (usable.groupBy(KEY).agg(first.alias("_f"), F.count(F.lit(1)).alias("readings"))
            .select(KEY, F.col("_f")[SEQ].alias("first_seq"), F.col("_f")[TS].alias("first_ms"),
                    F.col("_f")[TEMP].alias("first_temperature"), "readings"))


def first_reading_per_sensor(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Each sensor's first reading; all readings are passed on to ``target_dir``/readings."""
    target_dir = target_dir or fresh_work_dir(spark, "first_reading_per_sensor")
    return first_readings(usable_readings(passed_through(spark, data_dir, target_dir)))


def sensor_activity_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 3_600_000) -> DataFrame:
    """Activity sessions per sensor, split where silence exceeds ``gap_ms``."""
    tagged = alerts.sessions(_usable_copies(spark, data_dir), KEY, TS, SEQ, gap_ms, dedupe=True)
    return (tagged.groupBy(KEY, "session_start")
            .agg(F.min(TS).alias("start_ms"), F.max(TS).alias("end_ms"),
                 F.count(F.lit(1)).alias("readings"),
                 F.min(TEMP).alias("min_temperature"), F.max(TEMP).alias("max_temperature"))
            .drop("session_start"))


def jump_alerts_top_sensors_per_site(spark: SparkSession, data_dir: str, threshold: float = 1.7,
                                     n: int = 3) -> DataFrame:
    """Top sensors per site by number of jump alerts."""
    jumps = alerts.jump_alerts(_usable_copies(spark, data_dir), KEY, TS, SEQ, TEMP, threshold, dedupe=True)
    per_sensor = jumps.groupBy(KEY).agg(F.count(F.lit(1)).alias("alerts"))
    sites = current_registry(read_table(spark, data_dir, "sensor_registry")).select(KEY, "site")
    ranked = top_n_per_group(lookup(per_sensor, sites, KEY), "site", "alerts", KEY, n)
    return ranked.select("site", "rank", KEY, "alerts")


# -- lookups and joins ---------------------------------------------------------

def sensor_registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per reading with its sensor's current registry entry."""
    readings = _once(spark, data_dir, KEY, TEMP)
    reg = current_registry(read_table(spark, data_dir, "sensor_registry"))
    return lookup(readings, reg, KEY).select(SEQ, KEY, TEMP, "matched", "site", "model")


def sensor_registry_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of readings with every registry version of their sensor."""
    readings = _once(spark, data_dir, KEY, TEMP)
    reg = read_table(spark, data_dir, "sensor_registry").select(KEY, "site", "model", "updated_ms")
    return inner_join(readings, reg, KEY).select(SEQ, KEY, TEMP, "site", "model", "updated_ms")


def clean_id(name: str) -> Column:
    """A sensor id without surrounding spaces and with A-Z as a-z."""
    return F.translate(F.btrim(F.col(name), F.lit(" ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def inventory(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every cleaned sensor id as "active", "silent" (registered only) or "unregistered" (reporting only).

    Both tables are reduced to one row for each spelling before ids are cleaned and the tables meet.
    """
    spelled = readings.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count("*").alias("n"), F.max(TS).alias("last"))
    reporting = spelled.groupBy(clean_id(KEY).alias("sensor")).agg(F.sum("n").alias("readings"), F.count("*").alias("spellings"), F.max("last").alias("last_ms"))
    known = registry.where(F.col(KEY).isNotNull()).select(clean_id(KEY).alias("sensor")).distinct().withColumn("registered", F.lit(True))
    status = F.when(F.col("readings").isNull(), "silent").when(F.col("registered"), "active").otherwise("unregistered")
    return (reporting.join(known, "sensor", "full")
            .select("sensor", status.alias("status"), F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("spellings", F.lit(0)).alias("spellings"), "last_ms"))


def sensor_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors that are silent, and reporting sensors that nobody registered."""
    return inventory(_once(spark, data_dir, KEY, TS), read_table(spark, data_dir, "sensor_registry"))


# -- even series ---------------------------------------------------------------------

def even_series(readings: DataFrame, step_ms: int = 60_000, ttl_ms: int = 3_600_000) -> DataFrame:
    """Each sensor's last known temperature at every multiple of ``step_ms``, as long as it is at most ``ttl_ms`` old.

    A reading stands for the steps from its own time until just before the sensor's next
    reading, so only that neighbour is needed, and a reading gives no more steps than fit its lifetime.
    """
    o = ordered_slices(readings, [KEY], [TS, SEQ], TS, dedupe=True).with_neighbours([TS], "_prev", "_next")
    first = F.expr(f"{TS} + pmod(-{TS}, {step_ms}L)")
    last = F.least(F.col(TS) + ttl_ms, F.col(f"_next.{TS}") - 1)
    steps = o.result().withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    return (steps.select(KEY, TEMP, TS, F.explode(F.sequence("_first", "_last", F.lit(step_ms).cast("long"))).alias("_at"))
            .select(KEY, F.timestamp_millis("_at").alias("minute"), TEMP, (F.col("_at") - F.col(TS)).alias("age_ms")))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irregular readings as one temperature for each sensor and full minute; a silent sensor's series ends after an hour."""
    return even_series(_usable_copies(spark, data_dir))


# -- rules over whole windows ------------------------------------------------------

def largest_drop(rows: Column) -> Column:
    """The greatest fall from an earlier to a later ``value`` of a window's rows, 0 if there is none."""
    start = F.struct(F.lit(None).cast("double").alias("high"), F.lit(0.0).alias("drop"))
    return F.aggregate(rows, start, lambda a, r: F.struct(F.greatest(a["high"], r["value"]).alias("high"),
                                                          F.greatest(a["drop"], a["high"] - r["value"]).alias("drop")))["drop"]


def window_temperature_drops(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """The largest fall of each sensor's temperature within each window."""
    out = apply_to_windows(_usable(spark, data_dir), [KEY], F.timestamp_millis(TS), size, [TS, SEQ], TEMP,
                           {"readings": lambda rows: F.size(rows).cast("long"), "largest_drop": largest_drop})
    return out.select(KEY, "window_start", "readings", "largest_drop")


# -- gates -------------------------------------------------------------------------

def _gate(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = (_readings(spark, data_dir).where(F.col(KEY).isNotNull() & F.col(TS).isNotNull())
                .select(SEQ, KEY, TS, TEMP))
    switches = (read_table(spark, data_dir, "gate_switches").where(F.col("duration_ms").isNotNull())
                .select(SEQ, KEY, TS, "duration_ms"))
    return alerts.gate_open(readings, switches, KEY, TS, SEQ, "duration_ms", dedupe=True)


def gated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive while a switch holds their sensor's gate open."""
    tagged = _gate(spark, data_dir)
    return (tagged.where((F.col("kind") == "reading") & F.col("is_open"))
            .select(SEQ, KEY, TS, TEMP))


def gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its gate state, and an acknowledgement per switch."""
    return _gate(spark, data_dir).select("kind", SEQ, KEY, TS, "is_open")


# -- lateness ----------------------------------------------------------------------

def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_readings(spark, data_dir).where(F.col(TS).isNotNull())
            .select(SEQ, KEY, TS, F.unix_micros("arrived_at").alias("_arrival")))


def late_flags(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    return arrival_watermark(_arrivals(spark, data_dir), "_arrival", SEQ, TS, F.col(TS), delay_ms)


def late_readings(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Every record with the stream-wide bounded-delay watermark it met and whether it was late."""
    return late_flags(spark, data_dir, delay_ms).select(SEQ, KEY, TS, "watermark_ms", "is_late")


def split_late(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on-time main output, late side output)."""
    return flagged.where(~F.col("is_late")), flagged.where(F.col("is_late"))


def marker_watermark_late(spark: SparkSession, data_dir: str, marker: str = "sensor_1",
                          delay_ms: int = 60_000) -> DataFrame:
    """Punctuated watermark: only the marker sensor's readings advance it."""
    advances = F.when(F.col(KEY) == F.lit(marker), F.col(TS))
    out = arrival_watermark(_arrivals(spark, data_dir), "_arrival", SEQ, TS, advances, delay_ms)
    return out.select(SEQ, KEY, TS, "watermark_ms", "is_late")


def late_rate_by_sensor(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Share of each sensor's records that arrive behind the stream watermark."""
    flagged = late_flags(spark, data_dir, delay_ms)
    return (flagged.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_late")).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("records")))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the exact jobs return, over views named
# after the tables.  Timestamps are built exactly from epoch milliseconds.

def _ts(ms: str) -> str:
    return f"(to_timestamp(0) + to_milliseconds({ms}))"


def _mean(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(30,6))) AS DOUBLE) / count({x})"


def _xsum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(30,6))) AS DOUBLE)"


_USABLE = """(SELECT DISTINCT seq, sensor_id, event_ms, temperature FROM readings
  WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND temperature IS NOT NULL)"""
_ONCE = "(SELECT DISTINCT * FROM readings)"
_CURRENT = """(SELECT sensor_id, site, model FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
         ORDER BY updated_ms DESC NULLS LAST, site DESC NULLS LAST, model DESC NULLS LAST) AS rn
  FROM sensor_registry WHERE sensor_id IS NOT NULL) WHERE rn = 1)"""
_ORDER = "PARTITION BY sensor_id ORDER BY event_ms, seq"


def _window_sql(size_ms: int, aggs: str, extra: str = "") -> str:
    start = f"(event_ms // {size_ms}) * {size_ms}"
    return f"""SELECT sensor_id, {_ts(start)} AS window_start, {_ts(start + f' + {size_ms}')} AS window_end{extra},
  {aggs} FROM {_USABLE} GROUP BY sensor_id, event_ms // {size_ms}"""


SENSOR_WINDOW_MIN_SQL = _window_sql(5000, "min(temperature) AS min_temperature")
SENSOR_WINDOW_MEAN_SQL = _window_sql(15000, f"count(*) AS readings, {_mean('temperature')} AS mean_temperature")
SENSOR_WINDOW_MIN_MAX_SQL = f"""
SELECT sensor_id, {_ts('(event_ms // 10000) * 10000')} AS window_start, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, (event_ms // 10000) * 10000 + 10000 AS end_ms
FROM {_USABLE} GROUP BY sensor_id, event_ms // 10000
"""

SITE_HOURLY_TEMPERATURE_SQL = f"""
SELECT c.site, {_ts('(u.event_ms // 3600000) * 3600000')} AS hour_start, count(*) AS readings,
       count(DISTINCT u.sensor_id) AS sensors, {_mean('u.temperature')} AS mean_temperature,
       min(u.temperature) AS min_temperature, max(u.temperature) AS max_temperature
FROM {_USABLE} u LEFT JOIN {_CURRENT} c ON u.sensor_id = c.sensor_id
GROUP BY c.site, u.event_ms // 3600000
"""

READINGS_PER_SENSOR_SQL = f"SELECT sensor_id, count(*) AS records FROM {_ONCE} GROUP BY sensor_id"

TEMPERATURE_SUM_BY_SENSOR_SQL = f"""
SELECT sensor_id, count(temperature) AS n, {_xsum('temperature')} AS total
FROM {_ONCE} WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

BUCKETED_MAX_SUM_SQL = f"""
WITH b AS (SELECT sensor_id, seq % 4 AS bucket, greatest(10.0, max(temperature)) AS m
           FROM {_ONCE} WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL GROUP BY sensor_id, seq % 4)
SELECT sensor_id, CAST(count(*) AS INTEGER) AS buckets, {_xsum('m')} AS total FROM b GROUP BY sensor_id
"""

INT_MEAN_GATE_DURATION_SQL = """
SELECT sensor_id, count(duration_ms) AS switches, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       CAST(sum(duration_ms) // count(duration_ms) AS BIGINT) AS mean_ms
FROM (SELECT DISTINCT * FROM gate_switches) WHERE duration_ms IS NOT NULL GROUP BY sensor_id
"""

READINGS_ABOVE_THRESHOLD_SQL = f"""
SELECT seq, sensor_id, event_ms, temperature FROM {_ONCE} WHERE temperature > 25
"""

COLD_READING_ALARMS_SQL = f"""
SELECT seq, sensor_id, temperature, 'Freezing_Alarm_for' || sensor_id AS message
FROM {_USABLE} WHERE temperature < 32.0
"""

_LAGGED = f"""(SELECT *, lag(temperature) OVER ({_ORDER}) AS prev_t, lag(event_ms) OVER ({_ORDER}) AS prev_ms
  FROM {_USABLE})"""

TEMPERATURE_JUMP_ALERTS_SQL = f"""
SELECT seq, sensor_id, event_ms, temperature, abs(temperature - prev_t) AS diff
FROM {_LAGGED} WHERE abs(temperature - prev_t) > 1.7
"""

TEMPERATURE_JUMP_ALERTS_FROM_ZERO_SQL = f"""
SELECT seq, sensor_id, event_ms, temperature, abs(temperature - coalesce(prev_t, 0.0)) AS diff
FROM {_LAGGED} WHERE abs(temperature - coalesce(prev_t, 0.0)) > 1.7
"""

TEMPERATURE_JUMP_ALERTS_TTL_SQL = f"""
WITH p AS (SELECT *, CASE WHEN prev_ms IS NOT NULL AND prev_ms >= event_ms - 3600000 THEN prev_t ELSE 0.0 END
                     AS base FROM {_LAGGED})
SELECT seq, sensor_id, event_ms, temperature, abs(temperature - base) AS diff FROM p
WHERE abs(temperature - base) > 1.7
"""

HIGH_TEMPERATURE_RUNNING_COUNT_SQL = f"""
SELECT seq, sensor_id, row_number() OVER ({_ORDER}) AS high_count FROM {_USABLE} WHERE temperature > 90.0
"""

ROLLING_TEMPERATURE_SUM_SQL = f"""
SELECT seq, sensor_id, CAST(sum(CAST(temperature AS DECIMAL(30,6))) OVER ({_ORDER} ROWS UNBOUNDED PRECEDING)
       AS DOUBLE) AS running_total
FROM {_USABLE}
"""

FIRST_READING_PER_SENSOR_SQL = f"""
WITH o AS (SELECT *, row_number() OVER ({_ORDER}) AS rn, count(*) OVER (PARTITION BY sensor_id) AS c
           FROM {_USABLE})
SELECT sensor_id, seq AS first_seq, event_ms AS first_ms, temperature AS first_temperature, c AS readings
FROM o WHERE rn = 1
"""

SENSOR_ACTIVITY_SESSIONS_SQL = f"""
WITH s AS (SELECT *, sum(CASE WHEN prev_ms IS NULL OR event_ms - prev_ms > 3600000 THEN 1 ELSE 0 END)
                     OVER ({_ORDER} ROWS UNBOUNDED PRECEDING) AS sid FROM {_LAGGED})
SELECT sensor_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM s GROUP BY sensor_id, sid
"""

JUMP_ALERTS_TOP_SENSORS_PER_SITE_SQL = f"""
WITH a AS (SELECT sensor_id, count(*) AS alerts FROM {_LAGGED} WHERE abs(temperature - prev_t) > 1.7
           GROUP BY sensor_id),
j AS (SELECT c.site, a.sensor_id, a.alerts FROM a LEFT JOIN {_CURRENT} c ON a.sensor_id = c.sensor_id),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY alerts DESC, sensor_id ASC) AS rk FROM j)
SELECT site, CAST(rk AS INTEGER) AS rank, sensor_id, alerts FROM r WHERE rk <= 3
"""

SENSOR_REGISTRY_LOOKUP_SQL = f"""
SELECT o.seq, o.sensor_id, o.temperature, c.sensor_id IS NOT NULL AS matched, c.site, c.model
FROM {_ONCE} o LEFT JOIN {_CURRENT} c ON o.sensor_id = c.sensor_id
"""

SENSOR_REGISTRY_JOIN_SQL = f"""
SELECT o.seq, o.sensor_id, o.temperature, r.site, r.model, r.updated_ms
FROM {_ONCE} o JOIN sensor_registry r ON o.sensor_id = r.sensor_id
"""

_GATE_READINGS = """(SELECT DISTINCT seq, sensor_id, event_ms, temperature FROM readings
  WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL)"""
_GATE_SWITCHES = "(SELECT DISTINCT * FROM gate_switches WHERE duration_ms IS NOT NULL)"
_GATE_OPEN = f"""EXISTS (SELECT 1 FROM {_GATE_SWITCHES} s WHERE s.sensor_id = r.sensor_id
  AND s.event_ms <= r.event_ms AND r.event_ms <= s.event_ms + s.duration_ms)"""

GATED_READINGS_SQL = f"SELECT r.seq, r.sensor_id, r.event_ms, r.temperature FROM {_GATE_READINGS} r WHERE {_GATE_OPEN}"

GATE_STATUS_SQL = f"""
SELECT 'reading' AS kind, r.seq, r.sensor_id, r.event_ms, {_GATE_OPEN} AS is_open FROM {_GATE_READINGS} r
UNION ALL
SELECT 'switch' AS kind, seq, sensor_id, event_ms, true AS is_open FROM {_GATE_SWITCHES}
"""


def _late_sql(advance: str, delay: int) -> str:
    return f"""
WITH a AS (SELECT DISTINCT seq, sensor_id, event_ms, arrived_at FROM readings WHERE event_ms IS NOT NULL),
w AS (SELECT *, max({advance}) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - {delay} AS wm FROM a)
SELECT seq, sensor_id, event_ms, wm AS watermark_ms, coalesce(event_ms < wm, false) AS is_late FROM w"""


LATE_READINGS_SQL = _late_sql("event_ms", 5000)
MARKER_WATERMARK_LATE_SQL = _late_sql("CASE WHEN sensor_id = 'sensor_1' THEN event_ms END", 60000)
LATE_RATE_BY_SENSOR_SQL = f"""
WITH l AS ({LATE_READINGS_SQL})
SELECT sensor_id, count(*) AS records, count(*) FILTER (WHERE is_late) AS late,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM l GROUP BY sensor_id
"""
SENSOR_INVENTORY_CHECK_SQL = """
WITH c AS (SELECT DISTINCT seq, sensor_id, event_ms FROM readings WHERE sensor_id IS NOT NULL),
     r AS (SELECT lower(trim(sensor_id, ' ')) AS sensor, count(*) AS readings, count(DISTINCT sensor_id) AS spellings, max(event_ms) AS last_ms FROM c GROUP BY 1),
     k AS (SELECT DISTINCT lower(trim(sensor_id, ' ')) AS known FROM sensor_registry)
SELECT coalesce(sensor, known) AS sensor, CASE WHEN sensor IS NULL THEN 'silent' WHEN known IS NULL THEN 'unregistered' ELSE 'active' END AS status,
       coalesce(readings, 0) AS readings, coalesce(spellings, 0) AS spellings, last_ms
FROM r FULL JOIN k ON sensor = known
"""
SENSOR_MINUTE_SERIES_SQL = """
WITH u AS (SELECT DISTINCT seq, sensor_id, event_ms, temperature FROM readings WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND temperature IS NOT NULL),
     m AS (SELECT DISTINCT sensor_id, (event_ms + 59999) // 60000 + k AS minute FROM u, range(61) r(k)),
     a AS (SELECT m.sensor_id, minute, max({'ms': event_ms, 'seq': seq, 't': temperature}) AS last
           FROM m JOIN u ON u.sensor_id = m.sensor_id AND event_ms <= minute * 60000 AND event_ms >= minute * 60000 - 3600000 GROUP BY ALL)
SELECT sensor_id, to_timestamp(minute * 60) AS minute, last.t AS temperature, minute * 60000 - last.ms AS age_ms FROM a
"""
