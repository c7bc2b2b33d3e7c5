"""Structured Streaming pipelines over reading files that land in a folder.

Readings arrive as Parquet files in receipt order. Every pipeline keeps its progress in a
checkpoint folder so a stopped query resumes from the last committed batch, and every sink is
either Spark's exactly-once file sink or a ``foreachBatch`` writer with one partition per batch,
which a replayed batch replaces.

The tables use zone-free timestamps; watermarks need instants, so :func:`instant` maps the
zone-free clock onto UTC instants, which keeps windows and delays independent of the session
time zone. A watermark starts at the Unix epoch, so an event before 1970 would count as late
from the first batch; the event clock is therefore shifted so that 0001-01-01 falls on the epoch.
Shifting by whole days changes neither delays nor hour-aligned windows.

A reading dated after its receipt would move the watermark ahead and make others late. Such readings
are kept apart and join the result at its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoframe.functions.calendar import clock_seconds, date_seconds_micros, ntz_epoch_micros
from meteoframe.functions.numeric import exact_sum
from meteoframe.plans.curation import merge_readings
from meteoframe.sources.lasting import BATCH, replace_partitions, rows_so_far

EPOCH_NTZ = "1970-01-01 00:00:00"
# Days from 0001-01-01 to 1970-01-01 (proleptic Gregorian calendar).
CLOCK_SHIFT_DAYS = 719162
CLOCK_SHIFT_MICROS = CLOCK_SHIFT_DAYS * 86400 * 1_000_000
ON_TIME_DAYS = 3
WATERMARK_DELAY = "2 days"


def instant(ntz: Column) -> Column:
    """Event-clock instant of a zone-free timestamp (its UTC reading, shifted by whole days)."""
    return F.timestamp_micros(ntz_epoch_micros(ntz) + F.lit(CLOCK_SHIFT_MICROS))


def date_instant(date_col: Column) -> Column:
    """Event-clock instant of midnight starting a date."""
    return F.timestamp_seconds((F.unix_date(date_col).cast("long") + F.lit(CLOCK_SHIFT_DAYS)) * 86400)


def instant_date(ts: Column) -> Column:
    """Inverse of :func:`date_instant`."""
    return F.date_from_unix_date((F.unix_seconds(ts) / 86400 - F.lit(CLOCK_SHIFT_DAYS)).cast("int"))


def event_clock_ntz(ts: Column) -> Column:
    """Inverse of :func:`instant`."""
    micros = F.unix_micros(ts) - F.lit(CLOCK_SHIFT_MICROS)
    return F.to_timestamp_ntz(F.lit(EPOCH_NTZ)) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / 1e6).cast("decimal(18,6)"))


def reading_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """Readings from Parquet files arriving in ``landing_dir``, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def on_time(readings: DataFrame, days: int = ON_TIME_DAYS) -> Column:
    """Received before midnight ``days`` days after the observation day."""
    deadline = F.to_timestamp_ntz(F.date_format(F.date_add("obs_date", days), "yyyy-MM-dd"))
    return F.col("received_at") < deadline


# Daily extremes -----------------------------------------------------------------------------


def dated_ahead(readings: DataFrame) -> Column:
    """Dated after the day of receipt."""
    return F.col("obs_date") > F.to_date("received_at")


def _extremes(readings: DataFrame, *keys: str | Column) -> DataFrame:
    return readings.groupBy(*keys).agg(F.min("air_temp").alias("min_value"), F.max("air_temp").alias("max_value"), F.count(F.lit(1)).alias("n_rows"))


def start_daily_extremes(stream: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Daily min/max per station from on-time rows, and side tables of late rows and of rows dated ahead.

    The aggregation carries a 2-day watermark on the observation day: a day is appended to
    ``out_dir/days`` once the watermark passes it, and its state is dropped. Late rows (received
    on or after obs_date + 3 days) go to ``out_dir/aside/why=late``, those dated after their receipt to ``why=ahead``.
    """
    timely, ahead = on_time(stream), dated_ahead(stream)
    watched = (
        stream.where(timely & ~ahead & F.col("air_temp").isNotNull())
        .withColumn("obs_ts", date_instant(F.col("obs_date")))
        .withWatermark("obs_ts", WATERMARK_DELAY)
    )
    days = _extremes(watched, "station", F.window("obs_ts", "1 day").alias("day")).select(  # closes two days after the day's end
        "station", instant_date(F.col("day.start")).alias("obs_date"), "min_value", "max_value", "n_rows"
    )
    aside = stream.where(~timely | ahead).withColumn("why", F.when(ahead, "ahead").otherwise("late"))
    days_sink = days.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/days")
    aside_sink = aside.writeStream.format("parquet").outputMode("append").partitionBy("why").option("path", f"{out_dir}/aside")
    return [_run(days_sink, f"{out_dir}/_checkpoints/days", available_now), _run(aside_sink, f"{out_dir}/_checkpoints/aside", available_now)]


def last_watermark_date(query: StreamingQuery) -> dt.date | None:
    """The observation day of the watermark the query's last batch evaluated (None before any)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    shifted = dt.datetime.strptime(mark[:10], "%Y-%m-%d").date()
    return dt.date.fromordinal(max(1, (shifted - dt.date(1970, 1, 1)).days + 1))


def final_daily_extremes(spark: SparkSession, readings: DataFrame, out_dir: str, watermark_day: dt.date | None) -> DataFrame:
    """Days appended by the stream, the days still held in state when the input ended, and the rows dated ahead.

    Days at or after the last evaluated watermark were not yet final, so they are computed from
    the on-time rows of those days only (the date filter reaches the Parquet scan); the anti join
    keeps a day from being counted twice.
    """
    appended = spark.read.parquet(f"{out_dir}/days")
    usable = F.col("air_temp").isNotNull()
    recent = readings.where(on_time(readings) & ~dated_ahead(readings) & usable)
    if watermark_day is not None:
        recent = recent.where(F.col("obs_date") >= F.date_sub(F.lit(watermark_day), 1))
    still_open = _extremes(recent, "station", "obs_date").join(appended.select("station", "obs_date"), ["station", "obs_date"], "left_anti")
    aside = rows_so_far(spark, f"{out_dir}/aside", f"{_ddl(readings)}, why string")
    ahead = _extremes(aside.where((F.col("why") == "ahead") & usable), "station", "obs_date")
    parts = appended.unionByName(still_open).unionByName(ahead)
    return parts.groupBy("station", "obs_date").agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("n_rows").alias("n_rows")
    )


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)


# Rain events --------------------------------------------------------------------------------

#: Rain readings of one event lie at most so far apart.
EVENT_GAP = "6 hours"
RAIN_SHARED = ["n_readings", "total_mm", "peak_mm"]


def rain_readings(readings: DataFrame) -> DataFrame:
    """On-time readings with rain: ``station``, ``at``, ``precip_mm`` and whether they are dated ``ahead`` of their receipt.

    ``at`` is the observation's instant on the event clock. On time means received at most two days later.
    """
    seconds = clock_seconds("obs_time")
    at = F.timestamp_micros(date_seconds_micros("obs_date", seconds) + F.lit(CLOCK_SHIFT_MICROS))
    timed = readings.where(seconds.isNotNull() & (F.col("precip_mm") > 0)).withColumns({"at": at, "_received": instant(F.col("received_at"))})
    timely = timed.where(F.col("_received") <= F.col("at") + F.expr(f"INTERVAL {WATERMARK_DELAY}"))
    return timely.select("station", "at", "precip_mm", (F.col("at") > F.col("_received")).alias("ahead"))


def _rain_sums() -> list[Column]:
    return [
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n_readings"),
        exact_sum(F.col("precip_mm")).alias("total_mm"), F.max("precip_mm").alias("peak_mm"),
    ]


def start_rain_events(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Appends each station's rain events to ``out_dir/events`` once no reading can join them any more."""
    # Spark ends a session right before its gap has passed, while a reading exactly that much later still belongs to it.
    session = F.session_window("at", f"{EVENT_GAP} 1 microsecond")
    rain = rain_readings(stream).where(~F.col("ahead")).withWatermark("at", WATERMARK_DELAY)
    events = rain.groupBy("station", session).agg(*_rain_sums()).select("station", "first", "last", *RAIN_SHARED)
    return _run(events.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/events"), f"{out_dir}/_checkpoints/events", available_now)


def current_rain_events(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """All rain events so far: those that the stream closed, and those still open, from the readings after them.

    A station's events close in order, so its open ones consist of the readings after the last closed one. Readings dated
    ahead of their receipt come in here, and may join events into one.
    """
    closed = rows_so_far(spark, f"{out_dir}/events", "station string, first timestamp, last timestamp, n_readings long, total_mm double, peak_mm double")
    until = closed.groupBy("station").agg(F.max("last").alias("until"))
    rain = rain_readings(readings).join(until, "station", "left")
    still_open = rain.where(F.col("ahead") | F.col("until").isNull() | (F.col("at") > F.col("until")))
    parts = closed.unionByName(still_open.groupBy("station", "at").agg(*_rain_sums()).drop("at"))
    # From here on there is one row per closed event or recent instant of a station.
    before = Window.partitionBy("station").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + F.expr(f"INTERVAL {EVENT_GAP}"), 0).otherwise(1)
    numbered = parts.withColumn("starts", starts).withColumn("event", F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station", "event").agg(
        event_clock_ntz(F.min("first")).alias("event_start"), event_clock_ntz(F.max("last")).alias("event_end"),
        F.sum("n_readings").alias("n_readings"), exact_sum(F.col("total_mm")).alias("total_mm"), F.max("peak_mm").alias("peak_mm"),
    ).drop("event")


# De-duplication -----------------------------------------------------------------------------


def start_dedup(stream: DataFrame, out_dir: str, available_now: bool = True, delay: str = "1 day") -> StreamingQuery:
    """Pass each distinct row once. Exact repeats share ``received_at``, so state per row is
    dropped once the watermark on ``received_at`` has passed it."""
    keyed = stream.withColumn("_arrival", instant(F.col("received_at"))).withWatermark("_arrival", delay)
    unique = keyed.dropDuplicates([*stream.columns, "_arrival"]).drop("_arrival")
    return _run(unique.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/rows"), f"{out_dir}/_checkpoints/rows", available_now)


# Hourly arrival counts ----------------------------------------------------------------------


def start_hourly_arrivals(streams: dict[str, DataFrame], out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Rows and distinct stations per kind and hour of arrival.

    One-hour tumbling windows on arrival time; each micro-batch emits the windows it changed
    (update mode) into its own partition, and :func:`final_hourly_arrivals` keeps the latest version.
    """
    # Each feed carries its own watermark; after the union Spark follows the slowest feed.
    frames = [
        s.select(F.lit(kind).alias("kind"), "station", instant(F.col("received_at")).alias("_arrival")).withWatermark("_arrival", "1 hour")
        for kind, s in streams.items()
    ]
    both = frames[0]
    for frame in frames[1:]:
        both = both.unionByName(frame)
    counts = (
        both.groupBy("kind", F.window("_arrival", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.size(F.collect_set("station")).cast("long").alias("n_stations"))
        .select("kind", F.col("w.start").alias("window_ts"), "n_rows", "n_stations")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn(BATCH, F.lit(batch_id)), f"{out_dir}/updates", BATCH)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, f"{out_dir}/_checkpoints/updates", available_now)


def final_hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest emitted version of every (kind, window)."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = Window.partitionBy("kind", "window_ts").orderBy(F.desc(BATCH))
    return (
        updates.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select("kind", event_clock_ntz(F.col("window_ts")).alias("window_start"), "n_rows", "n_stations")
    )


# Curated upsert -----------------------------------------------------------------------------


def start_curated_upsert(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the curated table at ``out_dir/table``.

    A batch that is replayed after a restart replaces itself. The table is read with ``plans.curation.curated_table`` and
    equals the batch curation of the whole input.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_readings(batch, f"{out_dir}/table", str(batch_id))

    return _run(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoints/table", available_now)
