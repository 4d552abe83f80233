"""Streaming jobs: alerts, minute averages, humidity attention, baselines and more.

Every job takes a streaming DataFrame of landed rows (``batch_file``,
``landed_at`` and the six observation fields, as produced by
:func:`stationpulse.sources.ndjson.read_observations`), an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``.

Sinks are keyed by micro-batch id: append tables write ``batch=<id>/`` and
snapshot tables ``version=<id>/``, each write into a new attempt folder, so a
micro-batch replayed after a failure supersedes exactly its own output and
readers only see complete attempts (see :mod:`stationpulse.sources.results`).
Jobs that republish a full result take a ``writer``, which also removes replaced versions.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stationpulse.config import DEFAULT_THRESHOLDS, Thresholds
from stationpulse.functions.alerts import out_of_humidity_band
from stationpulse.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, minute_start, plus_seconds
from stationpulse.operators import aggregates as agg
from stationpulse.operators import alerts as al
from stationpulse.operators.observations import parse_event_time
from stationpulse.schema import ACCEPTED_POLLS, ENRICHED_COLUMNS, OBSERVATIONS
from stationpulse.sources.results import SnapshotWriter, append_batch, has_complete
from stationpulse.streaming.state import StateTable

QUERY_NAMES = {
    "critical": "CriticalTemperatures",
    "averages": "AverageReadings",
    "attention": "AttentionNeeded",
    "baselines": "StationBaseline",
}
#: Fewest partitions that the shuffles of a step start with; Spark merges the small ones. With more than
#: this, writing tasks would hold and sort their rows (``spark.shuffle.sort.bypassMergeThreshold``).
STEP_PARTITIONS = 200
_PLACE = StructType([StructField("o", TimestampType()), StructField("v", DoubleType())])
#: Partial sums of a window: sums and counts, and the earliest known latitude and longitude with their times.
WINDOW_SUMS = StructType([
    StructField("station_id", StringType()), StructField("window_start", TimestampType()),
    StructField("t_sum", DoubleType()), StructField("t_n", LongType()),
    StructField("h_sum", DoubleType()), StructField("h_n", LongType()),
    StructField("lat", _PLACE), StructField("lon", _PLACE),
])
#: Sums and counts of a station's readings in one hour.
PANES = StructType([
    StructField("station_id", StringType()), StructField("pane_start", TimestampType()),
    StructField("t_sum", DoubleType()), StructField("t_n", LongType()),
    StructField("h_sum", DoubleType()), StructField("h_n", LongType()),
])
#: Out-of-band humidity readings of a station at one position, and the time of the first.
ATTENTION_POSITIONS = StructType([
    StructField("station_id", StringType()), StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("critical_readings", LongType()), StructField("timestamp", TimestampType()),
])


def start_query(df: DataFrame, name: str, mode: str, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def critical_temperatures(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                          th: Thresholds = DEFAULT_THRESHOLDS) -> StreamingQuery:
    """Append each micro-batch's alerts to ``output`` (stateless filter and projection)."""
    alerts = al.critical_events(parse_event_time(landed), th)
    return start_query(alerts, QUERY_NAMES["critical"], "append",
                       lambda df, bid: append_batch(df, output, bid), checkpoint, trigger)


def _bound_task_share(spark: SparkSession) -> None:
    """Let tasks get more, not larger, as a job's state grows; ``spark`` is the streaming query's own copy of the session."""
    partitions = max(STEP_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")


def start_summing(df: DataFrame, name: str, state: StateTable, add: Callable[[DataFrame, DataFrame], DataFrame],
                  result: Callable[[DataFrame], DataFrame], writer: SnapshotWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a job that adds each step's rows to its ``state`` and republishes the ``result`` of the whole state.

    The state grows with the record, so it is a table in the checkpoint folder and takes no memory between steps.
    ``df`` should hold only the rows and columns that ``add`` needs: a step reads all that it holds.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _bound_task_share(spark)
        state.write(add(state.read(spark, batch_id), batch), batch_id)
        writer.publish(result(state.read(spark, batch_id + 1)), batch_id)

    return start_query(df, name, "append", sink, checkpoint, trigger)


def average_readings(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     writer: SnapshotWriter | None = None) -> StreamingQuery:
    """Keep per-station minute means up to date and republish the full table each step.

    No watermark: late rows revise their windows and no state is dropped.
    """
    readings = parse_event_time(landed).select(
        "station_id", "timestamp", "temperature", "humidity", "latitude", "longitude",
        minute_start(F.col("timestamp")).alias("window_start"))
    return start_summing(readings, QUERY_NAMES["averages"], StateTable(checkpoint, "minute_sums", WINDOW_SUMS, keep=2),
                         summed_windows, minute_means, writer or SnapshotWriter(output), checkpoint, trigger)


def attention_needed(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     writer: SnapshotWriter | None = None) -> StreamingQuery:
    """Running per-station count of out-of-band humidity readings, republished each step.

    The state is one row for each station and position, so readings are counted and not sorted.
    """
    readings = parse_event_time(landed).where(out_of_humidity_band(F.col("humidity"))).select(
        "station_id", "timestamp", "humidity", "latitude", "longitude")

    def add(known: DataFrame, batch: DataFrame) -> DataFrame:
        return known.unionByName(agg.attention_positions(batch)).groupBy("station_id", "latitude", "longitude").agg(
            F.sum("critical_readings").alias("critical_readings"), F.min("timestamp").alias("timestamp"))

    return start_summing(readings, QUERY_NAMES["attention"], StateTable(checkpoint, "positions", ATTENTION_POSITIONS, keep=2),
                         add, agg.attention_by_station, writer or SnapshotWriter(output), checkpoint, trigger)


def station_baseline(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     writer: SnapshotWriter | None = None) -> StreamingQuery:
    """Seven-day sliding means per station, one window per hour, republished each step.

    The state is the hourly panes (sums and counts per station-hour);
    each step expands the panes into their windows, so state grows with
    station-hours, not with windows.
    """
    readings = parse_event_time(landed).select("station_id", "timestamp", "temperature", "humidity")

    def add(known: DataFrame, batch: DataFrame) -> DataFrame:
        return known.unionByName(agg.panes(batch, agg.ONE_HOUR)).groupBy("station_id", "pane_start").agg(
            *[F.sum(c).alias(c) for c in ("t_sum", "t_n", "h_sum", "h_n")])

    return start_summing(readings, QUERY_NAMES["baselines"], StateTable(checkpoint, "panes", PANES, keep=2),
                         add, agg.sliding_baselines_from_panes, writer or SnapshotWriter(output), checkpoint, trigger)


def severity_counts(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                    writer: SnapshotWriter | None = None) -> StreamingQuery:
    """Running number of alerts of each severity, republished each step."""
    writer = writer or SnapshotWriter(output)
    counts = al.critical_events(parse_event_time(landed)).groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
    return start_query(counts, "SeverityCounts", "complete",
                       lambda df, bid: writer.publish(df, bid), checkpoint, trigger)


def snapshot_writers(output: str, keep: int = 2) -> dict[str, SnapshotWriter]:
    """Writers of the three results that :func:`start_pipeline` republishes whole, by their folder's name."""
    return {name: SnapshotWriter(os.path.join(output, name), keep) for name in ("avg", "humidity", "baselines")}


def start_pipeline(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                   writers: dict[str, SnapshotWriter] | None = None) -> dict[str, StreamingQuery]:
    """Start the four streaming jobs on the same landed files.

    ``writers`` (see :func:`snapshot_writers`) lets the caller remove the last replaced versions once
    the queries have stopped, so that each result is stored once.

    Each query keeps its own checkpoint and source offsets, so one can fail and
    be restarted without the others; use :func:`await_pipeline` to block until
    one fails or all stop.
    """
    writers = writers or snapshot_writers(output)

    def folders(name: str) -> tuple[str, str]:
        return os.path.join(output, name), os.path.join(checkpoint, name)

    return {
        "critical": critical_temperatures(landed, *folders("critical"), trigger),
        "averages": average_readings(landed, *folders("avg"), trigger, writers["avg"]),
        "attention": attention_needed(landed, *folders("humidity"), trigger, writers["humidity"]),
        "baselines": station_baseline(landed, *folders("baselines"), trigger, writers["baselines"]),
    }


def await_pipeline(queries: dict[str, StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Block until every query has stopped; if one fails, stop the others and raise its error."""
    while True:
        running = [q for q in queries.values() if q.isActive]
        failures = [q.exception() for q in queries.values() if not q.isActive and q.exception() is not None]
        if failures:
            for q in running:
                q.stop()
            raise failures[0]
        if not running:
            return
        time.sleep(poll_seconds)


# ---- order-dependent jobs: exact per-file semantics inside each micro-batch ----

_SCALAR_STATE = StructType([StructField("max_ts", TimestampType())])


def _file_watermarks(rows: DataFrame, prev_max, delay_micros: int) -> DataFrame:
    """Per landed file: the watermark left by all earlier files (in file-name order).

    ``rows`` is one micro-batch; the file list of a micro-batch is bounded by
    the trigger's file limit, so this table is small.
    """
    files = rows.groupBy("batch_file").agg(F.max("timestamp").alias("_fmax"))
    earlier = Window.orderBy("batch_file").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_fmax").over(earlier)
    if prev_max is not None:
        before = F.greatest(before, F.lit(prev_max))
    return files.select(
        "batch_file",
        F.when(before.isNotNull(), F.timestamp_micros(F.unix_micros(before) - F.lit(delay_micros))).alias("_wm"),
    )


def _prev_max(spark: SparkSession, state: StateTable, batch_id: int):
    rows = state.read(spark, batch_id).collect()
    return rows[0]["max_ts"] if rows else None


def summed_windows(open_windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Partial sums of every window of ``open_windows`` (such sums) and ``readings`` (with ``window_start``) together.

    Each reading stands for itself as a partial sum and is dealt out by window, so a task
    sorts its share of the windows and not a whole landed file.
    """
    def counted(c):
        return F.col(c).isNotNull().cast("long")

    def earliest(at, value):
        return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(at).alias("o"), F.col(value).alias("v"))))

    sums = ("t_sum", "t_n", "h_sum", "h_n")
    known = open_windows.select(
        "station_id", "window_start", *sums, F.col("lat.o").alias("lat_at"), F.col("lat.v").alias("latitude"),
        F.col("lon.o").alias("lon_at"), F.col("lon.v").alias("longitude"))
    single = readings.select(
        "station_id", "window_start", F.col("temperature").alias("t_sum"), counted("temperature").alias("t_n"),
        F.col("humidity").alias("h_sum"), counted("humidity").alias("h_n"),
        F.col("timestamp").alias("lat_at"), "latitude", F.col("timestamp").alias("lon_at"), "longitude")
    # Sorted by time first: numbers that mostly differ compare faster than station names that mostly agree.
    return known.unionByName(single).repartition("station_id", "window_start").groupBy("window_start", "station_id").agg(
        *[F.sum(c).alias(c) for c in sums], earliest("lat_at", "latitude").alias("lat"), earliest("lon_at", "longitude").alias("lon"),
    ).select(*[f.name for f in WINDOW_SUMS.fields])


def minute_means(sums: DataFrame) -> DataFrame:
    """Averages of minute windows from their partial sums (:data:`WINDOW_SUMS`)."""
    return sums.select(
        "station_id", F.col("lat.v").alias("latitude"), F.col("lon.v").alias("longitude"),
        F.try_divide(F.col("t_sum"), F.col("t_n").cast("double")).alias("avg_temperature"),
        F.try_divide(F.col("h_sum"), F.col("h_n").cast("double")).alias("avg_humidity"),
        "window_start", plus_seconds(F.col("window_start"), 60).alias("window_end"),
    )


def first_landings(readings: DataFrame) -> DataFrame:
    """One reading of each station and instant, from the earliest file.

    Readings are dealt out first, so a task sorts its share of the instants and not a whole landed file.
    """
    first = Window.partitionBy("station_id", "timestamp").orderBy("batch_file")
    return readings.repartition("station_id", "timestamp").withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")


def minute_averages_watermarked(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                                delay_seconds: int = 600) -> StreamingQuery:
    """Minute averages emitted once, when final, with state bounded by a watermark.

    The watermark after a landed file is the greatest event time seen so far
    minus ``delay_seconds``.  A row whose window ends at or before the watermark
    left by earlier files is ignored; a window is appended to ``output`` once
    its end is at or before the watermark.  Open windows are kept as partial
    sums in a versioned state table.
    """
    delay = delay_seconds * 1_000_000
    greatest = StateTable(checkpoint, "max_ts", _SCALAR_STATE)
    open_windows = StateTable(checkpoint, "open_windows", WINDOW_SUMS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max = _prev_max(spark, greatest, batch_id)
        wm = _file_watermarks(batch, prev_max, delay)
        start = F.window("timestamp", "1 minute").start
        rows = batch.join(F.broadcast(wm), "batch_file").withColumn("window_start", start)
        kept = rows.where(F.col("_wm").isNull() | (F.unix_micros(F.col("window_start")) + F.lit(MICROS_PER_MINUTE) > F.unix_micros(F.col("_wm"))))

        merged = summed_windows(open_windows.read(spark, batch_id), kept)
        new_max = batch.agg(F.max("timestamp")).first()[0]
        cur_max = max([x for x in (prev_max, new_max) if x is not None], default=None)
        if cur_max is None:
            final_cond = F.lit(False)
        else:
            wm_after = F.timestamp_micros(F.unix_micros(F.lit(cur_max)) - F.lit(delay))
            final_cond = F.unix_micros(F.col("window_start")) + F.lit(MICROS_PER_MINUTE) <= F.unix_micros(wm_after)
        merged = merged.withColumn("_final", final_cond)
        finished = minute_means(merged.where("_final"))
        append_batch(finished, output, batch_id)
        open_windows.write(merged.where(~F.col("_final")).drop("_final"), batch_id)
        greatest.write(spark.createDataFrame([(cur_max,)], _SCALAR_STATE), batch_id)

    return start_query(parse_event_time(landed), "MinuteAveragesWatermarked", "append", sink, checkpoint, trigger)


def dedup_readings(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                   delay_seconds: int = 3600) -> StreamingQuery:
    """Drop readings that a later poll landed again, keeping the first landing.

    A row is late, and dropped, when its time is more than ``delay_seconds``
    before the greatest time of all earlier files.  Of the rest, one row per
    (station, instant) is kept, from the earliest file holding it.  Seen keys
    are kept in a versioned state table and evicted once the watermark passes
    them (any later copy would be late).
    """
    delay = delay_seconds * 1_000_000
    greatest = StateTable(checkpoint, "max_ts", _SCALAR_STATE)
    seen_keys = StateTable(checkpoint, "seen", StructType([
        StructField("station_id", StringType()), StructField("timestamp", TimestampType())]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_max = _prev_max(spark, greatest, batch_id)
        wm = _file_watermarks(batch, prev_max, delay)
        rows = batch.join(F.broadcast(wm), "batch_file")
        on_time = rows.where(F.col("_wm").isNull() | (F.col("timestamp") >= F.col("_wm"))).drop("_wm")
        candidates = first_landings(on_time)
        seen = seen_keys.read(spark, batch_id)
        fresh = candidates.alias("c").join(
            seen.alias("s"),
            F.col("c.station_id").eqNullSafe(F.col("s.station_id")) & (F.col("c.timestamp") == F.col("s.timestamp")),
            "left_anti",
        )
        append_batch(fresh.select(*[f.name for f in OBSERVATIONS.fields]), output, batch_id)
        new_max = batch.agg(F.max("timestamp")).first()[0]
        cur_max = max([x for x in (prev_max, new_max) if x is not None], default=None)
        keys = seen.unionByName(fresh.select("station_id", "timestamp"))
        if cur_max is not None:
            keys = keys.where(F.unix_micros(F.col("timestamp")) >= F.unix_micros(F.lit(cur_max)) - F.lit(delay))
        seen_keys.write(keys, batch_id)
        greatest.write(spark.createDataFrame([(cur_max,)], _SCALAR_STATE), batch_id)

    return start_query(parse_event_time(landed), "DedupReadings", "append", sink, checkpoint, trigger)


def enriched_alerts(batch: DataFrame, contrib: DataFrame, state: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Alerts of ``batch`` with their baselines, from each file's sums by station-hour and the ``state`` before the batch."""
    # Station's greatest time through each file, carried over from the state.
    per_file = contrib.groupBy("station_id", "batch_file").agg(F.max("_fmax").alias("_fmax"))
    through = Window.partitionBy("station_id").orderBy("batch_file").rowsBetween(Window.unboundedPreceding, 0)
    per_file = per_file.join(state.select("station_id", F.col("max_ts").alias("_smax")), "station_id", "left").select(
        "station_id", "batch_file",
        F.greatest(F.max("_fmax").over(through), F.col("_smax")).alias("_max"),
    ).withColumn("hour", F.floor(F.unix_micros(F.col("_max")) / F.lit(MICROS_PER_HOUR)).cast("long"))
    # The alerts, each asking for the sums of one station-hour through its file.
    alerts = al.critical_events(batch, th, keep=("batch_file",))
    asks = alerts.where(F.col("station_id").isNotNull()).join(per_file, ["station_id", "batch_file"]).withColumn("_kind", F.lit(1))
    both = contrib.drop("_fmax").withColumn("_kind", F.lit(0)).unionByName(asks, allowMissingColumns=True)
    running = Window.partitionBy("station_id", "hour").orderBy("batch_file", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.sum(F.when(F.col("_kind") == 0, F.col(c))).over(running) for c in ("t_sum", "t_n", "h_sum", "h_n")}
    answered = both.select("*", *[v.alias(f"_c_{k}") for k, v in sums.items()]).where(F.col("_kind") == 1)
    base = state.select("station_id", "hour", *[F.col(c).alias(f"_b_{c}") for c in ("t_sum", "t_n", "h_sum", "h_n")])
    answered = answered.join(base, ["station_id", "hour"], "left")

    def total(c):
        return F.coalesce(F.col(f"_c_{c}"), F.lit(0)) + F.coalesce(F.col(f"_b_{c}"), F.lit(0))

    enriched = answered.select(
        "batch_file", *[c for c in ENRICHED_COLUMNS[:9]],
        F.try_divide(total("t_sum"), total("t_n").cast("double")).alias("avg_temperature_7d"),
        F.try_divide(total("h_sum"), total("h_n").cast("double")).alias("avg_humidity_7d"),
    )
    no_station = alerts.where(F.col("station_id").isNull()).select(
        "batch_file", *ENRICHED_COLUMNS[:9],
        F.lit(None).cast("double").alias("avg_temperature_7d"), F.lit(None).cast("double").alias("avg_humidity_7d"))
    out = enriched.unionByName(no_station).withColumns({
        "temp_vs_7d": F.col("temperature") - F.col("avg_temperature_7d"),
        "humidity_vs_7d": F.col("humidity") - F.col("avg_humidity_7d"),
    })
    return out.select("batch_file", *ENRICHED_COLUMNS)


def newest_hours(contrib: DataFrame, state: DataFrame) -> DataFrame:
    """Each station's greatest time and the sums of that hour, from ``state`` and the newer sums ``contrib``."""
    sums = ("t_sum", "t_n", "h_sum", "h_n")
    hours = contrib.withColumnRenamed("_fmax", "max_ts").drop("batch_file").unionByName(state).groupBy("station_id", "hour").agg(
        F.max("max_ts").alias("max_ts"), *[F.sum(c).alias(c) for c in sums])
    last = F.row_number().over(Window.partitionBy("station_id").orderBy(F.desc("hour")))
    return hours.withColumn("_r", last).where("_r = 1").select("station_id", "max_ts", "hour", *sums)


def alert_enrichment(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     th: Thresholds = DEFAULT_THRESHOLDS) -> StreamingQuery:
    """Enrich each alert with its station's latest-start baseline known at that moment.

    For an alert landed in file ``f`` the baseline window starts at the hour of
    the station's greatest time over files up to ``f`` and holds only that
    hour's readings so far.  The state is one row per station: its greatest
    time and the sums of its latest hour.  Within a micro-batch, files are
    replayed in name order with running windows per station and per
    station-hour.
    """
    schema = StructType([
        StructField("station_id", StringType()), StructField("max_ts", TimestampType()),
        StructField("hour", LongType()), StructField("t_sum", DoubleType()), StructField("t_n", LongType()),
        StructField("h_sum", DoubleType()), StructField("h_n", LongType()),
    ])
    latest_panes = StateTable(checkpoint, "latest_pane", schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = latest_panes.read(spark, batch_id)
        rows = batch.where(F.col("station_id").isNotNull()).withColumn(
            "hour", F.floor(F.unix_micros(F.col("timestamp")) / F.lit(MICROS_PER_HOUR)).cast("long"))
        # Contributions of each file to each station-hour.  Both results need them several times, so
        # the landed rows are parsed and summed once, and the sums kept on the executors' disks.
        contrib = rows.groupBy("station_id", "hour", "batch_file").agg(
            F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"),
            F.sum("humidity").alias("h_sum"), F.count("humidity").alias("h_n"), F.max("timestamp").alias("_fmax"),
        ).persist(StorageLevel.DISK_ONLY)
        try:
            append_batch(enriched_alerts(batch, contrib, state, th), output, batch_id)
            latest_panes.write(newest_hours(contrib, state), batch_id)
        finally:
            contrib.unpersist()

    return start_query(parse_event_time(landed), "AlertEnrichment", "append", sink, checkpoint, trigger)


ACCEPTED_SCHEMA = ACCEPTED_POLLS


def ingest_polls(polls: DataFrame, ids: DataFrame, landing: str, rejects: str, checkpoint: str,
                 trigger: dict | None = None, accepted_log: str | None = None) -> StreamingQuery:
    """Run the ingest job continuously over a stream of poll responses.

    Each micro-batch lands its accepted observations under
    ``landing/batch=<id>/attempt=<id>/`` (nothing for a batch with none) and its
    refused polls under ``rejects/batch=<id>/``.  A replayed batch lands nothing
    if its observations already landed completely (downstream file streams
    read every landed file), and its reject and audit rows go to a newer
    attempt that readers prefer, so no poll counts twice.  With ``accepted_log`` the accepted rows
    are also kept with their poll id, for audits.  The configured id list is
    read once, when the job starts.
    """
    from stationpulse.operators import ingest as ing

    ids = ids.cache()

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = ing.classify_polls(ing.select_stations(batch, ids)).drop("payload").cache()
        try:
            accepted = ing.accepted_observations(classified)
            # Landed files are read by other streams, which see every file: a
            # replayed batch that already landed completely is not landed again.
            if not has_complete(batch.sparkSession, landing, batch_id) and not accepted.isEmpty():
                (accepted.drop("poll_id").write.mode("errorifexists").option("ignoreNullFields", "false")
                 .json(os.path.join(landing, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")))
            if accepted_log:
                append_batch(accepted, accepted_log, batch_id)
            append_batch(ing.payload_rejects(classified), rejects, batch_id)
        finally:
            classified.unpersist()

    return start_query(polls, "IngestPolls", "append", sink, checkpoint, trigger)
