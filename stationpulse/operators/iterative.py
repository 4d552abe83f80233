"""Operators that iterate to a fixed point: sigma clipping and connected components.

Each pass is one distributed job over a compact table (a per-station value
histogram, or a node/edge list); lineage is cut after every pass with a
reliable checkpoint to the session's checkpoint directory, so a lost executor
never replays earlier passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.config import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sigma_clipped_baselines(obs: DataFrame, k: float = 3.0) -> DataFrame:
    """Per-station mean and spread after repeatedly dropping values beyond ``k`` sd.

    Each pass takes the population mean and standard deviation of the current
    set and drops every value with ``|value - mean| > k * sd``; a station stops
    when a pass drops nothing, and the loop ends when all have stopped.  The
    kept set is always an interval of values, so a pass only carries each
    station's bounds: it aggregates the histogram of (station, value, count)
    with map-side combining and never gathers a station's values in one task.
    """
    hist = _cut(
        obs.where(F.col("temperature").isNotNull())
        .groupBy("station_id", F.col("temperature").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    bounds = _cut(hist.groupBy("station_id").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("c").alias("total"),
        F.sum("c").alias("n"), F.lit(0).alias("iterations"), F.lit(True).alias("open")))

    def within(b: DataFrame) -> DataFrame:
        return hist.join(b, F.equal_null(hist["station_id"], b["station_id"])).drop(hist["station_id"]).where(
            F.col("v").between(F.col("lo"), F.col("hi")))

    state = ["station_id", "lo", "hi", "total", "n", "iterations"]
    while not bounds.where("open").isEmpty():
        mean = within(bounds.where("open")).groupBy(*state).agg(
            (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean"))
        spread = within(mean).groupBy(*state, "mean").agg(F.sqrt(
            F.sum(F.col("c") * (F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean"))) / F.sum("c")).alias("sd"))
        keep = F.abs(F.col("v") - F.col("mean")) <= F.lit(k) * F.col("sd")
        clipped = within(spread).groupBy("station_id", "total", "iterations", F.col("n").alias("before")).agg(
            F.min(F.when(keep, F.col("v"))).alias("lo"), F.max(F.when(keep, F.col("v"))).alias("hi"),
            F.sum(F.when(keep, F.col("c"))).alias("n"))
        drops = F.col("n") < F.col("before")
        bounds = _cut(bounds.where("not open").unionByName(clipped.select(
            "station_id", "lo", "hi", "total", "n",
            (F.col("iterations") + drops.cast("int")).alias("iterations"), drops.alias("open"))))
    kept = within(bounds).groupBy(*state).agg((F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean_temperature"))
    dev = F.col("v") - F.col("mean_temperature")
    return within(kept).groupBy(*state, "mean_temperature").agg(
        F.sqrt(F.sum(F.col("c") * dev * dev) / F.sum("c")).alias("sd_temperature")
    ).select("station_id", "mean_temperature", "sd_temperature", F.col("n").alias("kept"),
             (F.col("total") - F.col("n")).alias("removed"), F.col("iterations").cast("int").alias("iterations"))


def connected_components(edges: DataFrame, keys: list[str] = []) -> DataFrame:
    """Label every node that has an edge with the smallest node id of its component.

    ``edges`` has ``keys + ["src", "dst"]`` in either direction; components
    never cross ``keys`` (such as an hour).  Returns ``keys + ["node",
    "label"]``.  Each pass turns the graph into flatter stars: every node first
    hands its larger neighbours to its smallest one, then its smaller ones.
    Chains shorten by a factor each pass, so the passes grow with the logarithm
    of the longest chain, and the loop ends only when a pass changes nothing.
    """
    def distinct(df: DataFrame) -> DataFrame:
        return df.where(F.col("u") != F.col("v")).select(*keys, "u", "v").distinct()

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*keys, "u", "v"))).first()

    links = _cut(edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    before = state(links)
    while True:
        both = links.unionByName(links.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(*keys, "u").agg(F.min(F.least("u", "v")).alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, keys + ["u"])
        stars = distinct(larger.select(*keys, F.col("v").alias("u"), F.col("m").alias("v")))
        least = stars.groupBy(*keys, "u").agg(F.min("v").alias("m"))
        smaller = stars.join(least, keys + ["u"]).select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
        links = _cut(distinct(smaller.unionByName(least.withColumnRenamed("m", "v"))))
        after = state(links)
        if tuple(after) == tuple(before):
            break
        before = after
    roots = links.select(*keys, F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return links.select(*keys, F.col("u").alias("node"), F.col("v").alias("label")).unionByName(roots)
