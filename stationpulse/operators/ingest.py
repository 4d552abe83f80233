"""Ingest: configured stations, GeoJSON flatten and validation, landed-line parsing.

Poll bodies are parsed once into VARIANT and read by path, so a 20 KB body is
not re-parsed per field.  Every step is a projection or a filter (plus one
semi-join against the small configured-station list), so the ingest job needs
no shuffle of the poll bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import payloads as P
from stationpulse.functions.stations import station_ids
from stationpulse.functions.time import parse_instant
from stationpulse.operators.evaluate import with_computed
from stationpulse.schema import OBSERVATION_FIELDS

FETCH_FAILED = "fetch_failed"
BAD_BODY = "bad_body"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"


def configured_stations(lists: DataFrame) -> DataFrame:
    """One row per distinct (list_name, station_id) with its first 1-based position."""
    return (
        lists.select("list_name", F.posexplode(station_ids(F.col("stations"))).alias("pos", "station_id"))
        .groupBy("list_name", "station_id")
        .agg((F.min("pos") + 1).cast("int").alias("position"))
    )


def station_list(lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct configured ids of one list."""
    return (
        configured_stations(lists.where(F.col("list_name") == F.lit(list_name)))
        .select("station_id")
    )


def select_stations(df: DataFrame, ids: DataFrame, column: str = "station_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a configured id exactly (a left semi-join).

    Repeated ids in the list never repeat rows.  The id list is a configuration
    table; Spark broadcasts it when its measured size is small.
    """
    return df.join(ids.withColumnRenamed("station_id", column), on=column, how="left_semi").select(*df.columns)


def parsed_bodies(polls: DataFrame) -> DataFrame:
    """Polls with their body parsed as ``_v`` (null unless it is one whole JSON value) and ``_is_object``."""
    # The parser ignores what follows a value; within a list, anything but the closing 0 shows.
    listed = polls.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(",0]"))))
    whole = (P.json_text(P.node(F.col("_list"), "$[1]")) == "0") & P.node(F.col("_list"), "$[2]").isNull()
    parsed = listed.withColumn("_v", F.when(whole, P.node(F.col("_list"), "$[0]"))).drop("_list")
    return parsed.withColumn("_is_object", F.col("payload").rlike(r"^\s*\{") & F.col("_v").isNotNull())


def _with_nodes(polls: DataFrame) -> DataFrame:
    return parsed_bodies(polls).select(
        "*",
        P.node(F.col("_v"), "$.properties.temperature.value").alias("_t"),
        P.node(F.col("_v"), "$.properties.temperature.unitCode").alias("_unit"),
        P.node(F.col("_v"), "$.properties.relativeHumidity.value").alias("_h"),
        P.node(F.col("_v"), "$.properties.timestamp").alias("_ts"),
        P.node(F.col("_v"), "$.geometry.coordinates").alias("_coords"),
    ).withColumns({
        "_c0": P.node(F.col("_coords"), "$[0]"),
        "_c1": P.node(F.col("_coords"), "$[1]"),
    })


def _reject_reason() -> Column:
    t, h = P.measurement(F.col("_t")), P.measurement(F.col("_h"))
    coords = F.col("_coords")
    bad_coords = (
        (coords.isNotNull() & F.is_variant_null(coords))
        | (coords.isNotNull() & ~F.is_variant_null(coords) & ~P.json_text(coords).startswith("["))
        | P.is_bad_coordinate(F.col("_c0"))
        | P.is_bad_coordinate(F.col("_c1"))
    )
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(FETCH_FAILED))
        .when(F.col("payload").isNull() | ~F.col("_is_object"), F.lit(BAD_BODY))
        .when(P.is_missing(F.col("_t")) | P.is_missing(F.col("_h")) | P.is_missing(F.col("_ts")),
              F.lit(MISSING_FIELD))
        .when(~P.is_finite(t) | ~P.is_finite(h) | bad_coords, F.lit(BAD_VALUE))
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """Poll rows with ``reason`` (NULL when valid) and the six observation fields.

    Each body is parsed once, however the result is filtered afterwards.
    """
    fields = {
        "reason": _reject_reason(),
        "temperature": P.measurement(F.col("_t")),
        "humidity": P.measurement(F.col("_h")),
        "timestamp": F.variant_get(F.col("_ts"), "$", "string"),
        "latitude": P.coordinate(F.col("_c1")),
        "longitude": P.coordinate(F.col("_c0")),
    }
    return with_computed(_with_nodes(polls), fields).select(*polls.columns, *fields)


def accepted_observations(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "poll_id", "station_id", "temperature", "humidity", "timestamp", "latitude", "longitude"
    )


def payload_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("poll_id", "station_id", "polled_at", "reason")


def flatten_payloads(polls: DataFrame) -> DataFrame:
    """Observation fields of every successful JSON-object response, unjudged."""
    fields = {
        "_object": F.col("_is_object"),
        "temperature": P.measurement(F.col("_t")),
        "temperature_unit": P.string_value(F.col("_unit")),
        "humidity": P.measurement(F.col("_h")),
        "timestamp": P.string_value(F.col("_ts")),
        "latitude": P.coordinate(F.col("_c1")),
        "longitude": P.coordinate(F.col("_c0")),
    }
    n = with_computed(_with_nodes(polls.where(F.col("http_status") == 200)), fields)
    return n.where("_object").select("poll_id", "station_id", *[c for c in fields if c != "_object"])


def poll_failure_rates(classified: DataFrame) -> DataFrame:
    status = F.col("http_status")
    return (
        classified.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count(F.when(status.isNull() | (status != 200), F.lit(1))).alias("fetch_failures"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
        )
        .withColumn("accepted", F.col("polls") - F.col("rejected"))
        .withColumn("failure_rate", F.col("rejected") / F.col("polls").cast("double"))
    )


# ---- landed NDJSON lines -------------------------------------------------------

def _stripped(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def is_blank_line(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def _without_bare_nan(line: Column) -> Column:
    """The line with 0 in place of the number tokens NaN and Infinity; texts stay as they are."""
    token = r'\G((?:[^"NI-]++|-(?!I)|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|-?Infinity)'
    return F.when(line.rlike("NaN|Infinity"), F.regexp_replace(line, token, "$10")).otherwise(line)


def is_json_object_line(line: Column) -> Column:
    """The line, ignoring surrounding white space, is one complete JSON object.

    Bare ``NaN``/``Infinity`` number tokens are accepted, as the JSON reader does.
    """
    s = _stripped(line)
    # The reader ignores what follows a value; within a list, anything but the closing number shows.
    end = F.length(s).cast("string")
    listed = F.from_json(F.concat(F.lit("["), s, F.lit(","), end, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return s.startswith("{") & F.coalesce((F.size(listed) == 2) & (F.get(listed, F.lit(1)) == end), F.lit(False))


def parse_landed_line(line: Column):
    """The six observation fields of a line read with the fixed schema.

    A value of the wrong JSON kind gives NULL.  The reader takes the text "NaN"
    for a number and any value for a text, so the kinds come from a second look.
    """
    o = F.from_json(line, OBSERVATION_FIELDS)
    numbers = ("temperature", "humidity", "latitude", "longitude")
    kinds = F.from_json(_without_bare_nan(line), "station_id variant, " + ", ".join(f"{c} double" for c in numbers),
                        {"allowNonNumericNumbers": "false"})
    return {
        "station_id": F.when(P.is_string(kinds["station_id"]), o["station_id"]),
        "timestamp": o["timestamp"],
        **{c: F.when(kinds[c].isNotNull(), o[c]) for c in numbers},
    }


def classify_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with their parsed fields and a ``status``.

    status is 'blank', 'malformed', 'bad_time' or 'kept'.
    """
    line = F.col("line")
    parsed = with_computed(lines, {"_o": F.struct(*[v.alias(k) for k, v in parse_landed_line(line).items()])})
    parsed = with_computed(parsed, {"_ts": parse_instant(F.col("_o.timestamp"))})
    status = (
        F.when(is_blank_line(line), F.lit("blank"))
        .when(~is_json_object_line(line), F.lit("malformed"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("kept"))
    )
    return with_computed(parsed, {"status": status}).select(
        "batch_file", "line_no",
        F.col("_o.station_id").alias("station_id"),
        F.col("_o.temperature").alias("temperature"),
        F.col("_o.humidity").alias("humidity"),
        F.col("_ts").alias("timestamp"),
        F.col("_o.latitude").alias("latitude"),
        F.col("_o.longitude").alias("longitude"),
        "status",
    )


def read_landed_observations(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("status") == "kept").drop("status")


def landing_file_audit(lines: DataFrame) -> DataFrame:
    s = F.col("status")

    def n(v: str):
        return F.count(F.when(s == F.lit(v), F.lit(1)))

    return classify_lines(lines).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("lines"),
        n("blank").alias("blank_lines"),
        n("malformed").alias("malformed_lines"),
        n("bad_time").alias("bad_time_lines"),
        n("kept").alias("kept_rows"),
    )
