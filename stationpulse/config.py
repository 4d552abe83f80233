"""Thresholds, constants and session-level settings shared by all operators."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Alert and band thresholds, in degrees Celsius and percent.

    The defaults follow the advisory limits used by the alert stream:
    heat advisory at 32 °C, excessive heat at 40 °C, wind chill alert at
    -12 °C, extreme cold warning at -18 °C; the heat index is defined from
    27 °C and 40 % humidity; humidity outside 45-75 % needs attention; the map
    colour scale spans -20 to 45 °C.
    """

    heat: float = 32.0
    excessive_heat: float = 40.0
    cold: float = -12.0
    extreme_cold: float = -18.0
    heat_index_min_temperature: float = 27.0
    heat_index_min_humidity: float = 40.0
    humidity_low: float = 45.0
    humidity_high: float = 75.0
    color_low: float = -20.0
    color_high: float = 45.0


DEFAULT_THRESHOLDS = Thresholds()

# Alert labels, in the order severity is decided.
EXCESSIVE_HEAT = "Excessive Heat"
HEAT_ADVISORY = "Heat Advisory"
EXTREME_COLD_WARNING = "Extreme Cold Warning"
WIND_CHILL_ALERT = "Wind Chill Alert"
#: Alert level of a station whose current reading is no alert.
NORMAL = "Normal"
SEVERITIES = (EXCESSIVE_HEAT, HEAT_ADVISORY, EXTREME_COLD_WARNING, WIND_CHILL_ALERT)

# Alert reasons; the minus sign is an ASCII hyphen-minus.
HEAT_REASON = "Heat advisory threshold (≥32°C)"
COLD_REASON = "Wind chill threshold (≤-12°C)"

# Celsius form of the Rothfusz heat-index regression, as (coefficient, power of
# temperature, power of humidity), summed in this order:
# -8.784695 + 1.61139411 T + 2.338549 H - 0.14611605 T H - 0.012308094 T^2
# - 0.016424828 H^2 + 0.002211732 T^2 H + 0.00072546 T H^2 - 0.000003582 T^2 H^2
HEAT_INDEX_TERMS = (
    (-8.784695, 0, 0),
    (1.61139411, 1, 0),
    (2.338549, 0, 1),
    (-0.14611605, 1, 1),
    (-0.012308094, 2, 0),
    (-0.016424828, 0, 2),
    (0.002211732, 2, 1),
    (0.00072546, 1, 2),
    (-0.000003582, 2, 2),
)

EARTH_RADIUS_KM = 6371.0

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _base_dir(spark: SparkSession) -> str:
    """The shared checkpoint location, or a folder of the warehouse when none is configured."""
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if base:
        return base
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    The location comes from the session setting ``spark.checkpoint.dir``; when
    that is unset, a folder of the warehouse (``spark.sql.warehouse.dir``) is
    used, which all executors share too.  The location is also registered as
    the checkpoint directory, so ``DataFrame.checkpoint()`` works.  Each call
    returns a new, unique sub-folder path (not yet created).
    """
    ensure_checkpoint_dir(spark)
    return "/".join([_base_dir(spark).rstrip("/"), *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the checkpoint location with the SparkContext if it is not yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_base_dir(spark))
