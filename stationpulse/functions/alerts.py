"""Threshold predicates, severity labels and the heat index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationpulse.config import (
    COLD_REASON,
    DEFAULT_THRESHOLDS,
    EXCESSIVE_HEAT,
    EXTREME_COLD_WARNING,
    HEAT_ADVISORY,
    HEAT_INDEX_TERMS,
    HEAT_REASON,
    WIND_CHILL_ALERT,
    Thresholds,
)


def is_critical(t: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Dangerously hot or cold: ``t >= heat OR t <= cold``; NULL never qualifies."""
    return (t >= F.lit(th.heat)) | (t <= F.lit(th.cold))


def is_heat(t: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return t >= F.lit(th.heat)


def alert_kind(t: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """'heat' for hot alerts, 'cold' otherwise (meant for alert rows)."""
    return F.when(is_heat(t, th), F.lit("heat")).otherwise(F.lit("cold"))


def severity(t: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """First match wins; the last branch is only right for alert rows."""
    return (
        F.when(t >= F.lit(th.excessive_heat), F.lit(EXCESSIVE_HEAT))
        .when(t >= F.lit(th.heat), F.lit(HEAT_ADVISORY))
        .when(t <= F.lit(th.extreme_cold), F.lit(EXTREME_COLD_WARNING))
        .otherwise(F.lit(WIND_CHILL_ALERT))
    )


def alert_reason(t: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return F.when(t >= F.lit(th.heat), F.lit(HEAT_REASON)).otherwise(F.lit(COLD_REASON))


def heat_index_polynomial(t: Column, h: Column) -> Column:
    """The nine-term Celsius heat-index polynomial, summed term by term."""

    def term(coef: float, pt: int, ph: int) -> Column:
        out = F.lit(coef)
        for _ in range(pt):
            out = out * t
        for _ in range(ph):
            out = out * h
        return out

    return reduce(lambda acc, c: acc + c, (term(*x) for x in HEAT_INDEX_TERMS))


def heat_index_c(t: Column, h: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Heat index where defined (``t >= 27 AND h >= 40``), else NULL.

    No upper bound and no humidity adjustment are applied.
    """
    defined = (t >= F.lit(th.heat_index_min_temperature)) & (h >= F.lit(th.heat_index_min_humidity))
    return F.when(defined, heat_index_polynomial(t, h))


def out_of_humidity_band(h: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Humidity strictly outside the band; 45 and 75 are in band; NULL is not."""
    return (h < F.lit(th.humidity_low)) | (h > F.lit(th.humidity_high))
