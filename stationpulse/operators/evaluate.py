"""Evaluating expensive per-row expressions exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) ``columns``, evaluated once per row even under later filters.

    Catalyst pushes a filter beneath the projection that defines the columns it
    tests, substituting the defining expression, so a filter on a parsed value
    would parse the text again (once per reference).  Producing the values as a
    one-element generated row stops that: a filter on a generated column stays
    above the generator.  The original column order is kept.
    """
    keep = [c for c in df.columns if c not in columns]
    generated = F.inline(F.array(F.struct(*[e.alias(n) for n, e in columns.items()])))
    out = df.select(*keep, generated)
    order = list(df.columns) + [c for c in columns if c not in df.columns]
    return out.select(*order)
