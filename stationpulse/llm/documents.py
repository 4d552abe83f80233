"""Documents whose rows repeat or have no id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of those with the same ``doc_id`` and ``text``; rows without a ``doc_id`` all stay.

    Only the ids are counted first, so that texts are not shuffled when no id repeats.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
