"""How far the word use of a language's sources lies apart, and which terms set a source off.

Every partition folds its whole documents into stripes: for each term of a language, the
number of documents and of occurrences by source.  Full stripes are handed on early, so
memory stays bounded, and stripes of the same term are merged by key.  Terms in at least
``MIN_DOCUMENTS`` documents of their language stay.

A term's smoothed share in a group of documents, in billionths, is
``1 + floor(10^9 * (count + 1) / (N + V))`` with the group's ``N`` occurrences of the ``V``
terms that the language keeps.  The divergence of share ``p`` from share ``q`` is
``floor((p - q)^2 / q)``, summed over terms between two sources, or taken for a single term
between a source and its whole language.  All of it is exact integer arithmetic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.sources.tables import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE_STEPS = 3  # 10^9, a factor of a thousand at a time
#: Entries (one source of one term) that a partition holds before it hands its stripes on.
HELD_ENTRIES = 400_000
#: Terms compared in one group, so that a large language is shared out over many tasks.
TERMS_PER_BLOCK = 20_000
PIECE = 1 << 20
#: Letters and all bytes of other scripts stay, A-Z in lower case; everything else parts terms.
_PARTS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_STRIPES = "lang string, term binary, source string, documents long, occurrences long"
_ENTRIES = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("source", pa.string()),
                      ("documents", pa.int64()), ("occurrences", pa.int64())])
_RESULT = "lang string, source string, part string, item binary, value long"


def term_counts(text: bytes | None) -> Counter[bytes]:
    """Occurrences of each term of a UTF-8 text; a very long text is read piece by piece."""
    found: Counter[bytes] = Counter()
    data = (text or b"").translate(_PARTS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        found.update(data[start:end].split())
        start = end
    return found


def _entries(stripes: dict[str, dict[bytes, dict[str, list[int]]]]) -> Iterator[pa.RecordBatch]:
    rows = [(lang, term, source, documents, occurrences) for lang, terms in stripes.items()
            for term, stripe in terms.items() for source, (documents, occurrences) in stripe.items()]
    for at in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows[at : at + 50_000], strict=True), _ENTRIES, strict=True)],
            schema=_ENTRIES)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: dict[str, dict[bytes, dict[str, list[int]]]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            terms = stripes.setdefault(lang, {})
            for term, n in term_counts(text).items():
                stripe = terms.get(term)
                if stripe is None:
                    stripe = terms[term] = {}
                entry = stripe.get(source)
                if entry is None:
                    stripe[source] = [1, n]
                    held += 1
                else:
                    entry[0] += 1
                    entry[1] += n
            if held >= HELD_ENTRIES:
                yield from _entries(stripes)
                stripes, held = {}, 0
    yield from _entries(stripes)


def term_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per language and kept term, with its ``sources`` and their ``counts`` side by side."""
    entries = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_fold, _STRIPES)
    return (
        entries.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list("source").alias("sources"),
             F.collect_list("occurrences").alias("counts"))
        .where(F.col("documents") >= min_documents)
    )


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares in billionths, by long division, as the whole product may exceed 64 bits."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(SCALE_STEPS):
        part, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + part
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(stripes: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergences of one block of a language's terms; ``groups`` has all sources of the language."""
    groups = groups.sort_values("source")
    lang, sources = groups["lang"].iloc[0], groups["source"].to_numpy(object)
    totals, kept = groups["occurrences"].to_numpy(np.int64), int(groups["terms"].iloc[0])
    between = np.zeros((len(sources), len(sources)), np.int64)
    telling: list[tuple[str, str, str, bytes, int]] = []
    stripes = stripes.sort_values("term")
    step = max(1, 2_000_000 // len(sources))
    for at in range(0, len(stripes), step):
        part = stripes.iloc[at : at + step]
        counts = np.zeros((len(part), len(sources)), np.int64)
        row = np.repeat(np.arange(len(part)), part["counts"].map(len))
        counts[row, np.searchsorted(sources, np.concatenate(part["sources"].to_list()).astype(object))] = np.concatenate(
            part["counts"].to_list())
        p = shares(counts, totals, kept)
        of_language = shares(counts.sum(axis=1), totals.sum(), kept)
        terms = part["term"].to_numpy(object)
        for i, source in enumerate(sources):
            between[i] += divergence(p[:, [i]], p).sum(axis=0)
            more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > of_language))
            value = divergence(p[more, i], of_language[more])
            best = np.argsort(-value, kind="stable")[:TOP_TERMS]  # terms are in order, so ties are too
            telling += [(lang, source, "term", terms[more[b]], int(value[b])) for b in best]
    pairs = [(lang, s, "pair", t.encode(), int(between[i, j])) for i, s in enumerate(sources) for j, t in enumerate(sources) if i != j]
    return pd.DataFrame(pairs + telling, columns=["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``; null counts as '').

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for
    each other source of the language; part ``term`` the ``TOP_TERMS`` terms that the source uses more than its
    language does.  ``rank`` counts from the largest value; ties go by the item's UTF-8 bytes.  A
    repeated row counts as a document of its own, a language that keeps no term has pairs of value 0,
    other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = work_dir(spark, "stripes")
    term_stripes(docs).write.parquet(path)
    stripes = spark.read.parquet(path)

    sizes = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    used = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one")).groupBy(
        "lang", F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("occurrences"))
    # At most one language for each TERMS_PER_BLOCK stripes is that large.
    large = F.broadcast(sizes.where(F.col("terms") > TERMS_PER_BLOCK).select(
        "lang", F.ceil(F.col("terms") / TERMS_PER_BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    groups = (
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0, ["occurrences", "terms"]).join(large, "lang", "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    dealt = stripes.join(large, "lang", "left").select(
        "lang", "term", "sources", "counts", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    found = dealt.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInPandas(_compare, _RESULT)
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
        .withColumn("item", F.col("item").cast("string"))
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of all documents, and each source's telling terms."""
    return audit_sources(read_table(spark, folder, "documents"))
