"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct lower-cased words and their first four and five bytes,
hashed into ``BUCKETS``.  The machine adds up a weight for each term and, for each
pair of terms, the product of their factors, so that two terms can count for more
together than alone.

It is fitted on at most ``sample`` labelled documents, as many toxic ones as others
where there are enough, taken in an order given by a hash of the id; the
intercept then makes up for the difference to the labels' true shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.sources.tables import read_table

BUCKETS = 1 << 18
FACTORS = 4
#: Terms whose pairs are counted at once, and the fewest documents of a class in which a pair must be expected.
BLOCK, EXPECTED = 1024, 25
#: ASCII characters other than letters part words.
_PARTS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_known: dict[bytes, tuple[int, int, int]] = {}


def terms(text: str | None) -> list[int]:
    """The sorted buckets of a text's terms; none for a null text."""
    found: set[int] = set()
    for word in set(text.lower().encode("utf-8", "replace").translate(_PARTS).split()) if isinstance(text, str) else ():
        ids = _known.get(word)
        if ids is None:
            if len(_known) > 500_000:
                _known.clear()
            ids = _known[word] = tuple(crc32(x) % BUCKETS for x in (word, b"4 " + word[:4], b"5 " + word[:5]))
        found.update(ids)
    return sorted(found)


def telling_terms(ids: np.ndarray, counts: np.ndarray, toxic: np.ndarray, alone: float = 4.5, paired: float = 7.0) -> np.ndarray:
    """Which buckets tell toxic documents from others, alone or beside another term.

    A term tells alone if its shares among toxic and other documents lie more than ``alone``
    standard errors apart.  It tells beside another term if that holds, with ``paired``
    errors, among the documents that hold the other one; then both are used.  Neutral terms
    stay out, as they would be learned by heart.  Pairs are counted in blocks of ``BLOCK`` terms.
    """
    label = np.repeat(toxic, counts)
    sizes = np.array([len(toxic) - toxic.sum(), toxic.sum()])
    found = np.stack([np.bincount(ids[label == k], minlength=BUCKETS) for k in (0, 1)]).astype(float)

    def deviations(have: np.ndarray, of: np.ndarray) -> np.ndarray:
        share = have.sum(axis=0) / of.sum(axis=0)
        error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / np.maximum(of, 1)).sum(axis=0))
        return np.abs(have[0] / np.maximum(of[0], 1) - have[1] / np.maximum(of[1], 1)) / error

    chosen = deviations(found, sizes[:, None]) > alone
    # Rarer terms cannot be part of a pair that is expected often enough in both classes.
    common = np.flatnonzero(found.sum(axis=0) >= 2 * EXPECTED)
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    document, column = np.repeat(np.arange(len(toxic)), counts), place[ids]
    order = np.argsort(column, kind="stable")
    document, column = document[order], column[order]

    def block(at: int) -> np.ndarray:
        part = slice(*np.searchsorted(column, (at, at + BLOCK)))
        holds = np.zeros((len(toxic), min(BLOCK, len(common) - at)), np.float32)
        holds[document[part], column[part] - at] = 1
        return holds

    beside = np.zeros(BUCKETS, bool)
    for a in range(0, len(common), BLOCK):
        first = block(a)
        first = [first[toxic == k].T for k in (0, 1)]
        for b in range(a, len(common), BLOCK):
            second = block(b)
            both = np.stack([first[k] @ second[toxic == k] for k in (0, 1)])
            x, y = np.nonzero(both[0] + both[1] >= 2 * EXPECTED)
            both, x, y = both[:, x, y].astype(float), common[a + x], common[b + y]
            for given, other in ((x, y), (y, x)):
                of = found[:, given]
                often = both.sum(axis=0) * of.min(axis=0) >= EXPECTED * of.sum(axis=0)
                tells = often & ~chosen[other]
                tells[tells] = deviations(both[:, tells], of[:, tells]) > paired
                beside[given[tells]] = beside[other[tells]] = True
    return chosen | beside


class Machine:
    """A factorization machine: intercept, a weight and ``FACTORS`` factors for each bucket."""

    def __init__(self) -> None:
        self.intercept = 0.0
        self.table = np.zeros((BUCKETS, 1 + FACTORS), np.float32)

    def _sums(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.table[ids].astype(float)
        first = np.concatenate(([0], np.cumsum(counts)[:-1]))
        some = counts > 0
        sums, squares = np.zeros((len(counts), 1 + FACTORS)), np.zeros(len(counts))
        if some.any():
            sums[some] = np.add.reduceat(rows, first[some])
            squares[some] = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), first[some])
        return rows, sums, self.intercept + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2

    def score(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(ids, counts)[2], -500, 500)))

    def fit(self, documents: list[np.ndarray], toxic: np.ndarray, rounds: int = 30) -> None:
        """Stochastic gradient steps over the :func:`telling_terms`, with a rate of their own for each weight."""
        draw = np.random.default_rng(3)
        common = telling_terms(np.concatenate(documents), np.array([len(d) for d in documents]), toxic)
        documents = [d[common[d]] for d in documents]
        self.table[common, 1:] = draw.normal(0, 0.01, (int(common.sum()), FACTORS))
        seen, seen_first = np.full_like(self.table, 1e-6), 1e-6
        for _ in range(rounds):
            order = draw.permutation(len(documents))
            for at in range(0, len(order), 128):
                part = order[at : at + 128]
                counts = np.array([len(documents[i]) for i in part])
                ids = np.concatenate([documents[i] for i in part])
                rows, sums, value = self._sums(ids, counts)
                wrong = (1 / (1 + np.exp(-np.clip(value, -500, 500))) - toxic[part]) / len(part)
                slope = np.repeat(np.column_stack((np.ones(len(part)), sums[:, 1:])), counts, axis=0)
                slope[:, 1:] -= rows[:, 1:]
                slope *= np.repeat(wrong, counts)[:, None]
                by_id = np.argsort(ids, kind="stable")
                own, first = np.unique(ids[by_id], return_index=True)
                if len(own):
                    slope = np.add.reduceat(slope[by_id], first)
                    seen[own] += slope**2
                    rate = np.array([0.3] + FACTORS * [0.03]) / np.sqrt(seen[own])
                    self.table[own] -= rate * slope
                seen_first += wrong.sum() ** 2
                self.intercept -= 0.1 * wrong.sum() / np.sqrt(seen_first)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Machine:
    """Fit a machine; ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 not, null unused)."""
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = None
    for toxic in (0, 1):
        own = labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = own if chosen is None else chosen.unionByName(own)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": [np.array(terms(t), "<i4").tobytes() for t in batch["text"]]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInPandas(
        prepare, "toxic int, terms binary").toPandas()
    machine = Machine()
    toxic = rows["toxic"].to_numpy(float)
    if 0 < toxic.sum() < len(toxic):
        machine.fit([np.frombuffer(t, "<i4") for t in rows["terms"]], toxic)
        machine.intercept += np.log(shares[1] / shares[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    return machine


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to documents; texts without words get the intercept's.

    A column ``score`` of the input is replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = [np.zeros(0)]
        for at in range(0, len(texts), 256):
            found = [np.array(terms(t), np.int64) for t in texts.iloc[at : at + 256]]
            scores.append(shared.value.score(np.concatenate(found), np.array([len(f) for f in found])))
        return pd.Series(np.concatenate(scores))

    return docs.withColumn("score", score("text"))


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned without the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
