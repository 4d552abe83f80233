"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are the shares of character classes and
of repeated words in it, its length and its mean word length, and the same of the lines before and after it.
Neighbouring lines also influence each other through the field's transition weights.  A document's score is the mean of its lines'
forward-backward marginals for good, weighted by their lengths.

The field is fitted on at most ``sample`` labelled documents (in an order given by a hash
of the id), each line taking its document's label; longer documents are cut
into chains of ``CHAIN`` lines for fitting only.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.sources.tables import read_table

CHAIN = 64
#: Character classes by byte: each of these characters is one, then the groups below.
_SINGLE = b" .,!?|*#&%$@<>{}=;:/\\-_+~"
_LOWER, _UPPER, _DIGIT, _LETTER_BYTES, _REST = range(len(_SINGLE), len(_SINGLE) + 5)
CLASSES = _REST + 1
#: Features of a line itself, and with those of its two neighbours.
OWN = 2 * CLASSES + 8
FEATURES = 3 * OWN
_CLASS = np.full(256, _REST, np.int64)
_CLASS[ord("a") : ord("z") + 1] = _LOWER
_CLASS[ord("A") : ord("Z") + 1] = _UPPER
_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_CLASS[128:] = _LETTER_BYTES
_CLASS[list(_SINGLE)] = range(len(_SINGLE))


def _repetition(line: bytes) -> tuple[float, float]:
    """Shares of words that repeat the word before them, and that repeat any earlier word."""
    words = line.split()
    n = max(len(words), 1)
    return sum(map(eq, words, words[1:])) / n, (len(words) - len(set(words))) / n


def line_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of all lines, their lengths in bytes, and the number of lines of each text."""
    data = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    lines = np.array([d.count(b"\n") + 1 for d in data], np.int64)
    buffer = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    breaks = np.flatnonzero(buffer == 10)
    length = np.diff(breaks, prepend=-1) - 1
    line = np.repeat(np.arange(len(breaks)), length + 1)
    counts = np.bincount(line * CLASSES + _CLASS[buffer], minlength=len(breaks) * CLASSES).reshape(-1, CLASSES).astype(float)
    counts[:, _REST] -= 1  # the line break
    share = counts / np.maximum(length, 1)[:, None]
    words = counts[:, 0] + 1
    repeated = np.array([_repetition(line) for d in data for line in d.split(b"\n")])
    more = np.column_stack((repeated, np.sqrt(repeated), np.log1p(length) / 8, np.log1p(length / words) / 3, length == 0, np.ones(len(length))))
    own = np.hstack((share, np.sqrt(share), more))
    features = np.zeros((len(own), FEATURES))
    features[:, :OWN] = own
    features[1:, OWN : 2 * OWN] = own[:-1]
    features[:-1, 2 * OWN :] = own[1:]
    # A text's first and last line have no neighbour on one side.
    end = np.cumsum(lines)
    features[end - lines, OWN : 2 * OWN] = 0
    features[end - 1, 2 * OWN :] = 0
    return features, length, lines


def marginals(score: np.ndarray, lines: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each transition.

    ``score`` is each line's log-odds for good before its neighbours count; all
    chains advance together, one line a step.
    """
    first = np.concatenate(([0], np.cumsum(lines)[:-1]))
    order = np.argsort(-lines, kind="stable")
    start, size = first[order], lines[order]
    emit = np.stack((np.zeros_like(score), score), 1)
    ahead, behind = emit.copy(), np.zeros_like(emit)
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest + 1), side="left")  # chains longer than each step
    for t in range(1, longest):
        at = start[: active[t]] + t
        x = ahead[at - 1]
        ahead[at] += np.logaddexp(x[:, :1] + transition[0], x[:, 1:] + transition[1])
        ahead[at] -= ahead[at].max(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        x = behind[at + 1] + emit[at + 1]
        behind[at] = np.logaddexp(x[:, :1] + transition[:, 0], x[:, 1:] + transition[:, 1])
        behind[at] -= behind[at].max(axis=1, keepdims=True)
    both = ahead + behind
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(score), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pair = ahead[at - 1][:, :, None] + transition + (emit + behind)[at][:, None, :]
    pair = np.exp(pair - pair.max(axis=(1, 2), keepdims=True))
    return good, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_field(features: np.ndarray, lines: np.ndarray, good: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and the 2 by 2 transition weights that make the line labels likeliest."""
    inner = np.ones(len(good), bool)
    inner[np.concatenate(([0], np.cumsum(lines)[:-1]))] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * good[at - 1].astype(int) + good[at].astype(int), minlength=4).reshape(2, 2)
    weights = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, pairs = marginals(features @ weights[:-4], lines, weights[-4:].reshape(2, 2))
        slope = np.concatenate((features.T @ (good - p), (seen - pairs).ravel())) / max(len(good), 1) - 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-4], weights[-4:].reshape(2, 2)


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document belongs to the part that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unused)."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features, _, lines = line_features(batch["text"])
            at = np.concatenate(([0], np.cumsum(lines)))
            yield pd.DataFrame([(q, features[s : min(s + CHAIN, b)].astype("<f4").tobytes())
                                for q, a, b in zip(batch["quality"], at, at[1:], strict=False)
                                for s in range(a, b, CHAIN)], columns=["quality", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInPandas(
        prepare, "quality int, features binary").toPandas()
    if rows.empty:
        return np.zeros(FEATURES), np.zeros((2, 2))
    chains = [np.frombuffer(x, "<f4").reshape(-1, FEATURES) for x in rows["features"]]
    lines = np.array([len(c) for c in chains])
    return fit_field(np.concatenate(chains).astype(float), lines, np.repeat(rows["quality"].to_numpy(float), lines))


def score_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to documents; a null text counts as one empty line.

    A column ``score`` of the input is replaced; all others stay as they are.
    """
    weights, transition = field

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = [np.zeros(0)]
        for at in range(0, len(texts), 256):
            features, length, lines = line_features(texts.iloc[at : at + 256])
            good, _ = marginals(features @ weights, lines, transition)
            first = np.concatenate(([0], np.cumsum(lines)[:-1]))
            weight = length + 1
            scores.append(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first))
        return pd.Series(np.concatenate(scores))

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned without the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    field = learn_quality(docs, labels.where(~held_out(1, 3)))
    # The text stays in the scoring step; only the id and the score leave it.
    return score_quality(docs, field).select(
        "doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
