"""Language identification by a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes, the last one padded.  Filters of several
widths slide over a window, each keeps its largest response, and a softmax layer turns these into a
probability for each language.  A text's probabilities are the mean over all its windows,
weighted by their bytes.

The network is fitted on the driver with numpy, on at most ``sample`` labelled documents and ``PER_DOCUMENT``
windows of each, spread over the whole text, with about as many documents of each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationpulse.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
PER_DOCUMENT = 4
#: Windows that go through the filters at once; their responses stay in the processor's cache.
BATCH = 32
UNKNOWN = "und"
_SPREAD = 1 << 20


class Network:
    """Weights for each filter position and byte, and a softmax layer over ``languages``."""

    def __init__(self, languages: list[str]) -> None:
        draw = np.random.default_rng(5)
        self.languages = languages
        self.filters = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32)

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the responses of its filters: start in the window, then window and filter.

        With the starts first, a shifted window is a slice, and the largest response is found row by row.
        """
        count = len(windows)
        byte = windows.T.astype(np.intp).ravel()
        for width, table in zip(WIDTHS, self.filters, strict=True):
            steps = (WINDOW - width + 1) * count
            response = np.take(table[0], byte[:steps], axis=0, mode="clip")
            for k in range(1, width):
                response += np.take(table[k], byte[k * count : k * count + steps], axis=0, mode="clip")
            yield response.reshape(-1, count * FILTERS)

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each window, at least 0."""
        best = [response.max(axis=0).reshape(-1, FILTERS) for response in self._responses(windows)]
        return np.maximum(np.hstack(best), 0)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        value = pooled @ self.output[:-1] + self.output[-1]
        value = np.exp(value - value.max(axis=1, keepdims=True))
        return value / value.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._softmax(self.pooled(windows[at : at + BATCH])) for at in range(0, len(windows), BATCH)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def fit(self, windows: np.ndarray, language: np.ndarray, rounds: int = 6) -> None:
        """Stochastic gradient steps with a rate of their own for each weight."""
        draw = np.random.default_rng(7)
        tables = [*self.filters, self.output]
        seen = [np.full_like(t, 1e-6) for t in tables]
        for _ in range(rounds):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                chosen = order[at : at + BATCH]
                part = windows[chosen]
                places, best = [], []
                for response in self._responses(part):
                    places.append(response.argmax(axis=0))
                    best.append(np.take_along_axis(response, places[-1][None], axis=0).reshape(-1, FILTERS))
                places = np.hstack([p.reshape(-1, FILTERS) for p in places])
                pooled = np.maximum(np.hstack(best), 0)
                kept = draw.random(pooled.shape) < 0.8  # dropout, so that no filter decides alone
                pooled = (pooled * kept / 0.8).astype(np.float32)
                wrong = self._softmax(pooled)
                wrong[np.arange(len(part)), language[chosen]] -= 1
                wrong /= len(part)
                back = (wrong @ self.output[:-1].T) * (pooled > 0) / 0.8
                slopes = []
                for i, width in enumerate(WIDTHS):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    slope = np.zeros_like(self.filters[i])
                    for k in range(width):
                        byte = np.take_along_axis(part, places[:, own] + k, axis=1)
                        np.add.at(slope[k], (byte, np.arange(FILTERS)), back[:, own])
                    slopes.append(slope)
                slopes.append(np.vstack((pooled.T @ wrong, wrong.sum(axis=0))))
                for table, slope, total in zip(tables, slopes, seen, strict=True):
                    total += slope**2
                    table -= 0.05 * slope / np.sqrt(total)


def cut_windows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text in lower case, and the number of its bytes in each."""
    data = text.lower().encode("utf-8", "replace") if isinstance(text, str) else b""
    count = -(-len(data) // WINDOW)
    windows = np.frombuffer(data.ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)
    sizes = np.full(count, WINDOW)
    if count:
        sizes[-1] = len(data) - (count - 1) * WINDOW
    return windows, sizes


def learn_languages(docs: DataFrame, sample: int = 4000) -> Network:
    """Fit a network on ``docs`` (``doc_id``, ``text``, ``lang``; rows with a null or empty text or a null id or ``lang`` are unused)."""
    docs = docs.where("doc_id is not null and lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    each = max(1, sample // max(1, sizes.count()))
    place = F.xxhash64("doc_id")
    # Ids of a large language are thinned out by their hash before they are ranked, to about ``some``.
    # There is at most one such language for every ``some`` documents.
    some = 5 * sample
    large = F.broadcast(sizes.where(F.col("n") > some))
    thinned = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(_SPREAD)) * F.col("n") < F.lit(some * _SPREAD), F.lit(True))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    chosen = docs.select("doc_id", "lang").join(large, "lang", "left").where(thinned).withColumn("rank", rank).where(
        F.col("rank") <= each).select("doc_id", "lang").distinct().limit(sample)
    chosen = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).withColumn("place", place)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cut_windows(t)[0] for t in batch["text"]]
            found = [w[np.unique(np.linspace(0, len(w) - 1, PER_DOCUMENT).astype(int))].tobytes() for w in found]
            yield pd.DataFrame({"lang": batch["lang"], "place": batch["place"], "windows": found})

    rows = chosen.select("lang", "place", "text").mapInPandas(spread, "lang string, place long, windows binary").orderBy(
        "place", "lang", "windows").limit(sample).toPandas()
    network = Network(sorted(rows["lang"].unique()))
    if len(rows):
        windows = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows["windows"]]
        number = rows["lang"].map(network.languages.index).to_numpy(int)
        network.fit(np.concatenate(windows), np.repeat(number, [len(w) for w in windows]))
    return network


def identify_languages(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to documents with a column ``text``.

    A null text, a text without a letter, and any text where no language was learned get
    ``und`` with a score of 0.  Input columns of the same names are replaced; all
    other columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            found = [(UNKNOWN, 0.0)] * len(batch)
            for i, text in enumerate(batch):
                if not known.languages or not isinstance(text, str) or not any(map(str.isalpha, text)):
                    continue
                windows, sizes = cut_windows(text)
                share = np.average(known.probabilities(windows), axis=0, weights=sizes)
                found[i] = known.languages[share.argmax()], min(float(share.max()), 1.0)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn("lang_pred", identify("text")).select(*rest, "lang_pred.lang_pred", "lang_pred.score")


def held_out() -> Column:
    """Whether a document belongs to the fifth that no network may learn from; true without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents, learned without the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
