"""Removal of long passages that an earlier document has, word for word.

A window is ``WINDOW`` words in a row.  Every word is removed that lies in a window
which also starts in a document with a smaller ``doc_id``.

1. Winnowing: each window selects the least hash among its runs of ``SEED`` words as its
   anchor.  Equal windows select the same anchor, so only anchors that several
   documents share need a look.
2. Extension: an anchor is extended both ways over all windows that selected it.  Documents
   with the same anchor and the same extension repeat the earliest of them as a
   whole.  Where extensions differ, their windows are compared one by one.
3. The repeated windows of a document are joined into maximal passages and cut out.

No step gathers the occurrences of an anchor or a window in one place: they are
reduced to the earliest document and joined with that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.llm.shingles import WordHashes, chunks
from stationpulse.sources.tables import read_table

WINDOW = 50
SEED = 20


def _inside(hashes: WordHashes, size: int) -> np.ndarray:
    """Places at which a run of ``size`` words lies in one document."""
    if hashes.first[-1] < size:
        return np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(hashes.counts)), hashes.counts)
    return np.flatnonzero(document[: len(document) - size + 1] == document[size - 1 :])


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each run of windows with the same anchor: its first window, its length and its hashes."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for at, documents in chunks(batch["text"], fold_case=False):
            hashes = WordHashes(documents)
            window = _inside(hashes, WINDOW)
            if not len(window):
                continue
            place = np.arange(hashes.first[-1] - SEED + 1)
            seeds = hashes.runs(place, place + SEED)
            choices = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW - SEED + 1)
            anchor = np.empty(len(window), np.int64)
            for part in range(0, len(window), 8192):
                own = window[part : part + 8192]
                anchor[part : part + 8192] = own + choices[own].argmin(axis=1)
            document = np.searchsorted(hashes.first, window, side="right") - 1
            start = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(document) != 0))))
            size = np.diff(np.append(start, len(window)))
            first = window[start]
            yield pd.DataFrame({
                "doc_id": ids[at + document[start]], "start": (first - hashes.first[document[start]]).astype("i4"),
                "size": size.astype("i4"), "anchor": seeds[anchor[start]].view("i8"),
                "extension": hashes.runs(first, first + size + WINDOW - 1).view("i8")})


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every window in the asked-for runs."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for at, documents in chunks(batch["text"], fold_case=False):
            hashes = WordHashes(documents)
            runs = [(at + d, hashes.first[d], r["start"], r["size"]) for d in range(len(documents)) for r in batch["runs"].iloc[at + d]]
            row, base, start, size = np.array(runs, np.int64).reshape(-1, 4).T
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            place = np.repeat(start, size) + inner
            first = np.repeat(base, size) + place
            yield pd.DataFrame({"doc_id": ids[np.repeat(row, size)], "start": place.astype("i4"),
                                "window": hashes.runs(first, first + WINDOW).view("i8") if len(first) else first})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            part = batch.iloc[at : at + 500]
            for doc_id, (_, words), runs in zip(part["doc_id"], _each(part["text"]), part["runs"], strict=True):
                n = len(words)
                if runs is not None and len(runs):
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, [r["start"] for r in runs], 1)
                    np.add.at(edges, [r["start"] + r["size"] + WINDOW - 1 for r in runs], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((doc_id, n, n - len(words), b" ".join(words)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])


def _each(texts) -> Iterator[tuple[int, list[bytes]]]:
    for at, documents in chunks(texts, fold_case=False):
        yield from enumerate(documents, at)


def _stored(df: DataFrame) -> DataFrame:
    """The same rows from a Parquet table in the shared work folder, which takes less room than a checkpoint."""
    path = work_dir(df.sparkSession, "passages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``; ``text`` holds the words that are left, one space apart, in UTF-8.

    ``docs`` needs ``doc_id`` (unique where not null) and ``text``; other columns are
    ignored.  A null text has no words.  A document without an id is neither earlier nor later than others and keeps all words.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")
    anchors = named.mapInPandas(_anchors, "doc_id long, start int, size int, anchor long, extension long")
    extended = F.xxhash64("size", "extension")
    shared = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.min(extended) < F.max(extended)).alias("differs")).where(
        "least < most").select("anchor", "differs")
    anchors = _stored(anchors.join(shared, "anchor"))

    same = ["anchor", "size", "extension"]
    earliest = anchors.groupBy(*same).agg(F.min("doc_id").alias("earliest"))
    runs = anchors.join(earliest, same)
    whole = runs.where("doc_id > earliest").select("doc_id", "start", "size")

    open_runs = runs.where("doc_id = earliest and differs").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size")).alias("runs"))
    windows = _stored(named.join(open_runs, "doc_id").mapInPandas(_windows, "doc_id long, start int, window long"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    single = windows.join(first, "window").where("doc_id > least").select("doc_id", "start", F.lit(1).alias("size"))

    removed = whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    # Ids travel as text: pandas would turn whole numbers beside a missing one into inexact ones.
    return docs.join(removed, "doc_id", "left").withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _cut, "doc_id string, n_words long, n_removed long, text binary").withColumn("doc_id", F.col("doc_id").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document, as word counts and a checksum."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
