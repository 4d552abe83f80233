"""Near-duplicate documents by bands of MinHash signatures.

A document's set holds its distinct shingles of five words (letters A-Z
lower-cased); with fewer words the whole sequence is the only shingle.  Two
documents are linked when their sets have a Jaccard similarity of at least
``percent / 100``.

1. Documents with the same set are one class; only the class's smallest id goes on.
2. Every tree of the forest orders the classes by its own sequence of minimum
   hashes.  Neighbours in that order that agree on the first four form a
   region.  With sixteen trees, a pair at 0.8 shares no region with a probability of 0.0002.
3. A region of up to ``block`` members is compared as a whole, on full sets.  In a
   denser one the order goes deeper, to eight hashes: it is cut into runs of neighbours, and
   each run is compared.  That connects most members of a group of near copies.
4. What a run may have missed is then made good: members of a dense region that are not
   connected with its largest group are compared with all of the region, in blocks
   that are tasks of their own.  Members that are connected already need no more comparisons.
5. Each comparison returns the links that connect its members, at most one for
   each member, and the components follow from these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import ensure_checkpoint_dir, work_dir
from stationpulse.llm.documents import without_repeated_rows
from stationpulse.llm.shingles import WordHashes, chunks
from stationpulse.operators.iterative import connected_components
from stationpulse.sources.tables import read_table

WORDS = 5
TREES = 16
DEPTH = 4
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, (TREES * DEPTH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, documents in chunks(texts, fold_case=True):
        hashes = WordHashes(documents)
        for first, n in zip(hashes.first, hashes.counts, strict=False):
            if n == 0:
                yield np.zeros(0, np.uint64)
            else:
                start = np.arange(first, first + max(1, n - WORDS + 1))
                yield np.unique(hashes.runs(start, np.minimum(start + WORDS, first + n)))


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096] * _MULTIPLIERS).min(axis=1), out=least)
    return least


def _prefixes(shingles: np.ndarray) -> list[int]:
    """One key for each tree: the first ``DEPTH`` minimum hashes of its order, and the tree's number."""
    keys = np.arange(1, TREES + 1, dtype=np.uint64)
    for level in _signature(shingles).reshape(TREES, DEPTH).T:
        keys = (keys ^ level) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64).tolist()


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch["text"]):
            n = len(shingles)
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if n else None
            rows.append((n, digest, *(_prefixes(shingles) if n else [None] * TREES)))
        out = pd.DataFrame(rows, columns=["n_shingles", "digest", *(f"t{i}" for i in range(TREES))])
        out[out.columns[2:]] = out[out.columns[2:]].astype("Int64")
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"n_shingles": [len(s) for s in shingle_sets(batch["text"])]}, dtype="int64")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Positions of linked sets: enough links to connect all that are connected, without cycles."""
    root = list(range(len(sets)))

    def find(a: int) -> int:
        while root[a] != a:
            root[a] = root[root[a]]
            a = root[a]
        return a

    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) <= 12:
        shared = {(a, b): len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                  for a in range(len(sets)) for b in range(a)
                  if 100 * min(sizes[a], sizes[b]) >= percent * max(sizes[a], sizes[b])}
        pairs = [k for k, n in shared.items() if 100 * n >= percent * (sizes[k[0]] + sizes[k[1]] - n)]
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.flatnonzero(holders > 1)
        place = np.full(len(values), -1)
        place[common] = np.arange(len(common))
        column = place[column]
        owner, column = owner[column >= 0], column[column >= 0]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        counts = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, len(common), 2048):
            part = slice(*np.searchsorted(column, (at, at + 2048)))
            holds = np.zeros((len(sets), 2048), np.float32)
            holds[owner[part], column[part] - at] = 1
            counts += holds @ holds.T
        n = counts.astype(np.int64)
        linked = np.tril(100 * n >= percent * (sizes[:, None] + sizes[None, :] - n), -1)
        pairs = zip(*(x.tolist() for x in np.nonzero(linked)), strict=True)
    links = []
    for a, b in pairs:
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            links.append((a, b))
    return links


def _with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            yield pd.DataFrame({"doc_id": part["doc_id"], "units": part["units"],
                                "shingles": [s.tobytes() for s in shingle_sets(part["text"])]})


def _with_units(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents in ``members`` (``doc_id, unit``), each with the array of its ``units`` to compare."""
    # Trees often find the same members: compare them once.
    seen = F.xxhash64("doc_id")
    units = members.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(seen).alias("a"), F.sum(F.shiftright(seen, 24)).alias("b")
    ).where("n > 1").groupBy("n", "a", "b").agg(F.min("unit").alias("unit"))
    units = units.select("unit", F.col("unit").alias("compared"))
    return docs.join(members.join(units, "unit", "left").groupBy("doc_id").agg(F.collect_list("compared").alias("units")), "doc_id")


def _links(texts: DataFrame, percent: int) -> DataFrame:
    """Links ``src, dst`` that connect what is linked within each of the ``units``."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        links = spanning_links([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["src", "dst"], dtype="int64")

    return (
        texts.where(F.size("units") > 0)
        .mapInPandas(_with_sets, "doc_id long, units array<long>, shingles binary")
        .select("doc_id", "shingles", F.explode("units").alias("unit"))
        .groupBy("unit").applyInPandas(compare, "src long, dst long")
    )


def _runs(placed: DataFrame, block: int) -> DataFrame:
    """``doc_id, unit``: sparse regions as they are, dense ones cut into runs of neighbours."""
    dense = placed.where(F.col("size") > block).withColumn(
        "run", F.floor((F.col("deeper") / 2.0**64 + 0.5) * F.ceil(F.col("size") / block)))
    # Many members may agree on the deeper prefix too.
    parts = dense.groupBy("region", "run").agg(F.ceil(F.count(F.lit(1)) / (2 * block)).alias("parts"))
    dense = dense.join(parts, ["region", "run"]).select("doc_id", F.xxhash64(
        "region", "run", F.pmod(F.xxhash64("doc_id", "region"), "parts")).alias("unit"))
    return placed.where(F.col("size") <= block).select("doc_id", F.col("region").alias("unit")).unionByName(dense)


def _unconnected(dense: DataFrame, labels: DataFrame, block: int) -> DataFrame:
    """``doc_id, unit``: members outside the largest group of their region, beside all of that region."""
    dense = dense.join(labels, "doc_id", "left").select("doc_id", "region", F.coalesce("label", "doc_id").alias("label"))
    groups = dense.groupBy("region", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("region").agg(
        F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("size"))
    groups = groups.where("size > main.n").select(
        "region", F.col("main.label").alias("main"), F.ceil(F.col("size") / block).alias("all_blocks"),
        F.ceil((F.col("size") - F.col("main.n")) / block).alias("rest_blocks"))
    dense, own = dense.join(groups, "region"), F.xxhash64("doc_id")

    def beside(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    rest = dense.where("label != main").select("doc_id", "region", F.pmod(own, "rest_blocks").alias("a"), beside("all_blocks").alias("b"))
    every = dense.select("doc_id", "region", beside("rest_blocks").alias("a"), F.pmod(own, "all_blocks").alias("b"))
    return rest.unionByName(every).select("doc_id", F.xxhash64("region", "a", "b").alias("unit")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85, block: int = 256) -> DataFrame:
    """One row for each document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Rows with the same id and text count as one; a document without an id is kept and has no component.  A null or blank text has no shingles and is linked with nothing.
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    trees = [f"t{i}" for i in range(TREES)]
    docs = without_repeated_rows(docs.select("doc_id", "text"))
    # These are read apart, as pandas would turn ids beside a null into inexact floats.
    unnamed = docs.where("doc_id is null").select("text").mapInPandas(
        _sizes, "n_shingles long").select(
        F.lit(None).cast("long").alias("doc_id"), "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    docs = docs.where("doc_id is not null")
    signed = docs.mapInPandas(
        _signatures, "doc_id long, n_shingles long, digest binary, " + ", ".join(f"{t} long" for t in trees)
    ).checkpoint()

    classes = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(t).alias(t) for t in trees))
    # A tree's order goes on with the hashes of the next tree.
    members = classes.select("doc_id", F.explode(F.array(*(
        F.struct(F.col(t).alias("region"), F.col(after).alias("deeper"))
        for t, after in zip(trees, trees[1:] + trees[:1], strict=True)))).alias("place")).select("doc_id", "place.*")
    regions = members.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = members.join(regions, "region").checkpoint()

    # Both comparisons read these texts, so that the rest of the corpus is shuffled only once.
    path = work_dir(spark, "texts")
    _with_units(docs, _runs(placed, block)).write.parquet(path)
    texts = spark.read.schema("doc_id long, text string, units array<long>").parquet(path)
    labels = connected_components(_links(texts, percent))
    missing = _unconnected(placed.where(F.col("size") > block), labels.withColumnRenamed("node", "doc_id"), block).checkpoint()
    if not missing.isEmpty():
        labels = connected_components(_links(_with_units(texts.drop("units"), missing), percent).unionByName(
            labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))))
    components = classes.select("digest", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("label", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(components, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")).unionByName(unnamed)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
