"""Near-duplicate embeddings found with an inverted multi-index.

Vectors are scaled to length 1 and cut in halves.  Each half has a codebook of its
own, fitted by k-means on at most ``SAMPLE`` vectors, and the pairs of their codes are the cells
of a grid.  Every vector is stored in its own cell and looks for its neighbours in
the cells nearest to it.

A neighbour lies at most ``r = sqrt(2 - 2 * least)`` away, so its cell can only be one
whose border is nearer than that.  Few neighbours need all of it: a difference crosses a border at a
distance of ``d`` only if it is at least that long in the border's direction.  Cells are visited in the order of
the distance to their borders until ``RECALL`` of the neighbours are reached.  How far that is gets
measured, on linked pairs of the sample and on points at distance ``r`` in directions in which the sample varies.
What is found is verified in double precision, and a pair that only one end finds counts for both.

Cells only hold vectors with the same label.  Large cells are cut into blocks,
which are compared in tasks of their own.  Equal vectors are compared once and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import ensure_checkpoint_dir
from stationpulse.operators.iterative import connected_components
from stationpulse.sources.tables import read_table

SAMPLE = 20_000
#: Share of neighbours that a vector must reach by itself; a pair is lost only if both ends miss it.
RECALL = 0.999
#: Vectors in a cell that the codebooks aim at, and in a block that one task compares at a time.
CELL, BLOCK = 2048, 1024


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    centres = points[np.random.default_rng(5).choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        own = (centres**2).sum(1) - 2 * points @ centres.T
        own = own.argmin(axis=1)
        for c in np.unique(own):
            centres[c] = points[own == c].mean(axis=0)
    return centres


def border_distances(half: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own code, and its distance to the border of every other code's region."""
    lengths = (centres**2).sum(1)
    squares = (half**2).sum(1)[:, None] + lengths - 2 * half @ centres.T
    own = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(lengths[own][:, None] + lengths - 2 * centres[own] @ centres.T, 0))
    return own, (squares - squares[np.arange(len(half)), own][:, None]) / np.maximum(2 * apart, 1e-12)


def visited_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each vector's own cell, and the cells it visits, nearest first."""
    middle = vectors.shape[1] // 2
    (a, da), (b, db) = (border_distances(h, c) for h, c in zip((vectors[:, :middle], vectors[:, middle:]), books, strict=True))
    order_a, order_b = da.argsort(axis=1), db.argsort(axis=1)
    cells = []
    for i in range(len(vectors)):
        # Along both orders distances only grow, so the cells in reach form a staircase.
        near_a = order_a[i][: np.searchsorted(da[i][order_a[i]], reach, side="right")]
        near_b = order_b[i][: np.searchsorted(db[i][order_b[i]], reach, side="right")]
        far = np.add.outer(da[i][near_a] ** 2, db[i][near_b] ** 2)
        x, y = np.nonzero(far <= reach**2)
        by_distance = far[x, y].argsort(kind="stable")
        cells.append(near_a[x[by_distance]] * len(books[1]) + near_b[y[by_distance]])
    return a * len(books[1]) + b, cells


def measured_reach(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], least: float) -> float:
    """Distance to a cell's border within which ``RECALL`` of the neighbours' cells lie; at most the link distance."""
    radius = (2 - 2 * least) ** 0.5
    draw = np.random.default_rng(9)
    some = sample[draw.permutation(len(sample))[:4000]]
    seekers, neighbours = [], []
    for at in range(0, len(some), 1000):  # linked pairs
        x, y = np.nonzero(some[at : at + 1000] @ some.T >= least)
        other = x + at != y
        x, y = x[other][:20_000], y[other][:20_000]
        seekers.append(some[x + at])
        neighbours.append(some[y])
    for shift in range(1, min(len(some), 6)):  # points as far away as a neighbour can be
        aim = np.roll(some, shift, axis=0) - some
        aim -= (aim * some).sum(1, keepdims=True) * some
        length = np.linalg.norm(aim, axis=1)
        usable = length > 1e-9
        seekers.append(some[usable])
        neighbours.append(least * some[usable] + (1 - least**2) ** 0.5 * aim[usable] / length[usable, None])
    seekers, neighbours = np.concatenate(seekers), np.concatenate(neighbours)
    if not len(seekers):
        return radius
    middle, needed = sample.shape[1] // 2, np.zeros(len(seekers))
    for half, centres in zip((slice(None, middle), slice(middle, None)), books, strict=True):
        codes = border_distances(neighbours[:, half], centres)[0]
        needed += np.maximum(border_distances(seekers[:, half], centres)[1][np.arange(len(seekers)), codes], 0) ** 2
    return min(radius, float(np.quantile(needed, RECALL)) ** 0.5) + 1e-9


def _unit(vectors) -> np.ndarray:
    rows = np.array([np.frombuffer(v, "<f8") for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(linked: np.ndarray, seekers: np.ndarray, stored: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ids that connect all that ``linked`` connects, at most one for each row and column."""
    pairs, rows, columns = [], np.ones(len(seekers), bool), np.ones(len(stored), bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        if not rows[start]:
            continue
        rows[start] = False
        front = [start]
        while len(front):
            reached = linked[front] & columns
            new = np.flatnonzero(reached.any(axis=0))
            columns[new] = False
            pairs += zip(seekers[np.array(front)[reached[:, new].argmax(axis=0)]].tolist(), stored[new].tolist(), strict=True)
            back = linked[:, new] & rows[:, None]
            front = np.flatnonzero(back.any(axis=1))
            rows[front] = False
            pairs += zip(seekers[front].tolist(), stored[new[back[front].argmax(axis=1)]].tolist(), strict=True) if len(front) else ()
    return [(a, b) for a, b in pairs if a != b]


def _visits(visits: pd.Series, homes: np.ndarray) -> np.ndarray:
    """For each of ``homes``, which rows have it among their visited cells."""
    known, place = np.unique(homes, return_inverse=True)
    row, cell = np.repeat(np.arange(len(visits)), visits.map(len)), np.concatenate(visits.to_list())
    wanted = np.isin(cell, known)
    table = np.zeros((len(known), len(visits)), bool)
    table[np.searchsorted(known, cell[wanted]), row[wanted]] = True
    return table[place]


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector.

    ``vectors`` needs ``vec_id`` (unique, not null), ``embedding`` and ``label``.  Two vectors are
    linked if they have the same label and length and a cosine of at least ``least``.
    Those that are null, empty or zero, hold null or non-finite components, or
    have no label, are linked with nothing.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.size("embedding").cast("int") > 0
    usable &= ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable &= F.exists(values, lambda x: x != 0) & F.col("label").isNotNull()
    packed = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", "label", "embedding").mapInPandas(
        _packed, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, width int, vector binary")
    same = ["label", "width", "vector"]
    distinct = packed.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    total = distinct.count()
    codes = max(2, round((total / CELL) ** 0.5))

    sample: dict[int, list[np.ndarray]] = {}
    for row in distinct.select("width", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas().itertuples():
        sample.setdefault(row.width, []).append(row.vector)
    books = {w: (codebook(x[:, : w // 2], codes), codebook(x[:, w // 2 :], codes)) for w, v in sample.items() for x in [_unit(v)]}
    reach = {w: measured_reach(_unit(v), books[w], least) for w, v in sample.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                for width, part in batch.iloc[at : at + 1000].groupby("width"):
                    if width in books:
                        own, cells = visited_cells(_unit(part["vector"]), books[width], reach[width])
                    else:  # a width that the sample has missed has a single cell
                        own, cells = np.zeros(len(part), np.int64), [np.zeros(1, np.int64)] * len(part)
                    yield part.assign(own=own, cells=cells)

    kinds = ", ".join(f"{n} {t}" for n, t in distinct.dtypes)
    placed = distinct.mapInPandas(place, f"{kinds}, own long, cells array<long>")
    rows = placed.withColumn("seeks", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "id", "copies", "vector", "seeks", "label", "width", F.col("own").alias("home"),
        F.when(~F.col("seeks"), F.col("cells")).alias("visits"),
        F.explode(F.when(F.col("seeks"), F.col("cells")).otherwise(F.array("own"))).alias("place"))
    rows = rows.withColumn("cell", F.xxhash64("label", "width", "place")).drop("label", "place")
    blocks = rows.groupBy("cell").agg(*(
        F.ceil(F.count(F.when(F.col("seeks") == seeks, 1)) / BLOCK).cast("int").alias(name)
        for seeks, name in ((True, "seekers"), (False, "stored")))).where("stored > 0 and seekers > 0")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("seeks"), F.col("seekers")).otherwise(F.col("stored")))
    others = F.sequence(F.lit(0), F.when(F.col("seeks"), F.col("stored")).otherwise(F.col("seekers")) - 1)
    dealt = rows.join(blocks, "cell").withColumn("own", own).withColumn("other", F.explode(others)).select(
        "id", "copies", "vector", "seeks", "home", "visits", F.xxhash64(
            "cell", F.when(F.col("seeks"), F.col("own")).otherwise(F.col("other")),
            F.when(F.col("seeks"), F.col("other")).otherwise(F.col("own"))).alias("unit"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        seekers, stored = group[group["seeks"]], group[~group["seeks"]]
        if not len(seekers) or not len(stored):
            return pd.DataFrame({"src": [], "dst": [], "found": []}, dtype="int64")
        linked = _unit(seekers["vector"]) @ _unit(stored["vector"]).T >= least
        a, b = seekers["id"].to_numpy(), stored["id"].to_numpy()
        linked[a[:, None] == b] = False
        found = linked @ stored["copies"].to_numpy()
        # What does not visit the seeker's cell will not find it in turn.
        alone = linked & ~_visits(stored["visits"], seekers["home"].to_numpy())
        back = seekers["copies"].to_numpy() @ alone
        counts = [(i, i, n) for i, n in zip([*a.tolist(), *b.tolist()], [*found.tolist(), *back.tolist()], strict=True) if n]
        return pd.DataFrame(counts + [(x, y, 0) for x, y in _links(linked, a, b)], columns=["src", "dst", "found"], dtype="int64")

    found = dealt.groupBy("unit").applyInPandas(compare, "src long, dst long, found long").checkpoint()
    counts = found.where("found > 0").groupBy(F.col("src").alias("id")).agg(F.sum("found").alias("found"))
    labels = connected_components(found.where("found = 0")).withColumnRenamed("node", "id")
    classes = distinct.join(counts, "id", "left").join(labels.withColumnRenamed("label", "least"), "id", "left").select(
        *same, (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("least", "id").alias("component_id"))
    linked = packed.join(classes, same).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [np.asarray(v, "<f8") + 0.0 for v in batch.pop("embedding")]  # -0.0 becomes 0.0
        yield batch.assign(width=[len(r) for r in rows], vector=[r.tobytes() for r in rows])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
