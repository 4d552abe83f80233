"""Documents that hold benchmark passages, found with spaced-seed hashes.

Texts become words: runs of letters and digits, lower-cased; in scripts written without
spaces each letter is a word.  A fixed mask picks
some of the words at each place and ignores the others, so that a
passage still gives equal hashes after words in it were replaced.  Hashes of all
documents are joined with those of the benchmark, and around each hit the
document and the item are compared word by word.

A document overlaps an item where ``WINDOW`` words in a row (or the whole item, if
shorter) agree in at least ``MATCHING`` percent of their places.  The masks find
every such window with up to two replaced words, and shorter items have masks of their own
that do the same.  Items of fewer than ``SHORTEST`` words say too little with a word replaced: they
must occur word for word.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.sources.tables import read_table

WINDOW = 13
MATCHING = 80
SHORTEST = 8
#: Places of the words that each mask looks at: for items of at least ``WINDOW`` words, and for shorter ones.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
SHORT_MASKS = ((0, 1, 2, 4, 5), (0, 1, 5, 6, 7), (0, 1, 3, 4, 9))
_UNSPACED = "[" + "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")) + "]"
#: The benchmark is broadcast in parts of about this many hashes, each with the ``2 * WINDOW - 1`` words around its place.
PART = 500_000
#: Texts are searched in slices of this many words, so that a row never holds a whole long text.
SLICE = 1000
#: Words of its text that a slice has on either side.
REACH = WINDOW - 1


def _word_hashes(text: Column) -> Column:
    """The text's words as hashes, made by a generator of one row so that no later filter makes them again."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")
    words = F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.explode(F.array(F.transform(words, lambda w: F.xxhash64(w))))


def masks_for(n: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of ``n`` words."""
    if n < SHORTEST:
        return (tuple(range(n)),)
    return MASKS if n >= WINDOW else tuple(m for m in SHORT_MASKS if m[-1] < n)


def _places(df: DataFrame, words: str, masks: Iterable[tuple[int, ...]]) -> DataFrame:
    """A row with ``at`` and ``key`` for every place of a word array and every mask that fits there.

    In place of the array a row has ``words``, the slice around the place, which is word ``here`` of it.
    """
    def slice_from(first: Column) -> Column:
        base = F.greatest(F.lit(0), first - REACH)
        return F.struct(base.alias("base"), (first - base).alias("first"),
                        F.slice(words, base + 1, F.lit(SLICE + 2 * REACH)).alias("words"))

    slices = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(SLICE)), slice_from)
    others = [c for c in df.columns if c != words]
    parts = df.where(F.size(words) > 0).select(*others, F.explode(slices).alias("part")).select(*others, "part.*")
    here = F.col("here")
    keys = F.array(*(
        F.when(here + m[-1] < F.size("words"), F.xxhash64(F.lit(",".join(map(str, m))), *(F.get("words", here + i) for i in m)))
        for m in masks))
    last = F.least(F.col("first") + SLICE, F.size("words")) - 1
    return parts.withColumn("here", F.explode(F.sequence("first", last))).withColumn("key", F.explode(keys)).where(
        "key is not null").withColumn("at", F.col("base") + here)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``doc_id, item_id, start, matching``: each overlap of a document with an item.

    ``start`` is the document's word (from 0) that lies on the item's first word, and may be
    negative; ``matching`` counts the places, up to ``WINDOW - 1`` words around the hits of the overlap, in which the two agree.
    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Null and empty texts overlap nothing.  Texts that share an id count as one.
    """
    items = benchmark.where("item_id is not null").select(
        "item_id", _word_hashes(F.col("text")).alias("item")).distinct()
    lengths = items.where(F.size("item") > 0).select(F.least(F.size("item"), F.lit(WINDOW)).alias("n")).distinct()
    masks = {r["n"]: masks_for(r["n"]) for r in lengths.collect()}
    used = sorted({m for own in masks.values() for m in own})
    if not used:
        kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "item_id": benchmark.schema["item_id"].dataType.simpleString()}
        return docs.sparkSession.createDataFrame(
            [], ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", start int, matching long")
    seeds, items = None, items.withColumn("item_size", F.size("item"))
    for n, own in masks.items():
        part = _places(items.where(F.least("item_size", F.lit(WINDOW)) == n), "item", own)
        seeds = part if seeds is None else seeds.unionByName(part)
    # A hash brings only the words near its place, so that long items take room by their length and not by its square.
    around = F.sequence(F.lit(-REACH), F.lit(REACH))
    seeds = seeds.select("key", "item_id", F.col("at").alias("item_at"), "item_size",
                         F.transform(around, lambda i: F.get("words", F.col("here") + i)).alias("near"))
    parts = seeds.count() // PART + 1
    words = docs.select("doc_id", _word_hashes(F.col("text")).alias("text"))

    size = F.least(F.lit(WINDOW), "item_size")

    def agrees(i: Column) -> Column:
        """Whether document and item agree ``i`` places after the hit."""
        return F.coalesce(F.get("words", F.col("here") + i) == F.get("near", i + REACH), F.lit(False))

    first = F.greatest(F.lit(-REACH), -F.col("item_at"))
    overlap = F.exists(
        F.sequence(first, F.least(F.lit(0), F.col("item_size") - size - F.col("item_at"))),
        lambda start: F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0),
                                  lambda n, i: n + agrees(start + i).cast("int")) * 100 >= size * MATCHING)
    same = F.transform(F.filter(around, agrees), lambda i: F.col("item_at") + i)
    found = None
    for part in range(parts):
        own = seeds.where(F.pmod(F.hash("item_id", "item_at"), F.lit(parts)) == part)
        # The check is a generator too: as a filter it would join the key comparison and slow down every place.
        hits = _places(words, "text", used).join(F.broadcast(own), "key").select(
            "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start"), F.explode(F.when(overlap, same)).alias("place"))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id", "start").agg(F.count_distinct("place").alias("matching"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap no benchmark item, unchanged.

    Those without an id are told apart by their text; those with neither stay.  Rows with the same id go together.
    """
    own = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    leaks = contaminated(docs.select(own.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, own == leaks["leak"], "left_anti")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of all documents with all benchmark items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
