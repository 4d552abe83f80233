"""Removal of repeated lines, exact or one word apart, across a corpus.

A line is removed when an earlier one (by ``doc_id``, then line number) has the
same text, or, for lines of at least ``near_words`` words, differs from it by one word
replaced, added or left out.  Blank lines stay.

Near lines come from a deletion-neighbourhood join: each gap in a line becomes a
key, a hash of the words before and after it in their order.  A gap is the place of a
word left out, or lies between two words.  All lines with an equal key are one word apart,
so the earliest of them stands for the others.  Only distinct lines that share a half with another line make
variants: a single edit leaves the first or the last half of a line as it is.
Every group of equal keys is reduced to its earliest line, never to its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.config import work_dir
from stationpulse.llm.documents import without_repeated_rows
from stationpulse.sources.tables import read_table

#: Words of a line are hashed in blocks of 2 to this power.
_BLOCK_BITS = 6
_HALVES = ["half_a", "half_b", "half_c", "half_d"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _halves(words: Column) -> list[Column]:
    """Keys of which a line shares at least one with any line one word apart."""
    n = F.size(words)
    a, b = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return [F.xxhash64(F.slice(words, 1, a), F.lit(1)), F.xxhash64(F.slice(words, 1, b), F.lit(1)),
            F.xxhash64(F.slice(words, a + 1, n), F.lit(2)), F.xxhash64(F.slice(words, b + 2, n), F.lit(2))]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _starts(words: Column) -> Column:
    """Hashes of the first 0, 1, 2, … words, in blocks so that long lines take little more than their share."""
    blocks = F.sequence(F.lit(0), F.shiftright(F.size(words), _BLOCK_BITS))

    def all_starts(before: Column) -> Column:
        def start(i: Column) -> Column:
            block = F.shiftright(i, _BLOCK_BITS)
            first = F.shiftleft(block, _BLOCK_BITS)
            return F.xxhash64(F.get(before, block), F.slice(words, first + 1, i - first))

        return F.transform(F.sequence(F.lit(0), F.size(words)), start)

    hashes = F.transform(blocks, lambda k: F.xxhash64(F.slice(words, F.shiftleft(k, _BLOCK_BITS) + 1, F.lit(1 << _BLOCK_BITS))))
    return _with(hashes, lambda whole: _with(F.transform(blocks, lambda k: F.xxhash64(F.slice(whole, F.lit(1), k))), all_starts))


def _variants(lines: DataFrame) -> DataFrame:
    """Rows ``at, key`` for each gap of a line: in place of each word, and between words."""
    def keys(words: Column, starts: Column, ends: Column) -> Column:
        n = F.size(words)
        return F.concat(
            F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.get(starts, i - 1), F.get(ends, n - i), i)),
            F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.xxhash64(F.get(starts, i - 1), F.get(ends, n - i + 1), i)))

    variants = _with(F.split("line", " "), lambda words: _with(_starts(words), lambda starts: _with(
        F.reverse(words), lambda back: _with(_starts(back), lambda ends: keys(words, starts, ends)))))
    return lines.select("at", F.explode(variants).alias("key"))


def _one_word_apart(a: Column, b: Column) -> Column:
    n, m = F.size(a), F.size(b)
    same = F.array_position(F.transform(F.sequence(F.lit(1), F.least(n, m)), lambda i: F.get(a, i - 1) == F.get(b, i - 1)), False)
    at = F.when(same == 0, F.least(n, m) + 1).otherwise(same).cast("int")
    rest = F.slice(a, at + (n >= m).cast("int"), n) == F.slice(b, at + (m >= n).cast("int"), m)
    return (F.abs(n - m) <= 1) & rest


def _near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``at`` of the distinct lines that have an earlier line one word apart."""
    halves = distinct.where("half_a is not null").select("at", F.explode(F.array_distinct(F.array(*_HALVES))).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = halves.join(shared.select("half"), "half").select("at").distinct()
    wanted = candidates.groupBy(F.floor(F.col("at") / 2**32).cast("long").alias("doc_id")).agg(
        F.collect_list(F.pmod("at", F.lit(2**32)).cast("int")).alias("places"))
    lines = _stored(docs.join(wanted, "doc_id").select("doc_id", _lines(F.col("text")).alias("lines"), "places").select(
        "doc_id", "lines", F.explode("places").alias("place")
    ).select(_at("doc_id", "place"), _trimmed(F.get("lines", "place")).alias("line")))
    keys = _variants(lines)
    earliest = keys.groupBy("key").agg(F.min("at").alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = keys.join(earliest, "key").where("earlier < at").select("at", "earlier").distinct()
    other = lines.select(F.col("at").alias("earlier"), F.col("line").alias("earlier_line"))
    # The words come from a generator of one row, as a filter would split the lines anew for each word.
    words = F.struct(F.split("line", " ").alias("a"), F.split("earlier_line", " ").alias("b"))
    return pairs.join(lines, "at").join(other, "earlier").select("at", F.explode(F.array(words)).alias("words")).where(
        _one_word_apart(F.col("words.a"), F.col("words.b"))).select("at").distinct()


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder as compressed Parquet and read again."""
    path = work_dir(rows.sparkSession, "lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _at(doc_id: str, place: str) -> Column:
    """A line's place in the corpus: ordered by document, then by line."""
    return (F.col(doc_id).cast("decimal(20,0)") * F.lit(2**32) + F.col(place)).cast("decimal(32,0)").alias("at")


def deduplicate_lines(docs: DataFrame, near_words: int = 8) -> DataFrame:
    """Documents without their repeated lines, and with ``n_lines`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as
    they are, but for ``n_lines`` and ``n_removed``, which are replaced.  Rows with the same id and
    text become one; a document without an id has no place in the order and keeps all its lines.  Blank lines
    count in neither.  A null text stays null; a text may end up empty.
    """
    docs = without_repeated_rows(docs)
    text = docs.where("doc_id is not null").select("doc_id", "text")
    line = _trimmed(F.col("line"))
    words = F.split(line, " ")
    near = F.size(words) >= near_words
    lines = text.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("place", "line")).where(line != "")
    distinct = lines.select(
        _at("doc_id", "place"), F.xxhash64(line).alias("h"), F.hash(line).alias("g"), words.alias("words"), near.alias("near")
    ).select("at", "h", "g", *(F.when(F.col("near"), k).alias(name) for name, k in zip(_HALVES, _halves(F.col("words")), strict=True)))
    distinct = distinct.groupBy("h", "g").agg(F.min("at").alias("at"), *(F.first(k).alias(k) for k in _HALVES))
    distinct = _stored(distinct.select("at", *_HALVES))
    kept = distinct.select("at").join(_near_lines(text, distinct), "at", "left_anti").groupBy(
        F.floor(F.col("at") / 2**32).cast("long").alias("_doc")).agg(
        F.collect_list(F.pmod("at", F.lit(2**32)).cast("int")).alias("_kept"))

    joined = docs.drop("n_lines", "n_removed").join(kept, F.col("doc_id") == F.col("_doc"), "left").withColumn(
        "_lines", _lines(F.col("text")))
    blank = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: _trimmed(F.get("_lines", i)) == "")
    found = F.coalesce("_kept", F.array().cast("array<int>"))
    rest = F.array_join(F.transform(F.array_sort(F.concat(found, blank)), lambda i: F.get("_lines", i)), "\n")
    total = F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines") - F.size(blank))
    unnamed = F.col("doc_id").isNull()
    return joined.withColumns({
        "text": F.when(unnamed, F.col("text")).when(F.col("text").isNotNull(), rest),
        "n_lines": total, "n_removed": F.when(unnamed, 0).otherwise(total - F.size(found)),
    }).drop("_doc", "_kept", "_lines")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' texts without repeated lines."""
    return deduplicate_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")
