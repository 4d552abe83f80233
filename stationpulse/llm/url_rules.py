"""Allow and block rules for urls, applied by a sorted sweep.

A rule has a host and a path; it fits the host and its subdomains where the url's path starts
with the rule's.  The longest fitting rule decides.

Keys are hosts with their labels reversed, followed by the path, so that a rule's
prefix is an interval of the sorted keys.  A url has one key for each of its parent
hosts that has rules.  Rules and urls are sorted together; each rule brings
the stack of rules that it is nested in, and a url pops from the stack of the last
rule before it those whose interval has ended.  Hosts with many urls are swept in slices, each
with a copy of the host's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationpulse.sources.tables import read_table

#: The rules of the crawl: verdict, host, path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _stacks(rules: DataFrame) -> DataFrame:
    """Rules with their reversed host and the rules of that host they are nested in, outermost first."""
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"))  # a rule that is given twice blocks if either does
    rules = rules.select(_reversed(F.split("host", r"\.")).alias("zone"), "path", F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict", "path").alias("own"))
    inner = rules.select("zone", F.col("path").alias("inner"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("path"))
    return inner.join(rules, ["zone", "path"]).groupBy("zone", F.col("inner").alias("path")).agg(
        F.array_sort(F.collect_list("own")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each page.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``verdict, host, path``.  Pages without an id
    and pages that share one are judged by their own urls.
    Urls that no rule fits have a null ``rule`` and the ``default`` verdict.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    stacks = _stacks(rules)
    labels = F.split("host", r"\.")
    page = ["page_id", "host", "path"]
    parents = urls.select(*page, F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: _reversed(F.slice(labels, i, F.size(labels))))).alias("zone"))
    parents = parents.join(stacks.select("zone").distinct(), "zone")

    # Slices follow the host's share of all urls, whatever their number.
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, pages.count() // slices)
    zones = parents.groupBy("zone").agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("slices"))
    swept = parents.join(zones, "zone").select(
        "zone", F.pmod(F.xxhash64("page_id", "path"), "slices").cast("int").alias("slice"), *page, F.lit(True).alias("is_page"),
        F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    copies = stacks.join(zones, "zone").select(
        "zone", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), F.lit(None).cast("string").alias("host"), "path",
        F.lit(False).alias("is_page"), "stack")
    sweep = Window.partitionBy("zone", "slice").orderBy("path", "is_page").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Dealt anew by slice: rows that already lie together by zone would otherwise stay so.
    last = swept.unionByName(copies).repartition("zone", "slice").withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    active = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    found = last.where("is_page").select(*page, F.try_element_at(active, F.lit(-1)).alias("top")).where(
        "top is not null").groupBy(*(F.col(c).alias("_" + c) for c in page)).agg(F.max("top").alias("top"))
    same = F.equal_null("page_id", "_page_id") & (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))
    return urls.join(found, same, "left").select(
        *page, F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl's rules applied to all pages."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
