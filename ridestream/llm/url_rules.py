"""Host and path rules for URLs by a sort-merge range join, in DataFrame expressions only.

A rule names a host, which stands for its subdomains too, and the start of a path.
Hosts are written in reverse (``com.example.``), so the key ``reversed host + path``
turns a rule into the interval of all keys that begin with its own. Two such
intervals are nested or apart. Sorted together, the starts and ends of intervals
and the keys of URLs are swept once: a start pushes its rule, an end returns to
the enclosing one, and each key takes the rule on top of the stack.

A URL takes part once for each of its parent hosts that has rules. Hosts with very
many URLs are split by a hash of the key, and each part sweeps the host's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestream.sources.tables import read_table

# verdict, host, start of the path
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
DEFAULT_VERDICT = "allow"  # a URL that no rule fits
PART_KEYS = 50_000  # keys of one host that are swept together

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ANY_KEY = b"\xff"  # no UTF-8 text has this byte


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case, else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _boundaries(rules: DataFrame) -> DataFrame:
    """Starts and ends of the rules' intervals by host, each with the rule that is in force from there on.

    The running sum of starts less ends is the height of the stack. An end leaves
    the last rule that was pushed at the height it returns to.
    """
    path = F.col("path").cast("binary")
    rules = rules.select(_reversed(F.col("host")).alias("site"), path.alias("path"),
                         F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("own")).dropDuplicates(["site", "path"])
    ends = rules.select("site", F.col("path").alias("key"), F.lit(1).alias("step"), "own").unionAll(
        rules.select("site", F.concat("path", F.lit(AFTER_ANY_KEY)), F.lit(-1), F.lit(None)))
    # of equal ends, any order leads to the same stack
    height = F.sum("step").over(Window.partitionBy("site").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    top = F.last("own", ignorenulls=True).over(
        Window.partitionBy("site", "height").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    return ends.withColumn("height", height).select("site", "key", F.when(F.col("height") > 0, top).alias("in_force"))


def _parents(host: Column) -> Column:
    """The reversed host and its parents: ``com.example.www``, ``com.example``, ``com``."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (host, path) of ``urls`` that a rule fits, with ``rule`` and ``verdict`` of the longest one.

    ``rules`` has the columns verdict, host, path. The rule with the longest host
    wins, and of equal hosts the one with the longest path; of rules with equal
    host and path one is taken.
    """
    boundaries = _boundaries(rules)
    sites = boundaries.select("site").distinct()
    keys = (urls.select("host", "path").where("host != ''").distinct()
            .select("host", "path", F.explode(_parents(F.col("host"))).alias("site")).join(sites, "site"))
    parts = keys.groupBy("site").agg(F.ceil(F.count("*") / PART_KEYS).cast("int").alias("parts"))
    key = F.col("path").cast("binary")
    swept = keys.join(parts, "site").select(
        "site", F.pmod(F.xxhash64("host", "path"), "parts").cast("int").alias("part"), key.alias("key"),
        F.lit(1).alias("is_url"), F.lit(None).cast("struct<rule:string,verdict:string>").alias("in_force"), "host", "path")
    pushed = boundaries.join(parts, "site").select(
        "site", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "key",
        F.lit(0).alias("is_url"), F.struct("in_force").alias("state"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"))
    # dealt by part too: the parts of a busy host would else stay where its join has put them all
    swept = (swept.withColumn("in_force", F.lit(None).cast(pushed.schema["state"].dataType)).unionAll(pushed)
             .repartition("site", "part"))
    # a state is a struct even where no rule is in force, so the last one is never skipped
    sweep = Window.partitionBy("site", "part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    state = F.last("in_force", ignorenulls=True).over(sweep)["in_force"]
    found = swept.withColumn("found", state).where("is_url = 1 AND found IS NOT NULL")
    longest = F.max_by("found", F.length("site"))
    return found.groupBy("host", "path").agg(longest.alias("found")).select("host", "path", "found.rule", "found.verdict")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages`` by its ``url``.

    A null url, or one without ``://``, has an empty host and path and fits no
    rule. Rows that fit none have a null rule and the verdict DEFAULT_VERDICT.
    Columns of ``pages`` with these names are replaced.
    """
    split = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    return (split.join(match_rules(split, rules), ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT_VERDICT))))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the host and path rules on the url of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
