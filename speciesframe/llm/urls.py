"""Judge page addresses by rules and, where none fits, by path templates learned from the rules' verdicts.

Each host has a tree of path segments. Level by level, a node with many rare children gets one
wildcard child, and children whose share of blocked pages does not differ are merged. A template is
rejected where the smoothed share of blocked pages among its labelled ones is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesframe.config import materialize

# Verdict, host (with all its subdomains) and start of the path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
# Segments beyond this depth are one segment.
DEPTH = 6
MANY_CHILDREN = 8
REJECT_FROM = 0.9
# Labelled pages that the corpus-wide share counts for in every template.
PRIOR = 4.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(F.regexp_replace(rest, r"(?s)[?#].*$", ""), F.lit(""))
    host = F.translate(F.substring_index(rest, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_replace(rest, r"(?s)^[^/]*", "")


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def path_templates(paths: DataFrame) -> DataFrame:
    """``host, path, template`` from ``host, path, pages, labelled, blocked`` (one row for each path)."""
    parts = F.split("path", "/", DEPTH + 1)
    rows = paths.withColumn("template", F.lit("")).withColumn("parts", parts)
    for level in range(1, DEPTH + 1):
        rows = rows.withColumn("part", F.get("parts", F.lit(level)))
        # Counts of each child first, so that a busy host is summed before it is shuffled.
        child = rows.where("part is not null").groupBy("host", "template", "part").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])
        node = child.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.sum("pages").alias("all"), F.sum("labelled").alias("known"), F.sum("blocked").alias("bad")
        )
        share = F.col("bad") / F.greatest("known", F.lit(1))
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share) <= 1.96 * error)
        name = F.when((F.col("children") >= MANY_CHILDREN) & (F.col("all") < 3 * F.col("children")), "*").when(alike, "+").otherwise(F.col("part"))
        names = child.join(node, ["host", "template"]).select("host", "template", "part", name.alias("name"))
        rows = rows.join(names, ["host", "template", "part"], "left")
        rows = rows.withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit("")))).drop("name", "part")
        rows = materialize(rows, "templates")
    return rows.drop("parts")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row.

    Null addresses and those without ``://`` have an empty host and path and are judged like others.
    Where no labelled page shares a template, the page is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled, blocked = F.col("fit").isNotNull().cast("int"), (F.col("fit.verdict") == "block").cast("int")
    paths = rows.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum(labelled).alias("labelled"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"))
    tree = path_templates(materialize(paths, "paths"))
    prior = tree.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    purity = (F.sum("blocked") + PRIOR * prior) / (F.sum("labelled") + PRIOR)
    bad = tree.groupBy("host", "template").agg(purity.alias("purity"), F.sum("labelled").alias("known"))
    bad = bad.where((F.col("purity") >= REJECT_FROM) & (F.col("known") > 0)).select("host", "template")
    rejected = tree.join(bad, ["host", "template"], "left_semi").select("host", "path", F.lit("block").alias("learned"))
    return rows.join(rejected, ["host", "path"], "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "learned", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), RULES)
