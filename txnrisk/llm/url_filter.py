"""Allows or blocks urls by rules and, where no rule fits, by what their host's other urls teach.

The paths of a host form a tree of templates. At each level, segments that few urls share are variable and
become ``*``; the others, of which a node can have only a few, are kept. Branches whose labelled urls are blocked
about equally often are merged. A template is blocked if nearly all of its labelled urls are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, saved

#: Verdict, host and path of each rule of the page filter.
PAGE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case, and then up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``verdict, rule``, else null. A rule fits its host and all subdomains, where the path starts with its path."""
    fits = [(F.concat(F.lit("."), host).endswith(F.lit("." + h)) & path.startswith(F.lit(p)), F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
            for v, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))]
    return F.coalesce(*(F.when(fit, rule) for fit, rule in fits)) if fits else F.lit(None).cast("struct<verdict:string,rule:string>")


def merged_branches(branches: DataFrame) -> DataFrame:
    """``host, template, step, name``: one name for neighbouring branches, by share of blocked urls, that a two-proportion test can't tell apart.

    Branches without labelled urls are alike. A node has few branches, so each window is small.
    """
    by_share = Window.partitionBy("host", "template").orderBy("share", "step")
    n = F.col("bad") + F.col("good")
    before = {c: F.lag(c).over(by_share) for c in ("bad", "good", "share")}
    m = before["bad"] + before["good"]
    pooled = (F.col("bad") + before["bad"]) / F.nullif(n + m, F.lit(0))
    apart = F.abs(F.col("share") - before["share"]) > 1.96 * F.sqrt(pooled * (1 - pooled) * (1 / F.nullif(n, F.lit(0)) + 1 / F.nullif(m, F.lit(0))))
    new = F.coalesce(apart, F.lit(False)) | F.coalesce((n > 0) & (m == 0), F.lit(False))
    grouped = branches.withColumn("share", F.col("bad") / F.nullif(n, F.lit(0))).withColumn("_new", new.cast("int")).withColumn(
        "_group", F.sum("_new").over(by_share))
    names = F.array_join(F.array_sort(F.collect_set("step").over(Window.partitionBy("host", "template", "_group"))), "|")
    return grouped.select("host", "template", "step", names.alias("name"))


def path_templates(urls: DataFrame, levels: int = 4, rare: float = 0.05) -> DataFrame:
    """``urls`` (``host``, ``path``, nullable boolean ``bad``) with their ``template``.

    A segment is variable if less than ``rare`` of the urls at its node have it. What lies below ``levels`` segments is variable too.
    """
    rows = urls.withColumn("template", F.array().cast("array<string>"))
    steps = F.filter(F.split("path", "/"), lambda s: s != "")
    labels = [F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")]
    for level in range(levels):
        rows = saved(rows.withColumn("_step", F.coalesce(F.get(steps, F.lit(level)), F.lit(""))), "urls")
        at = ["host", "template"]
        common = rows.groupBy(*at, "_step").agg(F.count("*").alias("_n")).join(rows.groupBy(*at).agg(F.count("*").alias("_all")), at).filter(
            (F.col("_n") >= rare * F.col("_all")) | (F.col("_step") == "")).select(*at, "_step", F.col("_step").alias("_kept"))
        rows = saved(rows.join(common, [*at, "_step"], "left").withColumn("step", F.coalesce("_kept", F.lit("*"))).drop("_step", "_kept"), "steps")
        names = saved(merged_branches(rows.groupBy(*at, "step").agg(*labels)), "branches")
        rows = rows.join(names, [*at, "step"]).withColumn(
            "template", F.when(F.col("name") == "", F.col("template")).otherwise(F.array_append("template", F.col("name")))).drop("step", "name")
    return rows


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labels: Column | None = None, purity: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (columns of these names are replaced).

    The urls that rules decide are labelled by them, others by ``labels``, a boolean column that is true for urls to block and
    may be null. A template is blocked if ``(blocked + 1) / (labelled + 2)`` of its urls is at least ``purity``, so one without
    labelled urls is allowed. Null urls have an empty host and path. Repeated rows count again.
    """
    new = ["host", "path", "rule", "template", "verdict"]
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"),
                        (labels if labels is not None else F.lit(None).cast("boolean")).alias("label"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = saved(path_templates(rows.withColumn("bad", F.coalesce(F.col("fit.verdict") == "block", "label"))), "templates")
    known = F.count("bad")
    blocked = rows.groupBy("host", "template").agg(((F.count_if("bad") + 1) / (known + 2) >= purity).alias("blocked"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return rows.join(blocked, ["host", "template"]).select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in new], "host", "path", F.col("fit.rule").alias("rule"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template")
