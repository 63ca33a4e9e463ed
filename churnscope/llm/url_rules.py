"""Judging urls by many pattern rules, of which each url meets only a few.

Every rule is indexed by one of its literal tokens, the one that is rarest among the urls. The tokens
of a url fetch the rules indexed by them, and only those run their regular expression. Only built-in
column functions are used.

A rule is a host and the start of a path, like `example.com/en/`, and also fits all subdomains. In a
rule, `*` stands for any characters and a `$` at its end for the end of the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.tables import fits_broadcast

RULES = "rule string, verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Pages that hold forms, lists or files instead of prose.
PAGES_WITHOUT_PROSE = [
    "*/login*",
    "*/signup*",
    "*/cart/*",
    "*/checkout/*",
    "*/wp-admin/*",
    "*/search/*",
    "*/tag/*",
    "*.css$",
    "*.gif$",
    "*.jpg$",
    "*.js$",
    "*.json$",
    "*.mp4$",
    "*.pdf$",
    "*.png$",
    "*.xml$",
    "*.zip$",
]


def host_of(url: Column) -> Column:
    """What stands behind the first `://`, up to the path, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path behind the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _patterns(rules: DataFrame) -> DataFrame:
    """The rules with their regular expression and the tokens that every url they fit must have.

    A token next to `*`, or at the end of a rule that fits longer paths, can be part of a longer one
    in the url, so it doesn't count.
    """
    ends = F.endswith("rule", F.lit("$"))
    literal = F.replace(F.when(ends, F.expr("left(rule, length(rule) - 1)")).otherwise(F.col("rule")), F.lit("*"), F.lit(r"\E.*\Q"))
    pattern = F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?\Q"), literal, F.when(ends, r"\E\z").otherwise(r"\E"))
    tokens = F.regexp_extract_all("rule", F.lit(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])"), F.lit(0))
    return rules.where("rule is not null").distinct().select("rule", "verdict", pattern.alias("pattern"), tokens.alias("tokens"))


def _small(frame: DataFrame) -> DataFrame:
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def rule_index(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule under the token of it that the fewest `sites` (site, tokens) have; an empty one if it has none."""
    known = _patterns(rules)
    held = known.select(F.explode("tokens").alias("token")).distinct()
    counts = sites.select(F.explode("tokens").alias("token")).join(_small(held), "token").groupBy("token").count()
    rarest = (
        known.select("rule", F.explode("tokens").alias("token"))
        .join(counts, "token", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
    )
    return known.drop("tokens").join(rarest, "rule", "left").withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """Each url with its host, its path, the rule that decides and that rule's verdict.

    Of several rules that fit, one without `*` and `$` goes before all others, then the longest one
    wins, then the last in alphabetical order. Without any, rule is null and the verdict `default`. A
    null url, or one without `://`, has an empty host and path. Repeated rows stay. An empty table
    gives an empty table.
    """
    url = F.col(url_column)
    sites = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    site = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.regexp_extract_all(site, F.lit("[0-9A-Za-z]+"), F.lit(0)), F.array(F.lit(""))))
    asked = sites.withColumn("tokens", tokens)
    rank = F.struct((~F.col("rule").rlike(r"[*$]")).alias("plain"), F.length("rule").alias("length"), "rule", "verdict")
    fits = (
        asked.select("id", "host", "path", F.explode("tokens").alias("token"))
        .join(_small(rule_index(asked, rules)), "token")
        .where(F.regexp_like(site, F.col("pattern")))
        .select("id", "host", "path", rank.alias("best"), F.lit(0).alias("copies"))
    )
    none = F.lit(None).cast(fits.schema["best"].dataType)
    return (
        sites.select("*", none.alias("best"), F.lit(1).alias("copies"))
        .union(fits)
        .groupBy("id", "host", "path")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1).cast("long"), "copies")),
        )
        .drop("col")
    )
