"""Allow and block rules for page urls, carried over redirects and canonical links.

Every url is first judged by the longest rule that fits it. Pages without a
rule take part in one more step: pages that redirect to each other or name the
same canonical page are aliases, and a block of one of them blocks the others.
A page that a rule allows stays allowed whatever its aliases are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.llm.components import connected_components
from leaguecast.llm.documents import read_table
from leaguecast.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Where a page names its canonical address, or sends the reader on.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct ``rule``, ``verdict``; null if none fits."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits)


def _address(url: Column, query: bool = True) -> Column:
    """Host, path and query, as servers treat them alike: no scheme, fragment or last slash of the path."""
    parts = [url_host(url), F.regexp_replace(url_path(url), "/+$", "")]
    return F.nullif(F.concat(*parts, *([F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)] if query else [])), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rule`` is null where the verdict is not a rule's. A null url, or one
    without ``://``, has an empty host and path and is allowed. Links to a
    relative address stay on the page's host. A link with a query that no page
    has leads to the page without it, if there is one.
    """
    host, path = F.coalesce(url_host(F.col("url")), F.lit("")), F.coalesce(url_path(F.col("url")), F.lit(""))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"), longest_rule(host, path, rules).alias("own"))

    target = F.explode(F.array(*(F.when(F.col("html").contains("<"), F.nullif(F.regexp_extract("html", p, 1), F.lit(""))) for p in (CANONICAL, REDIRECT))))
    links = pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select("url", target.alias("target")).where("target IS NOT NULL AND url IS NOT NULL")
    links = links.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))
    absolute = F.when(F.col("target").contains("://"), F.col("target")).when(
        F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")
    ).otherwise(F.concat(F.lit("http://"), url_host(F.col("url")), F.when(F.col("target").startswith("/"), "").otherwise("/"), "target"))
    edges = links.select(_address(F.col("url")).alias("a"), _address(absolute).alias("exact"), _address(absolute, query=False).alias("plain"), absolute.alias("target"))
    edges = cut_lineage(edges)
    wanted = edges.where("exact <> plain").select(F.explode(F.array("exact", "plain")).alias("node")).distinct()
    known = cut_lineage(judged.select(_address(F.col("url")).alias("node")).join(wanted, "node", "left_semi").distinct())
    edges = edges.join(known.withColumnRenamed("node", "exact").withColumn("has_exact", F.lit(True)), "exact", "left")
    edges = edges.join(known.withColumnRenamed("node", "plain").withColumn("has_plain", F.lit(True)), "plain", "left")
    edges = edges.select("a", F.when(F.col("has_exact").isNull() & F.col("has_plain"), F.col("plain")).otherwise(F.col("exact")).alias("b"), "target")
    aliases = connected_components(edges)

    rule_of_target = longest_rule(url_host(F.col("target")), url_path(F.col("target")), rules)["verdict"]
    blocked = (
        judged.where("own.verdict = 'block'").select(_address(F.col("url")).alias("node"))
        .unionByName(edges.where(rule_of_target == "block").select(F.col("b").alias("node")))
        .distinct()
    )
    groups = aliases.join(blocked, "node", "left_semi").select("component").distinct()
    tainted = aliases.join(groups, "component", "left_semi").select("node", F.lit("block").alias("taken"))
    out = judged.withColumn("node", _address(F.col("url"))).join(tainted, "node", "left")
    return out.select("page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "taken", F.lit("allow")).alias("verdict"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))


URL_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
  FROM pages
), rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT p.page_id, p.host, p.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id, p.host, p.path
"""
