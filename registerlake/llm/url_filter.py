"""URL filtering that follows redirects and canonical links."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerlake.operators.components import connected_components
from registerlake.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
_LINK = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(hosts: Column, paths: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the beginning of a path, as in ``example.org/docs/``.
    It fits its host and all subdomains. Rules are looked up by host and path
    beginning, so a URL costs the same with few rules and with very many.
    """
    known = {rule for rule, _ in rules}
    depth = max([rule.split("/", 1)[0].count(".") + 1 for rule in known], default=0)
    lengths = sorted({len(rule) - rule.index("/") for rule in known})

    @F.pandas_udf("string")
    def longest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for host, path in batches:
            found = []
            for h, p in zip(host, path):
                labels = h.split(".")[-depth:] if depth else []
                tails = [".".join(labels[i:]) for i in range(len(labels))]
                fits = [t + p[:n] for t in tails for n in lengths if len(p) >= n and t + p[:n] in known]
                found.append(max(fits, key=len, default=None))
            yield pd.Series(found, dtype=object)

    return longest(hosts, paths)


def address(url: Column) -> Column:
    """What a URL leads to: host, path and query; null without ``://`` or host.

    An empty path is the same as ``/``; the fragment never reaches the server.
    """
    host, rest = host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host != "", F.concat(host, F.when(rest.startswith("/"), "").otherwise("/"), rest))


def link_target(page: Column, link: Column) -> Column:
    """Complete URL of a link on the page at the address ``page``; null if it has none."""

    def joined(base: str, to: str) -> str | None:
        try:
            return urljoin(base, to)
        except ValueError:
            return None

    @F.pandas_udf("string")
    def resolved(bases: pd.Series, links: pd.Series) -> pd.Series:
        return pd.Series([joined(base, to) for base, to in zip(bases, links)], dtype=object)

    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).otherwise(
        resolved(F.concat(F.lit("http://"), page), link))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, component) for every row of ``pages``.

    ``rules`` pairs a rule with ``allow`` or ``block``; the longest rule that
    fits a URL decides. Pages that no rule fits follow their aliases: URLs are
    aliases if redirects (``redirects``: from_url, to_url), canonical links or
    refresh tags in the pages' html connect them, over any number of steps.
    URLs that differ in host, path or query are different ones otherwise. If a rule allows an alias, the page is
    allowed; else, if a rule blocks one, it is blocked; else it is allowed.

    Null URLs and URLs without ``://`` have an empty host and path, no rule and
    no aliases, and are allowed. Repeated rows each get a row; an empty table
    gives an empty result; other columns are ignored.
    """
    verdicts = F.create_map(*[F.lit(x) for pair in rules for x in pair]) if rules else None
    found = pages.select("page_id", address(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         F.regexp_extract(F.coalesce("html", F.lit("")), _LINK, 1).alias("canonical"),
                         F.regexp_extract(F.coalesce("html", F.lit("")), _REFRESH, 1).alias("refresh"))
    judged = staged(found.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)), "pages")
    targets = F.explode(F.array("canonical", "refresh"))
    links = judged.select(F.col("node").alias("a"), targets.alias("to")).where("a is not null and to <> ''")
    edges = [links.select("a", address(link_target(F.col("a"), F.col("to"))).alias("b"))]
    if redirects is not None:
        edges.append(redirects.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")))
    linked = edges[0]
    for more in edges[1:]:
        linked = linked.unionAll(more)
    groups = connected_components(linked)
    decision = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    groups = staged(groups, "aliases")
    # Every address in the graph counts, whether or not it is among the pages.
    host, path = F.substring_index("node", "/", 1), F.regexp_extract("node", r"(?s)^[^/]*([^?]*)", 1)
    decided = staged(groups.withColumn("rule", matching_rule(host, path, rules)).where("rule is not null")
                     .groupBy("component").agg(F.min(decision).alias("inherited")), "decided")  # "allow" sorts first
    return (judged.join(groups, "node", "left").join(decided, "component", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(decision, "inherited", F.lit(ALLOW)).alias("verdict"),
                    F.coalesce("component", "node").alias("component")))
