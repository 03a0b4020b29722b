"""URL filters that propagate allow and block rules through redirects and canonical links.

A blocked site stays blocked under its aliases: URLs linked by redirects or canonical links, in
either direction and over any number of hops, form one connected component and share its verdict.
Everything runs in the JVM.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm import urls
from spendloom.llm.columns import ascii_lower, pack_columns
from spendloom.operators.components import connected_components
from spendloom.operators.joins import lookup_join, fits_broadcast, join_all_matches
from spendloom.storage.scratch import scratch_table

ALLOW, BLOCK = "allow", "block"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "alias_rule")


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rules_array = F.from_json(F.lit(json.dumps(list(rules))), "ARRAY<ARRAY<STRING>>")
    return (
        spark.range(0, 1, 1, 1)
        .select(F.explode(rules_array).alias("rule"))
        .selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add an allow or block verdict to every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match takes precedence,
    and ties go to allow. ``redirects`` (``url``, ``target``) adds a crawler's redirect log to the
    canonical links and meta refresh redirects found in the pages. Aliases need not be in ``pages``.

    Adds ``host``, ``path``, ``rule`` (the direct match), ``verdict`` and ``alias_rule``. A direct
    match always takes precedence. A URL without one is blocked if an alias is blocked and no alias
    is explicitly allowed; ``alias_rule`` then holds the deciding allow or block rule. All other URLs
    are allowed, including null URLs and those without ``://``, whose host and path are empty. Null
    or empty HTML declares no aliases, and long HTML is not truncated. Duplicate rows each get a
    verdict, and empty input gives an empty result.
    """
    url = F.col("url")
    aliases = connected_components(_build_alias_edges(pages, redirects))
    aliases = aliases.withColumnRenamed("node", "address")
    parsed_pages = pages.select(
        pack_columns(pages, RESULT_COLUMNS),
        "page_id",
        urls.normalize_url(url).alias("address"),
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
    )
    addresses = parsed_pages.select("address").union(aliases.select("address")).dropna()
    direct_matches = scratch_table(_match_direct_rules(addresses, rules))
    decisions = scratch_table(
        direct_matches.join(
            _resolve_alias_rules(aliases, direct_matches), "address", "full"
        )
    )
    return lookup_join(
        parsed_pages, decisions, "address", distinct_by=["page_id"]
    ).selectExpr(
        "row.*",
        "host",
        "path",
        "rule",
        f"if(coalesce(allows, alias_allows, true), '{ALLOW}', '{BLOCK}') AS verdict",
        "if(rule IS NULL, alias_rule, NULL) AS alias_rule",
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    links = pages.select(
        "url", F.explode(urls.extract_aliases(F.col("html"))).alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    target = urls.resolve_url(F.col("target"), F.col("url"))
    return links.select("url", F.explode(F.array(target)).alias("target")).select(
        urls.normalize_url(F.col("url")).alias("a"),
        urls.normalize_url(F.col("target")).alias("b"),
    )


def _is_allow_verdict(verdict: Column) -> Column:
    invalid_verdict_error = F.raise_error(
        f"a rule's verdict must be {ALLOW} or {BLOCK}"
    )
    return F.when(verdict.isin(ALLOW, BLOCK), verdict == ALLOW).otherwise(
        invalid_verdict_error
    )


def _match_direct_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``allows`` flag for each address with a match.

    Rules are matched with an equi-join on the host and its parent domains. If the rules table is
    too large to broadcast, domains shared by many URLs are salted to avoid skew.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        _is_allow_verdict(F.col("verdict")).alias("allows"),
    )
    address = F.col("address")
    domains = F.explode(urls.parent_domains(urls.extract_host(address)))
    address_domains = addresses.select(
        address, urls.extract_path(address).alias("path"), domains.alias("domain")
    )
    if fits_broadcast(rules):
        candidates = address_domains.join(F.broadcast(rules), "domain")
    else:
        candidates = join_all_matches(
            rules, address_domains.distinct(), "domain", ["address"]
        )
    return (
        candidates.where("startswith(path, prefix)")
        .selectExpr("address", "domain || prefix AS rule", "allows")
        .groupBy("address")
        .agg(F.expr("max(struct(length(rule), allows, rule)) AS best"))
        .select("address", "best.rule", "best.allows")
    )


def _resolve_alias_rules(aliases: DataFrame, direct_matches: DataFrame) -> DataFrame:
    """Return the deciding rule of each alias's connected component, preferring allow rules."""
    component_rules = scratch_table(
        aliases.join(direct_matches, "address")
        .groupBy("component")
        .agg(F.expr("max(struct(allows, length(rule), rule)) AS best"))
        .selectExpr(
            "component", "best.rule AS alias_rule", "best.allows AS alias_allows"
        )
    )
    return (
        lookup_join(aliases, component_rules, "component", distinct_by=["address"])
        .drop("component")
        .dropna()
    )
