"""Allow or block pages using host and path rule lists of any size."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
)

from pairloom.llm.prefix_sweep import with_matching_prefixes
from pairloom.llm.staging import keep, staging
from pairloom.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Separates the host from the path in a key. Neither can contain this character.
_SEPARATOR = "?"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule`` (or null), ``verdict`` and ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches a page on its host or any subdomain if
    the rule's path is a prefix of the page's path. The longest matching rule wins, with ties broken by the longer host.
    If no rule matches, the verdict is ``default``. Host matching ignores ASCII case; paths are compared unchanged.

    A URL that is null or has no ``://`` gets an empty host and path. Every row of ``pages`` produces one output row,
    even with a null or duplicate id, and extra columns are ignored. A rule without a host or verdict is ignored, a rule
    without a path matches all paths, and block takes precedence if a rule is listed with both verdicts. Either table
    may be empty, and URLs are never truncated for comparison.

    Matching uses two prefix sweeps: the first finds the listed hosts that match each page, and the second finds the
    longest matching path for each of those hosts.
    """
    require_columns(pages, ["page_id", "url"], "The table of pages")
    rules = _deduplicate_rules(
        require_columns(rules, ["host", "path", "verdict"], "The table of rules")
    )
    url = coalesce("url", lit(""))
    parsed = pages.select(
        monotonically_increasing_id().alias("row"),
        struct(
            "page_id",
            _lowercase_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias(
                "host"
            ),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
            "url",
        ).alias("page"),
    )
    host_prefixes = rules.select(
        _reverse_host("host").alias("prefix"), col("host").alias("value")
    ).distinct()
    with staging(pages.sparkSession, "urls") as stage:
        host_matches = with_matching_prefixes(
            stage(parsed).withColumn("key", _reverse_host("page.host")), host_prefixes
        )
        host_matches = keep(
            host_matches.select(
                "row", "page", explode_outer("stack").alias("listed_host")
            ),
            "listed-hosts",
        )

    rule_name = concat("host", "path")
    priority = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    path_prefixes = rules.select(
        concat_ws(_SEPARATOR, "host", "path").alias("prefix"), priority.alias("value")
    )
    is_listed = col("listed_host").isNotNull()
    probes = host_matches.where(is_listed).withColumn(
        "key", concat_ws(_SEPARATOR, "listed_host", "page.path")
    )
    path_matches = with_matching_prefixes(probes, path_prefixes).select(
        "row", "page", try_element_at("stack", lit(-1)).alias("top")
    )
    best_matches = path_matches.groupBy("row", "page").agg(F.max("top").alias("winner"))
    return best_matches.unionByName(
        host_matches.where(~is_listed).select("row", "page"), allowMissingColumns=True
    ).select(
        "page.page_id",
        "page.host",
        "page.path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        "page.url",
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where((col("host") != "") & col("verdict").isNotNull())
    keys = _lowercase_ascii(col("host")).alias("host"), coalesce("path", lit("")).alias(
        "path"
    )
    return valid_rules.groupBy(*keys).agg(F.max("verdict").alias("verdict"))


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    """Convert ``www.example.net`` to ``net.example.www.``, so only the host and its parent domains match as prefixes."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))
