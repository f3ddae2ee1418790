"""Test URL rule matching against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import col, xxhash64

from pairloom.llm import jobs, jobs_sql, prefix_sweep
from pairloom.llm.url_rules import apply_url_rules
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "net/",
        "://",
        "http:///en/",
        "http://net",
        "http://net/",
        "http://anet/",
        "http://.net/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x",
        "http://example.net/EN/",
        "http://example.net:80/en/",
        "http://İ.net/\n",
    ),
    *(
        "http://example.net?/en/",
        "http://a.org#/fr/",
        "x://a.com/?u=http://b.net/",
        "http://net./",
        "a://😀.net/é",
    ),
    "http://" + "sub." * 300 + "example.net/en/" + "long/" * 20_000,
]


def expected_rule_match(url, rules, default):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else default,
        url,
    )


def test_matches_reference_with_nested_rules_skewed_hosts_and_edge_cases(spark):
    rng = random.Random(0)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "net"], k=rng.randint(1, max_labels))
        )

    def random_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/é", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        *jobs.URL_RULES,
        *(
            (random_host(3), random_path(3), rng.choice(["allow", "block"]))
            for _ in range(150)
        ),
    ]
    urls = (
        EDGE_CASE_URLS
        + [f"https://{random_host(4)}{random_path(4)}" for _ in range(1000)]
        + ["http://hot.example.net/en/"] * 500
    )
    pages = [*enumerate(urls), (20, urls[20]), (None, urls[21]), (None, urls[21])]
    raw_rules = [
        *rules,
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("AB", None, "allow"),
    ]

    result_df = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES)),
        spark.createDataFrame(raw_rules, RULES),
        "block",
    )

    assert_same_rows(
        result_df,
        [
            (page_id, *expected_rule_match(url, [*rules, ("ab", "", "allow")], "block"))
            for page_id, url in pages
        ],
    )


def test_handles_empty_pages_and_empty_rules(spark):
    pages_df = spark.createDataFrame([(1, "a://b/c")], PAGES)
    rules_df = spark.createDataFrame(jobs.URL_RULES, RULES)
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)),
        [(1, "b", "/c", None, "allow", "a://b/c")],
    )


def test_skewed_key_is_spread_across_range_partitions(spark):
    probes_df = spark.range(20_000).selectExpr("id AS row", "'net.hot.' AS key")
    range_index = prefix_sweep._find_range_index(
        col("key"), xxhash64("row"), prefix_sweep._compute_range_boundaries(probes_df)
    )
    assert (
        max(count for _, count in probes_df.groupBy(range_index).count().collect())
        < 2000
    )


def test_filter_urls_matches_sql_without_python_udfs_or_joins(
    spark, sample_dir, capsys
):
    result_df = jobs.filter_urls(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Join|Cartesian|RDD", capsys.readouterr().out
    )
    assert_same_table(result_df, run_sql(jobs_sql.URL_VERDICTS_SQL, sample_dir))
