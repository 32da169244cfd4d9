import random
import re

import duckdb
import pyarrow.parquet as pq

from skytally.llm import queries, queries_sql
from skytally.llm.url_filter import apply_url_rules
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force_rule_match(url, rules, default_verdict):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default_verdict))[2:]


def test_verdicts_match_reference_sql(spark, mission_dir):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{mission_dir}/pages.parquet"))
        expected = connection.sql(queries_sql.URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.get_url_verdicts(spark, mission_dir), expected)


def test_nested_rules_apply_across_range_partitions(spark, many_tasks):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", "😀", "\uffff"], k=rng.randint(1, 4))
        )
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ] + [("a", "", "allow")]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(1000)] + [
        f"http://ab.a/a{i}" for i in range(500)
    ]
    verdicts_df = apply_url_rules(
        make_df(spark, enumerate(urls), PAGES), make_df(spark, rules, RULES), "block"
    )
    assert_same_rows(
        verdicts_df,
        [
            (i, url, *brute_force_rule_match(url, rules, "block"))
            for i, url in enumerate(urls)
        ],
    )


def test_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://Example.ORG",
        "x://notexample.org/es/",
        "x://example.org?a=/es/",
    ]
    urls += [
        "x://É.example.org/ES/#/es/",
        "a?b://example.org/es/\n://c",
        "x://" + "a." * 20_000 + "example.org/es/",
    ]
    rules = [
        ("example.org", "/es/", "allow"),
        ("example.org", "/es/", "block"),
        ("org", "", "block"),
    ]
    raw_rules = [
        *rules[:2],
        rules[0],
        ("ORG", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
    ]
    pages = [(None, url) for url in urls * 2]
    verdict_rows = apply_url_rules(
        with_conflicting_columns(make_df(spark, pages, PAGES)),
        make_df(spark, raw_rules, RULES),
    ).collect()
    assert_conflicting_columns_preserved(verdict_rows)
    results = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in verdict_rows
    ]
    assert_same_rows(
        results,
        [(url, *brute_force_rule_match(url, rules, "allow")) for _, url in pages],
    )


def test_empty_tables(spark):
    empty_rules_df = make_df(spark, [], RULES)
    assert apply_url_rules(make_df(spark, [], PAGES), empty_rules_df).count() == 0
    assert apply_url_rules(
        make_df(spark, [(1, "x://a/b")], PAGES), empty_rules_df
    ).first()[2:] == ("a", "/b", None, "allow")
