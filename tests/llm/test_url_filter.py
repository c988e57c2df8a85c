import random
import re

from spinledger.llm import queries
from spinledger.llm.url_filter import apply_url_rules, filter_allowed_pages
from spinledger.session import settings
from tests.compare import sort_rows, rows
from tests.llm.samples import make_df, read_stored_rows, with_clashing_columns


def brute_force(pages, rules, default="allow") -> list[tuple]:
    results = []
    for page_id, url in pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        results.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, default))[2:],
            )
        )
    return sort_rows(results)


def run_url_filter(spark, pages, rules, **options) -> list[tuple]:
    tables = [
        make_df(spark, pages, page_id="int64", url="str"),
        make_df(spark, rules, verdict="str", host="str", path="str").selectExpr(
            "*", "1 AS key"
        ),
    ]
    return rows(apply_url_rules(with_clashing_columns(tables[0]), tables[1], **options))


def test_nested_rules_apply_across_partitions(spark):
    rng = random.Random(5)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("xy/\U0010ffff", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(3))
        for _ in range(120)
    ]
    pages = [(i, f"https://{generate_host(4)}{generate_path(5)}") for i in range(1_000)]
    pages += [(i, "http://a.ab/xy") for i in range(1_000, 1_500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert run_url_filter(spark, pages, rules, default="block") == brute_force(
            pages, rules, "block"
        )


def test_handles_edge_case_urls_and_rules(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.org",
        "http://Éx.org?a=/es/",
    ]
    urls += [
        "x://example.org/ES/",
        "http://notexample.org/es/#top",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://a.net/?to=http://example.org/es/",
        "http://example.org/es/\n" + "x" * 100_000,
    ]
    pages = [*enumerate(urls), (None, urls[6]), (6, urls[6]), (6, urls[7])]
    rules = [
        ("allow", "org", "/"),
        ("allow", "example.org", "/es/"),
        ("allow", "org", "/"),
    ]
    unnormalized = [("block", "Example.ORG", "/es/"), ("block", "net", None)]
    invalid = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/e"),
        ("maybe", "org", "/E"),
    ]
    normalized = [("block", "example.org", "/es/"), ("block", "net", "")]
    assert run_url_filter(spark, pages, rules + unnormalized + invalid) == brute_force(
        pages, rules + normalized
    )


def test_handles_deeply_nested_rules(spark):
    rules = [(("allow", "block")[n % 2], "org", "/" + "x" * n) for n in range(40)]
    pages = [(n, f"http://a.org/{'x' * n}y") for n in range(50)]
    assert run_url_filter(spark, pages, rules) == brute_force(pages, rules)


def test_drops_blocked_pages_and_leaves_allowed_pages_unchanged(spark):
    input_rows = [
        (1, "http://a.com/de/"),
        (1, "http://a.com/fr/"),
        (None, None),
        (None, None),
    ]
    pages = with_clashing_columns(
        make_df(spark, input_rows, page_id="int64", url="str")
    )
    rules = make_df(spark, queries.URL_RULES, verdict="str", host="str", path="str")
    assert rows(filter_allowed_pages(pages, rules)) == rows(pages)[1:]


def test_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES) == []
    assert run_url_filter(spark, [(1, "http://a.org/b")], []) == [
        (1, "a.org", "/b", None, "allow")
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force(
        read_stored_rows(corpus_dir, "pages", "page_id", "url"), queries.URL_RULES
    )
    assert len({row[3] for row in expected}) == len(queries.URL_RULES) + 1
    assert rows(queries.get_url_verdicts(spark, corpus_dir)) == expected
