"""Test URL rules and trust/distrust propagation over the link graph. All hosts are fictitious."""

import numpy as np
import pytest

from tests.llm.support import assert_extra_columns_preserved, add_extra_columns
from tests.support import assert_rows, get_physical_plan
from wavebook.llm import url_filters
from wavebook.llm.queries import URL_RULES, url_verdicts
from wavebook.llm.tables import SCHEMAS
from wavebook.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from wavebook.session import default_settings, local_frame
from wavebook.workspace import checkpoint


def create_pages_df(spark, rows):
    return local_frame(spark, rows, "url string, html string")


def make_page_row(host, *targets):
    return f"http://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark, either_join):
    expected = [
        (
            "HTTP://A.Example.ORG/es/1?q=/x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12#/es/",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, ALLOW),
        ("http://example.org/", "example.org", "/", "org/", ALLOW),
        ("http://É.com/de/\nx://y", "É.com", "/de/\nx://y", "com/de/", BLOCK),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("http://my-casino.com/fr/", "my-casino.com", "/fr/", "com/fr/", ALLOW),
        ("http://my-casino.com/en/", "my-casino.com", "/en/", None, ALLOW),
        ("http://É.com/en/", "É.com", "/en/", None, BLOCK),
        ("http://tied.test/", "tied.test", "/", "tied.test/", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = create_pages_df(spark, [(row[0], None) for row in expected])
    rules = [*URL_RULES, UrlRule(ALLOW, "tied.test"), UrlRule(BLOCK, "tied.test")]
    result_df = classify_urls(
        add_extra_columns(pages_df, "host", "verdict", "site", "_standing"), rules
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), expected)
    assert_extra_columns_preserved(result_df, "site", "_standing")


def test_links_are_extracted_from_full_page_and_deduplicated(spark):
    html = (
        """<A class=x HREF = '//B.test:8080/a'> <a href=http://me@b.test.> <a href="/local">"""
        """<a data-href="http://no.test"> <img src="http://no.test"> <a href="http://a.test/">"""
        + "<a " * 200_000
        + '<a\nhref="https://last.test?x">'
    )
    links_df = extract_host_links(
        create_pages_df(spark, [("http://A.test/", html)] * 2 + [(None, html)])
    )
    assert_rows(links_df.dropna(), [("a.test", "b.test"), ("a.test", "last.test")])


def test_scores_match_exact_pagerank_solution(spark, either_join):
    adjacency = np.random.default_rng(3).random((12, 12)) < 0.2
    np.fill_diagonal(adjacency, False)
    edges = [(str(site), str(target)) for site, target in np.argwhere(adjacency)]
    seeds = [("0", ALLOW), ("1", ALLOW), ("2", BLOCK)]
    scores = propagate_trust(
        local_frame(spark, edges, "site string, target string"),
        local_frame(spark, seeds, "site string, verdict string"),
        damping=0.3,
        tolerance=1e-4,
    ).collect()

    for score_col, matrix, seed_ids in [
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ]:
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.3 * transitions.T, 0.7 * np.isin(range(12), seed_ids)
        )
        actual = {int(row.site): row[score_col] for row in scores}
        assert [actual.get(site, 0) for site in range(12)] == pytest.approx(
            expected, abs=1e-4
        )


def test_hosts_linking_to_spam_are_blocked_unless_trust_exceeds_distrust(spark):
    pages = [
        make_page_row("library.org", "news.test"),
        make_page_row("news.test", "feeder.test"),
        make_page_row("feeder.test", "spam.test"),
        make_page_row("remote.test", "feeder.test"),
        make_page_row("spam.test", "victim.test"),
        make_page_row("victim.test"),
    ]
    valid_seeds = [
        ("library.org", ALLOW, 1.0),
        ("spam.test", BLOCK, 1.0),
        ("news.test", BLOCK, 0.1),
    ]
    edge_case_seeds = [
        (None, BLOCK, 1.0),
        ("victim.test", BLOCK, None),
        ("victim.test", None, 1.0),
        valid_seeds[1],
    ]
    seeds_df = local_frame(
        spark,
        valid_seeds + edge_case_seeds,
        "site string, verdict string, weight double",
    )
    verdicts_df = classify_urls(
        create_pages_df(spark, pages), seeds=seeds_df, distrust_ratio=1
    )
    blocked_df = verdicts_df.where("verdict = 'block'").select("host")
    assert_rows(blocked_df, [("spam.test",), ("feeder.test",), ("remote.test",)])


def test_url_verdicts_match_dense_matrix_solution(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(url_filters, "PART_LINKS", 4)
    rng, n_hosts = np.random.default_rng(8), 30
    hosts = np.array(
        [f"h{n}.{('com', 'net', 'net', 'com', 'org')[n % 5]}" for n in range(n_hosts)]
    )
    adjacency = (rng.random((n_hosts, n_hosts)) < 0.06) | (np.arange(n_hosts) == 1)
    np.fill_diagonal(adjacency, False)
    languages = rng.choice(["de", "de", "fr", "en"], (n_hosts, 4))
    pages = [
        (
            4 * n + k,
            f"http://{hosts[n]}/{language}/",
            make_page_row("", *hosts[adjacency[n]][k::4])[1],
        )
        for (n, k), language in np.ndenumerate(languages)
    ]
    local_frame(spark, pages, SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def solve_pagerank(matrix, seed_mask):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - 0.85 * transitions.T, 0.15 * seed_mask.mean(axis=1)
        )

    is_com, is_org = (np.char.endswith(hosts, tld)[:, None] for tld in ("com", "org"))
    allowed = is_org | is_com & (languages == "fr")
    blocked = is_com & (languages == "de")
    trust = solve_pagerank(adjacency, allowed)
    distrust = solve_pagerank(adjacency.T, blocked)
    blocked_by_graph = (distrust >= 1e-3) & (distrust > 2 * trust)
    assert set(blocked_by_graph[np.char.endswith(hosts, "net")]) == {True, False}

    actual = url_verdicts(spark, str(tmp_path)).toPandas().sort_values("page_id")
    assert list(actual.trust[::4]) == pytest.approx(trust, abs=5e-4)
    assert list(actual.distrust[::4]) == pytest.approx(distrust, abs=5e-4)
    assert list(actual.verdict == BLOCK) == list(
        (blocked | ~allowed & blocked_by_graph[:, None]).ravel()
    )


def test_iterations_shuffle_source_scores_and_sums_but_not_links(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(url_filters, "checkpoint", checkpoint_spy)
    links_df = local_frame(
        spark, [("a", "b"), ("b", "c")], "site string, target string"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        propagate_trust(
            links_df, local_frame(spark, [("a", ALLOW)], "site string, verdict string")
        )
    assert {plan.count("Exchange hashpartitioning") for plan in plans[1:]} == {2}
