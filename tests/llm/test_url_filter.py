"""Tests for URL rule matching and host reputation scoring. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from gemtally.llm import jobs, url_filter
from gemtally.llm.url_filter import compute_host_reputation, classify_urls
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import table


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def make_outcomes_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), is_bad=pa.bool_())


def make_crawl_data(spark, host_counts):
    """Build pages and outcomes from each host's (bad, good) page counts, plus one unlabelled page per host."""
    visits = [
        (host, label)
        for host, (bad, good) in host_counts.items()
        for label in [True] * bad + [False] * good + [None]
    ]
    pages = make_pages_df(
        spark, [(n, f"https://{host}/page") for n, (host, _) in enumerate(visits)]
    )
    return pages, make_outcomes_df(
        spark, [(n, label) for n, (_, label) in enumerate(visits)]
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://com/de/#top": ("com", "/de/", "com/de/", "block"),
        "http://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "http://a.com/de/"
        + "x" * 500_000: ("a.com", "/de/" + "x" * 500_000, "com/de/", "block"),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, "http://com/de/#top")]
    pages = make_pages_df(spark, rows)
    classified_df = classify_urls(
        pages,
        compute_host_reputation(pages, make_outcomes_df(spark, [])),
        jobs.URL_RULES,
    )
    assert_same_rows(
        classified_df.select(classified_df.columns[:5]),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


@pytest.mark.parametrize("lookup_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_reputation_pools_labels_across_domain_hierarchy(
    spark, many_tasks, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(url_filter, "MAX_LOOKUP_BYTES", lookup_bytes)
    allowed = {
        f"{sub}.fine{n}.{suffix}": (1, 19)
        for sub in "ab"
        for n in range(8)
        for suffix in ("test", "co.uk")
    }
    allowed |= {
        "unlucky.fine0.test": (2, 0),
        "unseen.test": (0, 0),
        "unseen.co.uk": (0, 0),
        "10.0.0.1": (0, 9),
    }
    blocked = {f"{sub}.spam.co.uk": (19, 1) for sub in "abc"} | {
        f"junk{n}.invalid": (10, 0) for n in range(12)
    }
    blocked |= {
        "new.spam.co.uk": (0, 0),
        "me@a.spam.co.uk.:8080": (0, 0),
        "small.invalid": (3, 0),
        "10.1.0.1": (30, 0),
    }
    pages, outcomes = make_crawl_data(spark, allowed | blocked)
    reputation = compute_host_reputation(pages, outcomes)
    verdicts = dict(
        collect_rows(classify_urls(pages, reputation).select("host", "verdict"))
    )
    assert verdicts == dict.fromkeys(allowed, "allow") | dict.fromkeys(blocked, "block")
    allowlisted_df = classify_urls(
        pages, reputation, [url_filter.UrlRule("allow", "spam.co.uk")]
    ).filter("rule IS NOT NULL")
    assert set(collect_rows(allowlisted_df.select("verdict"))) == {("allow",)}


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = random.Random(1)
    true_shares = {f"h{n}.one.test": rng.betavariate(3, 7) for n in range(400)}
    bad_counts = {
        host: sum(rng.random() < share for _ in range(8))
        for host, share in true_shares.items()
    }
    reputation = compute_host_reputation(
        *make_crawl_data(
            spark, {host: (count, 8 - count) for host, count in bad_counts.items()}
        )
    )
    estimates = collect_rows(reputation.select("site", "bad_share", "bad_share_low"))
    shrinkage_error = sum(
        (share - true_shares[host]) ** 2 for host, share, _ in estimates
    )
    assert shrinkage_error < 0.55 * sum(
        (bad_counts[host] / 8 - share) ** 2 for host, share in true_shares.items()
    )
    assert (
        0.9
        < sum(lower_bound < true_shares[host] for host, _, lower_bound in estimates)
        / len(true_shares)
        < 0.99
    )


def test_posteriors_match_python_hierarchical_shrinkage(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PRIOR_PAGES", (8.0, 8.0))
    rng = random.Random(2)
    names = [
        f"{sub}.{domain}.{suffix}"
        for sub in "abc"
        for domain in "xy"
        for suffix in ("test", "invalid")
    ]
    host_counts = {name: (rng.randrange(9), rng.randrange(9)) for name in names}

    def compute_posterior(host):
        levels = [
            [n for name, n in host_counts.items() if name.endswith(suffix)]
            for suffix in ("", host[3:], host[1:], host)
        ]
        counts = [
            (sum(bad for bad, _ in level), sum(map(sum, level))) for level in levels
        ]
        prior_share = 0.5
        prior_pages = 1
        for (parent_bad, parent_pages), (child_bad, child_pages) in zip(
            counts, counts[1:]
        ):
            effective_pages = prior_pages + parent_pages - child_pages
            prior_share = (
                prior_pages * prior_share + parent_bad - child_bad
            ) / effective_pages
            prior_pages = 1 / (1 / 8 + 1 / effective_pages)
        return (
            child_bad + prior_pages * prior_share,
            child_pages - child_bad + prior_pages * (1 - prior_share),
        )

    estimates = collect_rows(
        compute_host_reputation(*make_crawl_data(spark, host_counts)).select(
            "site", "bad_share", "bad_share_low"
        )
    )
    assert len(estimates) == len(host_counts)
    for host, share, lower_bound in estimates:
        alpha, beta = compute_posterior(host)
        assert share == pytest.approx(alpha / (alpha + beta))
        assert lower_bound == pytest.approx(
            sorted(rng.betavariate(alpha, beta) for _ in range(20_000))[1_000], abs=0.01
        )


def test_handles_duplicate_and_null_outcomes_and_empty_tables(spark):
    outcomes = make_outcomes_df(
        spark, [(1, True), (1, False), (1, True), (2, None), (None, True), (9, True)]
    )
    pages = make_pages_df(
        spark, [(page_id, "http://a.test/") for page_id in (1, 2, None)]
    )
    assert collect_rows(
        compute_host_reputation(pages, outcomes).select(
            "site", "pages", "labelled", "bad"
        )
    ) == [("a.test", 3, 1, 1)]
    empty_reputation = compute_host_reputation(make_pages_df(spark, []), outcomes)
    assert (
        collect_rows(
            classify_urls(make_pages_df(spark, []), empty_reputation, jobs.URL_RULES)
        )
        == []
    )
    assert (
        collect_rows(classify_urls(pages, empty_reputation).select("verdict"))
        == [("allow",)] * 3
    )


def test_job_classifies_every_page_without_python_udfs(spark, sample_data):
    classified_df = jobs.url_verdicts(spark, sample_data("0.01"))
    assert_same_rows(
        classified_df.select("page_id"),
        jobs.read_table(spark, sample_data("0.01"), "pages").select("page_id"),
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
