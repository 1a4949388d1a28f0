"""URL rules take precedence; other URLs are classified by site, domain and suffix reputation. All URLs are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    lower_ascii,
    has_python_operator,
    read_table_rows,
)
from tests.support import assert_same_rows, frame, collect_sorted
from tidecast.llm import jobs
from tidecast.llm.urls import beta_lower_bound, fit_reputation, classify_urls


def expected_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def outcomes(spark, counts):
    rows = [
        (f"http://{host}/{n}", n < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for n in range(n_pages)
    ]
    rows += [(None, True), ("no scheme", True), ("http://unlabelled.com/", None)]
    return frame(spark, rows, "url string, is_bad boolean")


def test_job_applies_longest_matching_rule(spark, data_dir):
    classified_df = jobs.classify_page_urls(spark, data_dir)
    assert not has_python_operator(classified_df)
    actual = classified_df.collect()
    expected = [
        (page_id, *expected_rule(url))
        for page_id, url in read_table_rows(data_dir, "pages", "page_id, url")
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert row.verdict == jobs.URL_RULES.get(
            row.rule, "block" if row.bad_share_bound > 0.5 else "allow"
        )
        assert 0 <= row.bad_share_bound < row.bad_share < 1


def test_classifies_edge_case_urls_without_labels(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "HTTP://A.Example.ORG/es/X?q=/#f",
        "x://example.org",
        "x://org/?a://b",
    ]
    urls += [
        "x://notexample.org/es/",
        "x://example.org/en/12",
        "x://example.org/EN/12",
        "x://example.org:80/es/",
    ]
    urls += [
        "x://ÉX.com/de/\nmore",
        "x://telecom/de/",
        "x://a.com#/de/",
        "x://a.com/fr/",
        "x://a.com/fr/",
    ]
    pages = frame(spark, [(url,) for url in urls], "url string")
    pages = pages.selectExpr(
        "url", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
    reputation = fit_reputation(outcomes(spark, {}))
    classified_df = classify_urls(pages, reputation, jobs.URL_RULES)
    expected = [
        (
            url,
            *expected_rule(url),
            jobs.URL_RULES.get(expected_rule(url)[2], "allow"),
            "extra",
        )
        for url in urls
    ]
    assert_same_rows(
        collect_sorted(classified_df, "url", "host", "path", "rule", "verdict", "mean"),
        expected,
    )
    assert classify_urls(pages.limit(0), reputation).collect() == []


def test_small_sample_estimates_shrink_towards_domain_and_suffix_priors(
    spark, configure
):
    configure(broadcastBytes=0, hotKeyRows=2)
    counts = {f"{host}.good{n}.com": (1, 20) for n in range(12) for host in "ab"}
    counts |= {f"{host}.spam{n}.biz": (19, 20) for n in range(6) for host in "ab"}
    counts |= {f"{host}.bad.co.uk": (29, 30) for host in "abc"} | {
        "www.fine.co.uk": (2, 90)
    }
    counts |= {
        "once.good0.com": (1, 1),
        "hacked.good1.com": (380, 400),
        "once.bad.co.uk": (0, 1),
    }
    expected = {
        "a.good0.com": "allow",
        "once.good0.com": "allow",
        "hacked.good1.com": "block",
        "user@Hacked.good1.com.:8080": "block",
        "new.bad.co.uk": "block",
        "new.fine.co.uk": "allow",
        "a.spam0.biz": "block",
        "unknown.example": "allow",
        "10.0.0.1": "allow",
    }
    reputation = fit_reputation(outcomes(spark, counts))
    hosts = [*expected, "once.bad.co.uk", "new.biz", "new.com"]
    pages = frame(
        spark, [(host, f"https://{host}/") for host in hosts], "name string, url string"
    )
    actual = {row.name: row for row in classify_urls(pages, reputation).collect()}
    assert {name: actual[name].verdict for name in expected} == expected
    # For a host in a bad domain, one good page leaves the posterior mean above 0.5 but pulls the lower bound below it.
    assert (
        actual["once.bad.co.uk"].bad_share
        > 0.5
        > actual["once.bad.co.uk"].bad_share_bound
    )
    assert actual["new.biz"].bad_share > 0.9 > 0.6 > actual["new.com"].bad_share

    mean, weight = reputation.overall
    for level, suffix in [
        ("suffix", ".com"),
        ("domain", ".good0.com"),
        ("site", "once.good0.com"),
    ]:
        n_bad, n = np.sum(
            [count for host, count in counts.items() if host.endswith(suffix)], axis=0
        )
        prior = (mean * weight - n_bad) / (weight - n)
        prior_weight = reputation.prior_weights[level]
        mean = (prior_weight * prior + n_bad) / (prior_weight + n)
        weight = prior_weight + n
    assert actual["once.good0.com"].bad_share == pytest.approx(mean)


def test_lower_bound_matches_beta_quantile(spark):
    shapes = [
        (a, b) for a in (0.05, 1.0, 3.0, 40.0, 1e6) for b in (0.7, 2.0, 25.0, 1e6)
    ]
    bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in (
        frame(spark, shapes, "a double, b double").select("a", "b", bound).collect()
    ):
        assert actual == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(a, b, 100_000), 0.05), abs=0.015
        )
