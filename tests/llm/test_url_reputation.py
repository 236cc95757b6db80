"""Check URL rules against hand-written cases, and reputation estimates against the true rates of synthetic labels."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import (
    assert_preserves_clashing_columns,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.llm import url_reputation
from vitrine.llm.queries import URL_RULES, url_verdicts
from vitrine.llm.url_reputation import beta_lower_bound, classify_urls, label_pages
from vitrine.operators.lookup import Dimension
from vitrine.session import session_settings


def make_labelled_pages(spark, counts):
    """Build a DataFrame of labelled pages from ``(host, page_count, bad_count)`` tuples."""
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, page_count, bad_count in counts
        for page in range(page_count)
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["url", "bad"]), "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/A?x=/1#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        (
            "http://É.example.com/de/\n#",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("a://b.org/fr/c://d.net/", "b.org", "/fr/c://d.net/", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        table(spark, "pages", [(None, case[0]) for case in cases]),
        "host",
        "site",
        "bad",
    )
    verdicts_df = classify_urls(pages_df, make_labelled_pages(spark, []), URL_RULES)
    assert_same_rows(
        collect_rows(verdicts_df, "url", "host", "path", "rule", "verdict"), cases
    )
    assert_preserves_clashing_columns(verdicts_df)


def test_hosts_with_few_labels_fall_back_to_domain_reputation(spark):
    counts = [
        (f"h{host}.good{domain}.co.uk", 20, host % 4)
        for domain in range(60)
        for host in range(6)
    ]
    counts += [(f"h{host}.spam.co.uk", 20, 19 - host % 4) for host in range(12)]
    counts += [
        ("unlucky.good1.co.uk", 1, 1),
        ("rotten.good2.co.uk", 60, 55),
        ("honest.spam.co.uk", 60, 2),
    ]
    expected = {
        "new.spam.co.uk": "block",
        "me@new.spam.co.uk.:8080": "block",
        "honest.spam.co.uk": "allow",
        "new.good1.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "rotten.good2.co.uk": "block",
        "unheard.of": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = table(spark, "pages", [(0, f"http://{host}/") for host in expected])
    verdicts_df = classify_urls(
        pages_df, make_labelled_pages(spark, counts), confidence=0.8
    )
    assert dict(collect_rows(verdicts_df, "host", "verdict")) == expected


def test_posterior_estimates_are_more_accurate_than_observed_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(1.5, 4, 40)
    true_rates = {
        f"h{n}.d{d}.com": rng.beta(15 * p, 15 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(8)
    }
    counts = [
        (host, 6, int(rng.binomial(6, rate))) for host, rate in true_rates.items()
    ]
    pages_df = table(spark, "pages", [(0, f"http://{host}") for host in true_rates])
    estimates = collect_rows(
        classify_urls(pages_df, make_labelled_pages(spark, counts)),
        "host",
        "bad_share",
        "bad_share_bound",
    )
    mse = np.mean([(rate - true_rates[host]) ** 2 for host, rate, _ in estimates])
    assert mse < 0.5 * np.mean(
        [
            (bad_count / page_count - true_rates[host]) ** 2
            for host, page_count, bad_count in counts
        ]
    )
    assert (
        0.85
        < np.mean([bound <= true_rates[host] for host, _, bound in estimates])
        < 0.99
    )


@pytest.mark.parametrize(
    "alpha, beta", [(0.5, 3), (2, 2), (40, 8), (9, 1), (300, 9000)]
)
def test_lower_bound_matches_beta_quantile(spark, alpha, beta):
    bound = (
        spark.range(1).select(beta_lower_bound(lit(alpha), lit(beta), 0.95)).first()[0]
    )
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(alpha, beta, 10**6), 0.05), abs=0.005
    )


def test_page_inherits_label_of_matching_document(spark):
    documents_df = table(
        spark,
        "documents",
        [(1, "Fish & chips.\nGood"), (2, "rude"), (3, None), (4, "no label")],
    )
    labels_df = table(
        spark,
        "labels",
        [(1, 1, 0), (1, 1, None), (1, 0, 0), (2, None, 1), (3, 0, 0), (4, None, None)],
    )
    bodies = [
        "<h1>Fish</h1><p>Fish &amp; chips.</p>Good",
        "rude",
        "",
        "no label",
        "other",
    ]
    pages_df = table(
        spark,
        "pages",
        [(0, f"u{n}", f"<article>{text}</article>") for n, text in enumerate(bodies)]
        + [()],
    )
    assert collect_rows(label_pages(pages_df, documents_df, labels_df)) == [
        ("u0", False),
        ("u1", True),
    ]


def test_url_verdicts_cover_every_page(spark, corpus):
    rows = collect_rows(url_verdicts(spark, corpus), "page_id", "verdict")
    assert [row[:1] for row in rows] == sorted(
        read_stored_rows(corpus, "pages", "page_id")
    )
    assert {verdict for _, verdict in rows} <= {"allow", "block"}


def test_hot_url_does_not_skew_partitions_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(
        url_reputation, "Dimension", partial(Dimension, broadcast_bytes=0)
    )
    pages_df = table(
        spark, "pages", [(page_id, "https://example.com/") for page_id in range(4000)]
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        verdicts_df = classify_urls(
            pages_df, make_labelled_pages(spark, [("example.com", 5, 1)])
        )
        partition_counts = collect_rows(
            verdicts_df.groupBy(spark_partition_id(), "verdict").count(), "count"
        )
    assert sum(count for (count,) in partition_counts) == 4000 and max(
        partition_counts
    ) < (1000,)
