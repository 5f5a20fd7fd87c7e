"""Tests for linking reports, using synthetic IOCs with a heavily skewed distribution."""

import itertools
import random
from statistics import mean

import pytest

from tests.builders import make_df, make_mentions_df
from tests.support import rows
from threatlens.operators import campaigns


@pytest.fixture(scope="module")
def hosts():
    rng = random.Random(11)
    domains = [f"h{i}.com" for i in range(150)]
    weights = [40, 30, 10] + [0.5] * 147
    return {
        f"r{i:03}": set(rng.choices(domains, weights, k=i % 9 + 1)) for i in range(90)
    }


@pytest.fixture(scope="module")
def mentions(spark, hosts):
    records = [
        (report, "ioc_domain", host) for report in hosts for host in hosts[report]
    ]
    noise = [(report, subtype, host.upper()) for report, subtype, host in records[::3]]
    noise += [(report, "ioc_cve", "CVE-2030-0001") for report in hosts]
    noise += [(None, "ioc_domain", f"h{i}.com") for i in range(5)]
    return make_mentions_df(spark, records + noise)


@pytest.mark.parametrize("min_shared", [2, 3])
def test_related_reports_match_brute_force(hosts, mentions, min_shared):
    expected = {
        (a, b, len(shared), len(shared) / len(hosts[a] | hosts[b]))
        for a, b in itertools.combinations(hosts, 2)
        if len(shared := hosts[a] & hosts[b]) >= min_shared
    }
    assert expected
    assert rows(campaigns.find_related_reports(mentions, min_shared)) == expected


def test_iocs_shared_by_all_reports_do_not_generate_pairs_alone(spark):
    """A naive self-join on the two shared IP addresses would produce ten billion pairs."""
    mentions = spark.range(100_000).selectExpr(
        "string(id) AS report_id",
        "'iocs' AS entity_type",
        "'ioc_ipv4' AS entity_subtype",
        "explode(array('10.0.0.1', '10.0.0.2', string(id div 2))) AS entity_value",
    )
    pairs = campaigns.find_related_reports(mentions)
    assert rows(pairs.groupBy("n_shared", "jaccard").count()) == {(3, 1.0, 50_000)}


def test_distinct_triples_of_frequent_iocs_generate_few_candidate_pairs(spark):
    """The first 16 ** 3 reports have distinct IOC triples; 100 more each duplicate one of them."""
    triples = spark.range(16**3 + 100).selectExpr(
        "struct(3 AS size, id AS report_id) AS report",
        "explode(array(id % 16, 100 + id div 16 % 16, 200 + id div 256 % 16)) AS item",
    )
    pairs = rows(
        campaigns.generate_candidate_pairs(triples, 3),
        "one.report_id",
        "other.report_id",
    )
    assert pairs >= {(n, 16**3 + n) for n in range(100)}
    assert len(pairs) < 8 * 16**3


def test_splitting_large_groups_preserves_all_pairs(spark):
    rng = random.Random(3)
    iocs_by_report = {
        f"r{i:03}": set(rng.sample(range(22), 3 + i % 3)) for i in range(500)
    }
    records = [
        (report, "ioc_md5", str(value))
        for report in iocs_by_report
        for value in iocs_by_report[report]
    ]
    all_pairs = {
        (a, b, len(iocs_by_report[a] & iocs_by_report[b]))
        for a, b in itertools.combinations(iocs_by_report, 2)
    }
    related = rows(
        campaigns.find_related_reports(make_mentions_df(spark, records)).drop("jaccard")
    )
    assert related == {pair for pair in all_pairs if pair[2] >= 3}


@pytest.mark.parametrize(
    "max_broadcast_rows", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_risk_scores_match_reference_implementation(
    spark, hosts, mentions, max_broadcast_rows
):
    blocklisted_hosts = {"h2.com", "h7.com"}
    scores = {
        host: float(host in blocklisted_hosts)
        for report_hosts in hosts.values()
        for host in report_hosts
    }
    for _ in range(3):
        report_scores = {
            report: mean(scores[host] for host in hosts[report]) for report in hosts
        }
        for host in scores.keys() - blocklisted_hosts:
            scores[host] = 0.85 * mean(
                report_scores[r] for r in hosts if host in hosts[r]
            )

    entries = [
        ("domain", "H2.com"),
        ("domain", "h2.com"),
        ("domain", "h7.com"),
        ("ipv4", "h0.com"),
    ]
    feed = make_df(spark, "ioc_type string, ioc_value string", [*entries, (None, None)])
    result = campaigns.propagate_risk_scores(
        mentions, feed, steps=3, max_broadcast_rows=max_broadcast_rows
    )
    assert dict(rows(result, "ioc_value", "score")) == pytest.approx(scores)


def test_orphaned_mentions_and_cves_do_not_link_reports(spark):
    mentions = make_mentions_df(
        spark,
        [
            ("a", "threat_actor", "Moth"),
            ("d", "threat_actor", "Newt"),
            *[(report, "ioc_ipv4", "10.0.0.1") for report in ("a", "b", "gone")],
            *[(report, "ioc_ipv4", "10.0.0.2") for report in ("gone", "c", "d")],
            *[(report, "ioc_cve", "CVE-2030-0001") for report in ("a", "e")],
        ],
    )
    reports = make_df(spark, "report_id string", [(report,) for report in "abcde"])
    assert rows(campaigns.campaign_clusters(mentions, reports)) == {
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 2),
        ("d", "c", 2),
        ("e", "e", 1),
    }
    assert rows(campaigns.compute_pivot_distances(mentions, reports, "NEWT")) == {
        ("d", "newt", 0),
        ("c", "newt", 1),
    }
