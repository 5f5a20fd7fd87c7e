"""Tests for indicator of compromise (IOC) extraction. All indicators are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.builders import make_text_df
from tests.support import evaluate_expression, rows
from threatlens.functions.iocs import extract_iocs, ioc_count
from threatlens.operators.preprocess import extract_ioc_rows


def test_extracts_each_ioc_type_and_ignores_near_misses(spark):
    cases = {
        "at 192.0.2.9 and 10.0.0.1, 10.0.0.1": {"ipv4": ["10.0.0.1", "192.0.2.9"]},
        "1.2.3.4:80": {"ipv4": ["1.2.3.4"], "ipv4_port": ["1.2.3.4:80"]},
        "(https://a.io/x).": {"domain": ["a.io"], "url": ["https://a.io/x)."]},
        "a" * 64: {"sha256": ["a" * 64]},
        f"is {'B' * 40} or {'c' * 32} too": {"sha1": ["B" * 40], "md5": ["c" * 32]},
        "xCVE-2024-123456789": {"cve": ["CVE-2024-1234567"]},
        "to a.b@host.de": {"email": ["a.b@host.de"]},
        "T1566 and T1059.001": {"mitre_technique": ["T1059.001", "T1566"]},
        "256.1.1.1 EVIL.COM a.de cve-2024-1234 t1566": {},
        "éT1566 T1566² 𝐀T1566": {},
        "éT1566": {"mitre_technique": ["T1566"]},
        None: {},
    }
    assert evaluate_expression(spark, extract_iocs("text"), cases) == list(
        cases.values()
    )


def test_ioc_rows_match_python_reference(spark):
    texts = plain_python.generate_edge_case_texts()
    expected_counts = Counter(
        (text_id, ioc_type, value)
        for text_id, text in enumerate(texts)
        for ioc_type, _, _, value in plain_python.ioc_spans(text)
    )
    assert {ioc_type for _, ioc_type, _ in expected_counts} == set(
        plain_python.PATTERNS
    )
    iocs_df = extract_ioc_rows(make_text_df(spark, texts), ["id"])
    assert rows(iocs_df) == {(*key, count) for key, count in expected_counts.items()}


def test_case_folding_preserves_url_case(spark):
    text_df = make_text_df(spark, ["A.com a.com http://h/A http://h/a"])
    assert rows(extract_ioc_rows(text_df, [], fold_case=True)) == {
        ("domain", "a.com", 2),
        ("url", "http://h/A", 1),
        ("url", "http://h/a", 1),
    }


def test_pathological_inputs_are_fully_scanned(spark):
    """These synthetic inputs cause a stack overflow or quadratic runtime with a naive regex."""
    prefixes = [
        "a." * 100_000,
        "a-" * 300_000,
        "1." * 100_000,
        "word " * 300_000,
        "@" * 300_000,
    ]
    counts = evaluate_expression(
        spark,
        ioc_count(extract_iocs("text")),
        [f"{prefix} x@y.de" for prefix in prefixes],
    )
    assert counts == [1, 1, 2, 1, 1]


def test_long_email_local_part_is_not_truncated(spark):
    address = "a." * 500 + "z@host.de"
    assert evaluate_expression(
        spark, extract_iocs(F.col("text"))["email"], [address]
    ) == [[address]]


def test_unknown_ioc_type_raises_value_error(spark):
    with pytest.raises(ValueError, match="ipv6"):
        extract_iocs("text", ["ipv6"])
