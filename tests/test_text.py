"""Tests for text cleaning. All network and email addresses in the test data are fictional."""

import pytest

from tests import plain_python
from tests.builders import make_df
from tests.support import evaluate_expression
from threatlens.functions.text import CleaningOptions, clean_text, token_count
from threatlens.operators.preprocess import preprocess


def test_preserves_case_only_within_ioc_matches(spark):
    cases = {
        "  Two\t\n WORDS　\x1c": "two words",
        "Hit by CVE-2023-12345 From 10.1.1.1": "hit by CVE-2023-12345 from 10.1.1.1",
        "See http://a.com/X": "see http://a.com/X",
        "Mail Bob@Evil.com": "mail Bob@Evil.com",
        "XT1566 T1566": "xt1566 T1566",
        "Bob@Evil.comhttp://X/Y Z": "Bob@Evil.comhttp://X/Y z",
        "ÉTÉ ΟΔΟΣ": "été οδος",
        " \n": "",
        None: "",
    }
    assert evaluate_expression(spark, clean_text("text"), cases) == list(cases.values())


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        (CleaningOptions(lowercase=False), "Go HTTP://a.de/X, a@b NOW!"),
        (CleaningOptions(collapse_whitespace=False), "go  http://a.de/x,\ta@b now!"),
        (CleaningOptions(mask_urls=True), "go [URL] a@b now!"),
        (CleaningOptions(mask_urls=True, strip_special_chars=True), "go URL ab now"),
        (CleaningOptions(False, False), "Go  HTTP://a.de/X,\ta@b NOW!"),
    ],
)
def test_each_cleaning_step_can_be_toggled(spark, steps, expected):
    text = "\tGo  HTTP://a.de/X,\ta@b NOW! \n"
    assert evaluate_expression(spark, clean_text("text", steps), [text]) == [expected]


@pytest.mark.parametrize("collapse", [True, False])
def test_cleaning_matches_plain_python(spark, collapse):
    texts = plain_python.generate_edge_case_texts()
    normalized = [
        " ".join(text.split()) if collapse else text.strip()
        for text in ["", *texts[1:]]
    ]
    cleaned = evaluate_expression(
        spark, clean_text("text", CleaningOptions(collapse_whitespace=collapse)), texts
    )
    assert cleaned == [plain_python.lower_outside_iocs(text) for text in normalized]


def test_cleans_long_text_without_whitespace(spark):
    long_text = "Host=Evil.com,É" * 40_000
    assert evaluate_expression(spark, clean_text("text"), [long_text]) == [
        "host=Evil.com,é" * 40_000
    ]


def test_token_count_matches_plain_python(spark):
    texts = plain_python.generate_edge_case_texts()
    expected = [len((text or "").split()) for text in texts]
    assert evaluate_expression(spark, token_count("text"), texts) == expected


def test_preprocess_accepts_custom_text_column(spark):
    notes_df = make_df(
        spark, "note string", [("APT28 came via 10.0.0.1:80 using T1566",), (None,)]
    )
    text_row, null_row = preprocess(notes_df, "note").collect()
    assert text_row.cleaned_text == "apt28 came via 10.0.0.1:80 using T1566"
    assert (text_row.token_count, text_row.ioc_count) == (6, 3)
    assert tuple(null_row) == (None, "", {}, 0, 0)
