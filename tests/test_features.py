import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.builders import make_df, make_text_df
from tests.support import rows
from threatlens.functions.labels import binarize_labels, flags_to_labels
from threatlens.ml.classifier import class_weights
from threatlens.ml.features import (
    Vocabulary,
    VocabularyConfig,
    build_vocabulary,
    term_counts,
)
from threatlens.ml.split import assign_fold, split_holdout


def digest(key):
    return hashlib.md5(f"42:{key}".encode()).hexdigest()


def test_term_counts_match_python_reference(spark):
    texts = [
        *plain_python.generate_edge_case_texts(1_000),
        "ΟΔΟΣ ΣΑΣ. İstanbul ǅ ™ ㎒ 한글",
        "ab " * 900_000,
    ]
    terms_df = (
        make_text_df(spark, texts)
        .coalesce(1)
        .select("id", F.inline(term_counts("text")))
    )
    assert rows(terms_df) == {
        (text_id, term, len(term.split()), count)
        for text_id, text in enumerate(texts)
        for term, count in plain_python.term_counts(text).items()
    }


def test_vocabulary_and_vectors_match_python_reference(spark):
    texts = [
        f"always {text}" for text in plain_python.generate_edge_case_texts(300)
    ] + [None]
    counts_by_doc = [plain_python.term_counts(text) for text in texts]
    doc_freq = Counter(term for counts in counts_by_doc for term in counts)
    totals = sum(counts_by_doc, Counter())
    eligible_terms = [
        term for term in totals if 2 <= doc_freq[term] <= 0.95 * len(texts)
    ]
    top_terms = sorted(
        sorted(eligible_terms, key=lambda term: (-totals[term], term))[:40]
    )
    idf = {
        term: math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1
        for term in top_terms
    }
    expected = {}
    for text_id, counts in enumerate(counts_by_doc):
        tfidf = {
            term: (1 + math.log(counts[term])) * idf[term]
            for term in counts.keys() & idf
        }
        expected |= {
            (text_id, term): tfidf[term] / math.hypot(*tfidf.values()) for term in tfidf
        }

    text_df = make_text_df(spark, texts)
    vocabulary_df = build_vocabulary(
        text_df, len(texts), rules=VocabularyConfig(max_features=40)
    )
    assert rows(vocabulary_df, "term_index", "term") == set(enumerate(top_terms))
    vectors_df = text_df.select(
        "id", F.inline(Vocabulary(vocabulary_df.toArrow()).term_weights("text"))
    )
    assert {(i, term): weight for i, term, weight in rows(vectors_df)} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("n", "share", "n_test"), [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7)]
)
def test_holdout_size_is_test_fraction_rounded_up(spark, n, share, n_test):
    ids_df = spark.range(n).toDF("report_id")
    split = split_holdout(ids_df, test_share=share)
    assert (split.n_train, split.n_test) == (n - n_test, n_test)
    assert ids_df.filter(split.is_test).count() == n_test


def test_holdout_and_folds_are_assigned_by_key_hash(spark):
    ids_df = spark.range(60_001).selectExpr("string(id) AS report_id").repartition(5)
    expected_keys = sorted(map(str, range(60_001)), key=digest)[:12_001]
    holdout_df = ids_df.filter(split_holdout(ids_df).is_test).select(
        "report_id", assign_fold()
    )
    assert rows(holdout_df) == {
        (key, int(digest(key)[-8:], 16) % 3) for key in expected_keys
    }


def test_duplicate_keys_stay_in_same_split(spark):
    split = split_holdout(make_df(spark, "report_id string", [("same",)] * 10))
    assert (split.n_train, split.n_test) == (0, 10)


def test_targets_and_class_weights_ignore_unknown_null_and_duplicate_labels(spark):
    categories = ["apt", "ddos", "never"]
    label_lists = [["ddos", "apt", "ddos"], ["APT", None, "ddos"], [], None]
    labeled_df = make_df(spark, "id int, labels array<string>", enumerate(label_lists))
    label_flags = binarize_labels("labels", categories)
    assert rows(
        labeled_df, "id", label_flags, flags_to_labels(label_flags, categories)
    ) == {
        (0, (1, 1, 0), ("apt", "ddos")),
        (1, (0, 1, 0), ("ddos",)),
        (2, (0, 0, 0), ()),
        (3, (0, 0, 0), ()),
    }
    assert rows(class_weights(labeled_df, categories)) == {
        ("apt", 1, 3, 2.0, 4 / 6),
        ("ddos", 2, 2, 1.0, 1.0),
        ("never", 0, 4, None, 0.5),
    }
