import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_text_generator,
    with_clashing_columns,
)
from threatlens.llm.language_id import LanguageProfiles, trigram_vectors

ALPHABETS = {"aa": "aeioklmnst", "bb": "aeioklmnrs", "cy": "абвгдежзик"}
TEXT_GENERATORS = {
    lang: make_text_generator(seed, letters)
    for seed, (lang, letters) in enumerate(ALPHABETS.items())
}
TRAINING_ROWS = [
    (generate_text(200), lang)
    for lang, generate_text in TEXT_GENERATORS.items()
    for _ in range(10)
]
LABELED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    records = [(None, "aa"), ("qqq qqq", None), ("123", "digits"), *TRAINING_ROWS]
    return LanguageProfiles.fit(
        with_clashing_columns(make_df(spark, LABELED_SCHEMA, records))
    )


def pack_trigrams(*trigrams):
    return np.array([ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in trigrams])


def reference_vector(*texts):
    normalized = [re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ") for text in texts]
    counts = Counter(
        text[i : i + 3] for text in normalized for i in range(len(text) - 2)
    )
    bundle = np.sqrt(list(counts.values())) @ trigram_vectors(
        pack_trigrams(*counts), 2048
    )
    return bundle / np.linalg.norm(bundle)


def test_trigram_binding_is_order_sensitive_and_invertible():
    abc, cba, abd, xbc, xbd = trigram_vectors(
        pack_trigrams("abc", "cba", "abd", "xbc", "xbd"), 2048
    )
    assert set(abc) == {-1, 1}
    assert max(abs(abc @ other) for other in (cba, abd, xbc)) < 0.1 * 2048
    assert (abc * abd == xbc * xbd).all()


def test_scores_match_reference_cosine_similarity(spark, profiles):
    texts = [
        f"{generate_text(20).title()}, 42 -- {generate_text(3)}!"
        for generate_text in TEXT_GENERATORS.values()
    ]
    rows = sorted(profiles.identify(documents(spark, texts)).collect())
    samples = [
        [text for text, label in TRAINING_ROWS if label == lang]
        for lang in TEXT_GENERATORS
    ]
    prototypes = [reference_vector(*sample) for sample in samples]
    assert profiles.languages == tuple(TEXT_GENERATORS)
    expected = [
        reference_vector(text) @ prototype for text, prototype in zip(texts, prototypes)
    ]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-5)


def test_classifies_held_out_texts_without_truncation(spark, profiles):
    cases = [
        (generate_text(15), lang)
        for lang, generate_text in TEXT_GENERATORS.items()
        for _ in range(100)
    ]
    cases.append(
        (
            TEXT_GENERATORS["aa"](5) + "." * 600_000 + TEXT_GENERATORS["cy"](200_000),
            "cy",
        )
    )
    rows = profiles.identify(make_df(spark, LABELED_SCHEMA, cases)).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert rows[-1].lang_pred == "cy"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, profiles
):
    known_text = TEXT_GENERATORS["bb"](30)
    texts = [
        None,
        "",
        "12 ?! 😀 ́",
        "ολοκαίνουργια γλώσσα χωρίς παράδειγμα",
        known_text,
        known_text,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    result = profiles.identify(docs)
    rows = sorted(result.collect())
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in TEXT_GENERATORS and 0 <= rows[3].score < 0.1
    assert_columns_preserved(result, rows, "score", "lang_pred")
    assert profiles.keep_recognized(docs).collect() == docs.collect()[4:]
    assert profiles.keep_recognized(docs, languages=["aa"]).collect() == []


def test_ties_are_broken_alphabetically(spark):
    tied_profiles = LanguageProfiles.fit(
        make_df(spark, LABELED_SCHEMA, [("same", "y"), ("same", "x")])
    )
    assert tied_profiles.identify(documents(spark, ["same"])).first().lang_pred == "x"


def test_empty_training_set_recognizes_no_language(spark):
    untrained = LanguageProfiles.fit(make_df(spark, LABELED_SCHEMA, []))
    docs = documents(spark, ["text"])
    assert untrained.identify(docs).collect() == [(0, "und", 0)]
    assert untrained.keep_recognized(docs).collect() == []
    assert untrained.identify(docs.limit(0)).collect() == []
