"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.llm.samples import (
    assert_columns_preserved,
    replace_random_words,
    make_text_generator,
    with_clashing_columns,
)
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark, folder, tokenizer_file):
    def run_pipeline(records, items):
        docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, records))
        docs.write.parquet(f"{folder}/documents.parquet")
        benchmark = make_df(spark, "item_id long, text string", items)
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        return corpus_pipeline.run(spark, folder)

    return run_pipeline


def test_each_stage_removes_only_targeted_content(run, library_tokenizer):
    make_text = make_text_generator(0, "aeioklmnst")
    original = make_text(300)
    duplicate = make_text(100)
    passage = make_text(60)
    item = make_text(20)
    clean = {1: original, 2: make_text(40_000), 3: duplicate, None: make_text(50)}
    trimmed = {
        4: (make_text(40) + "<", ">" + make_text(40)),
        5: (make_text(40) + "[", "]" + make_text(40)),
    }
    dropped = {
        10: None,
        11: "",
        12: "1234 5678",
        13: original,
        14: replace_random_words(random.Random(0), original, 2),
        15: passage,
        16: f"{make_text(30)} {item.upper()} {make_text(30)}",
    }
    texts = [*clean.items(), (3, duplicate), *dropped.items()]
    texts += [(doc_id, passage.join(parts)) for doc_id, parts in trimmed.items()]
    records = [(doc_id, text, doc_id and "aa", None, None) for doc_id, text in texts]
    records.append((17, "ολοκαίνουργια γλώσσα χωρίς παράδειγμα", None, "web", 37))

    result_df = run(records, [(0, item)])
    actual = result_df.collect()
    expected = clean | {doc_id: "".join(parts) for doc_id, parts in trimmed.items()}
    assert len(actual) == len(expected)
    assert {
        row.doc_id: library_tokenizer.decode(row.token_ids) for row in actual
    } == expected
    for row in actual:
        assert (row.n_chars, row.n_tokens) == (
            len(expected[row.doc_id]),
            len(row.token_ids),
        )
    assert {row.lang for row in actual} == {"aa"}
    assert_columns_preserved(result_df, actual, "token_ids", "n_tokens")


def test_filters_on_detected_language_and_overwrites_label(spark, folder):
    generators = {
        "aa": make_text_generator(1, "aeklm"),
        "oo": make_text_generator(2, "ouvwz"),
    }
    lang_label_pairs = [("aa", "aa"), ("oo", "oo")] * 5
    lang_label_pairs += [("aa", "oo"), ("oo", "aa"), ("aa", None)]
    records = [
        (n, generators[lang](80), label)
        for n, (lang, label) in enumerate(lang_label_pairs)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, records)
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs, folder, languages=["aa"]
    )
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "lang") == {
        (doc_id, "aa") for doc_id in range(0, 13, 2)
    }
    with pytest.raises(ValueError, match="zz"):
        corpus_pipeline.keep_known_languages(
            spark, docs, folder, languages=["aa", "zz"]
        )


def test_unlabeled_corpus_warns_and_keeps_texts_as_undetermined(spark, folder):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "some words"), (2, "1234"), (3, None)])
    with pytest.warns(UserWarning, match="none is identified"):
        filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert rows(filtered_df, "doc_id", "lang") == {(1, "und")}


def test_empty_corpus_returns_no_rows(run):
    assert run([], []).collect() == []
