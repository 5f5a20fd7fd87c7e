"""Validate queries on the input tables against SQL, labels and Python reference implementations."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from tests.llm import brute_force
from tests.support import assert_tables_equal, create_duckdb_connection
from threatlens.llm import queries, sql


def index_by_id(table):
    table = table if isinstance(table, pd.DataFrame) else table.toArrow().to_pandas()
    return table.set_index(table.columns[0]).sort_index()


def given(data_dir, table_name):
    return index_by_id(pd.read_parquet(f"{data_dir}/{table_name}.parquet"))


def fold_mask(ids, fold, of):
    return np.array([zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in ids])


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicates, sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.benchmark_overlap, sql.BENCHMARK_OVERLAP, id="benchmark_overlap"
        ),
        pytest.param(queries.quality_verdicts, sql.TEXT_MEASURES, id="text_measures"),
        pytest.param(
            queries.embedding_clusters, sql.EMBEDDING_CLUSTERS, id="embedding_clusters"
        ),
    ],
)
def test_query_matches_sql(spark, tiny_data_dir, query, statement):
    with create_duckdb_connection(tiny_data_dir) as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{tiny_data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement).to_arrow_table()
    assert_tables_equal(
        query(spark, tiny_data_dir).select(expected.column_names).toArrow(), expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, tiny_data_dir
):
    docs = given(tiny_data_dir, "documents")
    actual = index_by_id(queries.language_model_scores(spark, tiny_data_dir))
    held_out = fold_mask(docs.index, 1, of=5)
    expected = brute_force.unigram_scores(docs.text[~held_out], docs.text)
    assert (actual.held_out == held_out).all()
    assert np.allclose(
        actual[["n_tokens", "n_known", "train_tokens", "base_score"]], expected, 1e-9
    )
    assert actual.score[held_out].sum() > actual.base_score[held_out].sum()


def test_repeated_passages_match_brute_force(spark, tiny_data_dir):
    actual = index_by_id(queries.repeated_passages(spark, tiny_data_dir))
    expected = brute_force.remove_repeated_spans(
        given(tiny_data_dir, "documents").text, 200
    )
    assert actual[["n_removed", "n_spans", "kept_sha256"]].values.tolist() == [
        [
            sum(end - start for start, end in spans),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        ]
        for spans, remaining_bytes in expected
    ]


def test_main_texts_match_article_elements(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    actual = index_by_id(queries.extract_main_texts(spark, data_dir))
    assert actual.text.tolist() == list(
        map(extract_article_text, given(data_dir, "pages").html)
    )
    assert actual.n_chars.tolist() == list(map(len, actual.text))


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    actual = index_by_id(queries.identify_document_languages(spark, data_dir))
    assert (actual.held_out == fold_mask(actual.index, 2, of=4)).all()
    assert (actual.lang_pred == given(data_dir, "documents").lang)[
        actual.held_out
    ].mean() > 0.98
    assert actual.score.between(0, 1).all()


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    labeled = given(data_dir, "labels").join(
        index_by_id(queries.quality_verdicts(spark, data_dir))
    )
    pass_rate = labeled.groupby("quality").kept.mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.95


def test_archive_round_trip_preserves_all_pages(spark, tiny_data_dir, folder):
    pages = given(tiny_data_dir, "pages")
    duplicates = pages.sample(100, replace=True, random_state=0)
    duplicates.index = pd.Index(
        [*range(-50, 0), *range(10_000, 10_050)], name="page_id"
    )
    pages = pd.concat([pages, duplicates])
    pages.reset_index().to_parquet(f"{folder}/pages.parquet")
    actual = sorted(queries.archive_round_trip(spark, folder).collect())
    assert actual == brute_force.archive_records(list(pages.html.items()))


def test_token_digests_match_library_tokenizer(spark, tiny_data_dir, library_tokenizer):
    def compute_digests(text):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        serialized_ids = ",".join(map(str, ids))
        return [
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in (serialized_ids, text)),
        ]

    actual = index_by_id(queries.token_round_trip(spark, tiny_data_dir))
    assert actual.values.tolist() == list(
        map(compute_digests, given(tiny_data_dir, "documents").text)
    )


def test_quality_scores_agree_with_held_out_labels(spark, data_dir):
    actual = index_by_id(queries.quality_scores(spark, data_dir))
    assert actual.index.equals(given(data_dir, "documents").index)
    assert (actual.held_out == fold_mask(actual.index, 0, of=5)).all()
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.3)).all()
    )
    held_out = given(data_dir, "labels").join(actual).query("held_out")
    positive_rate = held_out.groupby("quality").predicted.mean()
    assert positive_rate[0] < 0.1 and positive_rate[1] > 0.97


def test_token_alignments_match_library_tokenizers(
    spark, tiny_data_dir, library_tokenizer, library_pieces
):
    texts = given(tiny_data_dir, "documents").text
    expected, _ = brute_force.token_alignments(texts, library_tokenizer, library_pieces)
    assert index_by_id(
        queries.token_alignments(spark, tiny_data_dir)
    ).values.tolist() == [
        [*counts, groups and sha256(groups.encode()).hexdigest()]
        for *counts, groups in expected
    ]
