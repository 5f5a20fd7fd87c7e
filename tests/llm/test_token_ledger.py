import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import rows
from threatlens.llm.token_ledger import (
    TokenLedger,
    make_bpe_counter,
    count_words,
    as_deletions,
    inserted,
    as_updates,
    compute_count_deltas,
)

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens int, n_bytes int"
)


def counts(spark, *n_tokens, source="web"):
    return make_df(
        spark, TOKEN_COUNTS_SCHEMA, [(source, "en", "v1", n, 10) for n in n_tokens]
    )


def test_totals_match_full_recount_after_each_batch(
    spark, folder, tokenizer, library_tokenizer
):
    def make_docs_df(records):
        docs = make_df(spark, "source string, lang string, text string", records)
        return with_clashing_columns(docs)

    def compute_expected_totals(records):
        groups = defaultdict(list)
        for source, lang, text in records:
            n_bytes = len((text or "").encode())
            n_bpe_tokens = len(library_tokenizer.encode(text or ""))
            groups[source, lang, "bpe"].append((1, n_bpe_tokens, n_bytes))
            groups[source, lang, "words"].append(
                (1, len(brute_force.tokenize_lowercase(text)), n_bytes)
            )
        return {
            (*key, *map(sum, zip(*doc_counts))) for key, doc_counts in groups.items()
        }

    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS * 2, generate_random_text(rng, 20_000)]
    unchanged = [
        (rng.choice(["web", None]), rng.choice(["en", None]), text) for text in texts
    ]
    deleted = [("gone", "en", "a b")] * 2
    before = [("web", "en", "x")]
    after = [("web", "de", "y z")]
    batches = {
        "load": (
            inserted(make_docs_df(unchanged + deleted + before)),
            unchanged + deleted + before,
        ),
        "edit": (
            as_updates(make_docs_df(before), make_docs_df(after)).union(
                as_deletions(make_docs_df(deleted))
            ),
            unchanged + after,
        ),
        "idle": (inserted(make_docs_df([])), unchanged + after),
    }
    counters = {"bpe": make_bpe_counter(tokenizer), "words": count_words}
    for batch_id, (changes, corpus) in batches.items():
        assert TokenLedger(spark, folder).commit(
            batch_id, compute_count_deltas(changes, counters)
        )
        assert rows(TokenLedger(spark, folder).totals()) == compute_expected_totals(
            corpus
        )


def test_commit_is_idempotent_even_after_later_batches(spark, folder):
    ledger = TokenLedger(spark, folder)
    assert ledger.totals().collect() == []
    initial_load = inserted(counts(spark, 2**31 - 1, 2**31 - 1, 5, None))
    assert ledger.commit("load", initial_load)
    assert ledger.commit("recount", as_updates(counts(spark, 5), counts(spark, 2)))
    assert not TokenLedger(spark, folder).commit("load", initial_load)
    assert rows(ledger.totals()) == {("web", "en", "v1", 4, 2**32, 40)}


def test_commit_accepts_zero_based_streaming_batch_ids(spark, folder):
    ledger = TokenLedger(spark, folder)
    initial_load = inserted(counts(spark, 5, 7))
    initial_load.write.parquet(f"{folder}/inbox")
    changes = spark.readStream.schema(initial_load.schema).parquet(f"{folder}/inbox")
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, batch_id: ledger.commit(batch_id, batch_df)
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{folder}/progress"
    )
    query.awaitTermination()
    assert not ledger.commit(0, initial_load)
    assert rows(ledger.totals(), "n_docs", "n_tokens") == {(2, 12)}
    with pytest.raises(ValueError, match="needs an id"):
        ledger.commit("", initial_load)


def test_batch_causing_negative_totals_fails_atomically_and_can_be_retried(
    spark, folder
):
    ledger = TokenLedger(spark, folder)
    ledger.commit("load", inserted(counts(spark, 5, 7)))
    with pytest.raises(PySparkException, match="never counted"):
        ledger.commit(
            "purge", as_deletions(counts(spark, 5).union(counts(spark, 1, source=None)))
        )
    assert rows(ledger.totals(), "n_docs", "n_tokens") == {(2, 12)}
    assert ledger.commit("purge", as_deletions(counts(spark, 5)))
    assert rows(ledger.totals(), "n_docs", "n_tokens") == {(1, 7)}
