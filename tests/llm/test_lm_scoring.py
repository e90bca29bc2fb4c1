"""Test that counts are exact, probabilities sum to one, and the model beats a unigram baseline on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, read_table
from tripledger.llm import lm_scoring, queries
from tripledger.llm.lm_scoring import ModelSettings, score_documents
from tripledger.llm.log_bilinear import LogBilinear


@pytest.fixture
def model():
    initial_model = LogBilinear(np.arange(1.0, 8.0), context=2, width=3)
    return initial_model.with_weights(
        np.random.default_rng(1).normal(0, 0.5, len(initial_model.weights))
    )


def assert_exact_counts(scored_rows, rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*split_lowercase_words(text), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    actual = sorted(scored_rows, key=lambda row: (str(row.doc_id), row.n_tokens))
    for row, (doc_id, tokens) in zip(
        actual,
        sorted(tokenized_docs, key=lambda doc: (str(doc[0]), len(doc[1]))),
        strict=True,
    ):
        assert row[:5] == (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        unigram_probs = (
            (counts[token] + 1) / (total + len(counts) + 1) for token in tokens
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert -math.inf < row.score < 0


def test_next_token_probabilities_sum_to_one(model):
    for context in [0, 0], [3, 5]:
        assert np.exp(
            model.log_probabilities(np.array([context] * 7), np.arange(7))
        ).sum() == pytest.approx(1, 1e-5)


def test_contexts_do_not_cross_document_boundaries(model):
    contexts = model.contexts(np.array([4, 5, 0, 6, 0]), np.array([0, 3, 5]))
    assert contexts.tolist() == [[0, 0], [4, 0], [5, 4], [0, 0], [6, 0]]


def test_noise_contrastive_gradient_matches_finite_differences(model):
    contexts = np.array([[1, 2], [2, 2], [0, 6]])
    token_ids = np.array([3, 3, 1])
    noise_ids = np.array([3, 4])

    def objective(weights):
        input_embeddings, output_embeddings, position_weights = (
            block.reshape(-1, 3) for block in np.split(weights[:-7], [21, 42])
        )
        logits = (
            input_embeddings[contexts].reshape(3, 6)
            @ position_weights
            @ output_embeddings.T
            + weights[-7:]
            - math.log(len(noise_ids))
        )
        return (
            -np.logaddexp(0, -logits[range(3), token_ids]).sum()
            - np.logaddexp(0, logits[:, noise_ids]).sum()
        )

    steps = np.eye(len(model.weights)) * 1e-5
    numerical_gradient = [
        (objective(model.weights + step) - objective(model.weights - step)) / 2e-5
        for step in steps
    ]
    assert model.gradient(contexts, token_ids, noise_ids[None]) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_edge_case_counts_are_exact_regardless_of_broadcast_limit(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "A a À à",
                *map(prose, range(30)),
                prose("long", 120_000),
            ]
        )
    ]
    rows += [(None, "no id"), (3, "one"), (4, "another text")]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    held_out = F.col("doc_id") % 4 == 2
    broadcast_rows = (
        score_documents(docs_df, held_out).orderBy("doc_id", "n_tokens").collect()
    )
    assert_exact_counts(
        broadcast_rows, rows, lambda doc_id: doc_id is not None and doc_id % 4 == 2
    )
    joined_df = score_documents(
        docs_df.repartition(3), held_out, ModelSettings(broadcast_words=255)
    )
    for expected, actual in zip(
        broadcast_rows, joined_df.orderBy("doc_id", "n_tokens").collect(), strict=True
    ):
        assert expected[:5] == actual[:5] and expected[5:] == pytest.approx(actual[5:])


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    word_groups = [
        [f"{prefix}{i}" for i in range(8)] for prefix in ("who", "does", "what", "when")
    ]
    texts = [
        " ".join(rng.choice(group) for _ in range(25) for group in word_groups)
        for _ in range(1000)
    ]
    texts.append(" ".join(rng.sample(texts[-1].split(), 100)))
    results_by_id = collect_by_id(
        score_documents(
            documents(spark, texts),
            F.col("doc_id") >= 999,
            ModelSettings(shard_tokens=30_000),
        )
    )
    ordered = results_by_id[999]
    shuffled = results_by_id[1000]
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert 8 <= ordered["perplexity"] < 10 and shuffled["perplexity"] > 32


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "held out"), (2, None)]
    assert_exact_counts(
        score_documents(create_df(spark, rows, DOCUMENT_SCHEMA), F.lit(True)).collect(),
        rows,
        lambda _: True,
    )
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    scored_rows = queries.language_model_scores(spark, medium_data).collect()
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(medium_data, "documents")
    ]
    assert_exact_counts(
        scored_rows, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.15 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_trains_on_all_duplicate_rows_without_shard_skew(spark, monkeypatch):
    rows = [(7, "one row sent again and again")] * 9000 + [(8, "twice")] * 2
    rows += [(doc_id, prose(doc_id, 6)) for doc_id in range(10, 1008)]
    shard_sizes_per_pass = []
    original_averaged_pass = lm_scoring._averaged_pass

    def record_shard_sizes(docs_df, n_shards, *args):
        shard_counts_df = (
            docs_df.repartition(n_shards, "lot").groupBy(F.spark_partition_id()).count()
        )
        shard_sizes_per_pass.append(
            [shard["count"] for shard in shard_counts_df.collect()]
        )
        return original_averaged_pass(docs_df, n_shards, *args)

    monkeypatch.setattr(lm_scoring, "_averaged_pass", record_shard_sizes)
    settings = ModelSettings(warm_up_tokens=1000, shard_tokens=10_000)
    assert score_documents(
        create_df(spark, rows, DOCUMENT_SCHEMA), F.lit(False), settings
    ).count() == len(rows)
    [warm_up_size], shard_sizes = shard_sizes_per_pass
    assert (
        sum(shard_sizes) == len(rows)
        and max(shard_sizes) < 1.2 * len(rows) / len(shard_sizes)
        and warm_up_size < len(rows) / 20
    )


@pytest.mark.parametrize("n_units", [2, 512, 1300])
def test_precomputed_factors_match_naive_softmax(n_units):
    rng = np.random.default_rng(0)
    initial_model = LogBilinear(np.arange(1.0, n_units + 1), context=3, width=4)
    model = initial_model.with_weights(rng.normal(0, 0.5, len(initial_model.weights)))
    input_embeddings, output_embeddings, position_weights, biases = np.split(
        model.weights.astype(float), [4 * n_units, 8 * n_units, -n_units]
    )
    token_ids = rng.integers(n_units, size=700)
    contexts = model.contexts(token_ids, np.array([0, len(token_ids)]))
    predicted = input_embeddings.reshape(-1, 4)[contexts].reshape(
        -1, 12
    ) @ position_weights.reshape(12, 4)
    weights = (
        np.exp(predicted @ output_embeddings.reshape(-1, 4).T + biases)
        * model.frequencies
    )
    expected = np.log(
        weights[np.arange(len(token_ids)), token_ids] / weights.sum(axis=1)
    )
    assert model.log_probabilities(contexts, token_ids) == pytest.approx(
        expected, abs=1e-4
    )
