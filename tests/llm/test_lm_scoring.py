"""Test that the model is normalized, fits only on training data, and beats the unigram baseline on held-out text."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from reeltrace.llm.lm_scoring import END_TOKEN, CorpusModel, ModelConfig
from reeltrace.llm.log_bilinear import LogBilinear
from reeltrace.llm.queries import language_model_scores
from reeltrace.runtime import scratch_scope
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_tokenize(text):
    return [
        *re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE)),
        END_TOKEN,
    ]


def compute_expected_score(text, counts, smoothed_total):
    tokens = reference_tokenize(text)
    base_score = math.fsum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score, rel=1e-10, abs=1e-9),
    )


def fit_unigram_model(texts):
    counts = Counter(token for text in texts for token in reference_tokenize(text))
    return counts, counts.total() + 0.5 * (len(counts) + 1)


def generate_predictable_text(seed):
    """Generate words from a Markov chain with mostly deterministic transitions."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(300):
        word_id = (7 * word_id + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
        words.append(f"w{word_id}")
    return words


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(11)), context=2, dimensions=4, seed=0
    )
    untrained.vectors = rng.normal(0, 0.7, untrained.vectors.shape)
    return untrained


@pytest.mark.parametrize(
    "scale", [1, 50], ids=["mild energies", "energies that overflow"]
)
def test_conditional_probabilities_sum_to_one(network, scale):
    network.vectors *= scale
    for history in ([0, 10], [3, network.start], [network.start] * 2):
        log_probs = network.log_probabilities(
            np.arange(11), np.repeat([history], 11, axis=0)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1) and not np.allclose(
            np.exp(log_probs), network.prior
        )


def test_gradients_match_finite_differences_of_contrastive_likelihood(network):
    targets = np.array([1, 5, 5, 10, 0])
    noise = np.array([2, 5, 9])
    histories = network.histories(targets, np.array([0, 3, 5]))
    assert histories.T.tolist() == [[11, 1, 5, 11, 10], [11, 11, 1, 11, 11]]

    def compute_log_likelihood(vectors):
        predicted = (
            vectors[histories[:, 0]] @ vectors[-8:-4]
            + vectors[histories[:, 1]] @ vectors[-4:]
        )
        total = 0
        for output_vectors, class_size in ((vectors[12:23], 1), (vectors[23:26], 4)):
            odds = np.exp(predicted @ output_vectors.T) / len(noise)
            target_odds = odds[np.arange(len(targets)), targets // class_size]
            total += (
                np.log(target_odds / (1 + target_odds)).sum()
                - np.log1p(odds[:, noise // class_size]).sum()
            )
        return total

    row_indices, gradients = network.gradients(targets, histories, noise)
    perturbation = np.random.default_rng(1).normal(0, 1e-6, network.vectors.shape)
    central_difference = compute_log_likelihood(
        network.vectors + perturbation
    ) - compute_log_likelihood(network.vectors - perturbation)
    assert central_difference == pytest.approx(
        2 * (gradients * perturbation[row_indices]).sum(), rel=1e-5
    )


def test_distributed_training_learns_word_order(table):
    model = CorpusModel.fit(
        table(
            DOCUMENTS_SCHEMA,
            [(n, " ".join(generate_predictable_text(n))) for n in range(900)],
        )
    )
    held_out_words = generate_predictable_text(-1)
    rows = [
        (1, " ".join(held_out_words)),
        (2, " ".join(random.Random(0).sample(held_out_words, len(held_out_words)))),
    ]
    ordered, shuffled = (
        model.score(table(DOCUMENTS_SCHEMA, rows)).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < shuffled.base_score
        and ordered.score > 0.6 * ordered.base_score
    )


@pytest.mark.parametrize(
    "shape",
    [ModelConfig(), ModelConfig(units=3, common_tokens=5)],
    ids=["common", "joined"],
)
def test_edge_case_scores_match_per_token_reference(table, shape):
    texts = [
        None,
        "",
        "A a\tÉ é\vb c",
        "a tie tie",
        "a tie tie",
        "x" * 100_000,
        "a b c " * 700 + "last",
    ]
    rows = [*enumerate(texts), (1, "never seen a"), (None, "b"), (None, "b")]
    model = CorpusModel.fit(
        with_conflicting_columns(table(DOCUMENTS_SCHEMA, list(enumerate(texts)))), shape
    )
    (counts, smoothed_total), network = fit_unigram_model(texts), model.network
    assert dict(model.counts.collect()) == counts
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    vocab = {
        token: token_id
        for token_id, token in enumerate(
            model.common["token"].to_pylist()[: len(network.prior) - 1]
        )
    }

    def compute_expected_model_score(text):
        history = [network.start] * shape.context
        total = 0
        for token in reference_tokenize(text):
            token_id = vocab.get(token, len(vocab))
            (log_prob,) = network.log_probabilities(
                np.array([token_id]), np.array([history])
            )
            total += log_prob / math.log(10) + math.log10(
                (counts[token] + 0.5) / smoothed_total / network.prior[token_id]
            )
            history = [token_id, *history[:-1]]
        return pytest.approx(total, rel=1e-4)

    scored_rows = (
        model.score(with_conflicting_columns(table(DOCUMENTS_SCHEMA, rows)))
        .orderBy("doc_id", "n_tokens")
        .collect()
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    assert list(map(tuple, scored_rows)) == [
        (
            doc_id,
            *compute_expected_score(text, counts, smoothed_total),
            compute_expected_model_score(text),
        )
        for doc_id, text in rows
    ]


def test_handles_empty_tables_and_very_long_text(table):
    model = CorpusModel.fit(table(DOCUMENTS_SCHEMA, []))
    assert model.score(table(DOCUMENTS_SCHEMA, [])).collect() == []
    assert tuple(
        model.score(table(DOCUMENTS_SCHEMA, [(1, "on and " * 800_000)])).first()
    ) == (1, 1_600_001, 0, 0, 0)


@pytest.mark.parametrize(
    "texts",
    [[], [None, "a b a b rare É", " ".join(generate_predictable_text(0))]],
    ids=["empty", "trained"],
)
def test_saved_model_reproduces_scores_after_scratch_cleanup(
    spark, table, tmp_path, texts
):
    docs = table(
        DOCUMENTS_SCHEMA,
        [
            (1, "a b rare unseen"),
            (2, None),
            (3, " ".join(generate_predictable_text(1))),
        ],
    )
    model_path = str(tmp_path / "lm")
    with scratch_scope(spark):
        model = CorpusModel.fit(
            table(DOCUMENTS_SCHEMA, list(enumerate(texts))),
            ModelConfig(8, rounds=1, common_tokens=20),
        )
        expected = sorted(model.score(docs).collect())
        model.save(model_path)
    loaded_model = CorpusModel.load(spark, model_path)
    assert sorted(loaded_model.score(docs).collect()) == expected
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loaded_model.save(model_path)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, corpus):
    texts = dict(
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts, smoothed_total = fit_unigram_model(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scored_rows = language_model_scores(spark, corpus).collect()
    n_train_tokens = counts.total()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            n_train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == compute_expected_score(
            texts[row.doc_id], counts, smoothed_total
        )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) >= 0.95 * len(
        held_out_rows
    )
    assert sum(row.score - row.base_score for row in held_out_rows) >= 0.15 * sum(
        row.n_tokens for row in held_out_rows
    )
