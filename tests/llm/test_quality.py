import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.quality import LabelModel, Rule, assess_text_quality, add_text_stats
from tests.llm.support import EDGE_CASE_ROWS, generate_prose, make_texts_df
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a", "b", "é#", "a b", "\n", "\n", " ", " ", " ", "\r"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (20, "x " * 30_000),
        (21, "a a a a a"),
        (22, "a a a a a a"),
    ]
    assert_same_rows(
        assess_text_quality(make_texts_df(spark, rows)).select(
            "doc_id", *BASE_METRIC_COLUMNS
        ),
        [(doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows],
    )


def test_drops_low_quality_text_but_tolerates_one_failed_rule(spark):
    good_texts = [generate_prose(seed) for seed in range(80)]
    unterminated_text = generate_prose("flaw").rstrip(".")
    bad_texts = [
        " | ".join(generate_prose(seed).split()) + " |" for seed in range(100, 110)
    ]
    bad_texts += [
        "### ".join(generate_prose(seed).split()) + "###" for seed in range(110, 120)
    ]
    short_text = generate_prose("short", 9)
    corpus = [*good_texts, unterminated_text, *bad_texts, short_text, None]
    kept_df = (
        assess_text_quality(make_texts_df(spark, enumerate(corpus)))
        .filter("kept")
        .select("doc_id")
    )
    assert_same_rows(kept_df, [(doc_id,) for doc_id in range(len(good_texts) + 1)])


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = Random(2)
    true_accuracies = [(0.99, 0.8), (0.95, 0.9), (0.9, 0.6), (0.7, 0.7), (0.5, 0.5)]

    def simulate_votes(is_good):
        for accuracy_on_good, accuracy_on_bad in true_accuracies:
            is_correct = rng.random() < (
                accuracy_on_good if is_good else accuracy_on_bad
            )
            yield None if rng.random() < 0.2 else is_correct == is_good

    rows = [tuple(simulate_votes(rng.random() < 0.7)) for _ in range(20_000)]
    votes_df = create_df(spark, rows, ", ".join(f"v{n} boolean" for n in range(5)))
    model = LabelModel.fit(
        votes_df, [Rule(f"r{n}", f"NOT v{n}", f"v{n}") for n in range(5)]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for estimated, expected in zip(model.accuracies.values(), true_accuracies):
        assert (estimated.on_good, estimated.on_bad) == pytest.approx(
            expected, abs=0.04
        )
    assert (
        model.probability((1, 1, 1, -1, -1))
        > 0.9
        > 0.1
        > model.probability((-1, -1, 0, 1, 1))
    )


def compute_reference_posteriors(votes):
    """Run per-document expectation-maximisation with the model's priors (10 pseudo-counts each)."""
    good_votes, bad_votes = votes > 0, votes < 0
    good_prior = 0.8
    accuracy_on_good = np.full(votes.shape[1], 0.97)
    accuracy_on_bad = np.full(votes.shape[1], 0.4)
    for _ in range(500):
        joint_good = good_prior * (
            accuracy_on_good**good_votes * (1 - accuracy_on_good) ** bad_votes
        ).prod(axis=1)
        joint_bad = (1 - good_prior) * (
            accuracy_on_bad**bad_votes * (1 - accuracy_on_bad) ** good_votes
        ).prod(axis=1)
        posteriors = joint_good / (joint_good + joint_bad)
        good_prior = (posteriors.sum() + 8) / (len(posteriors) + 10)
        accuracy_on_good = (posteriors @ good_votes + 9.7) / (
            posteriors @ (votes != 0) + 10
        )
        accuracy_on_bad = ((1 - posteriors) @ bad_votes + 4) / (
            (1 - posteriors) @ (votes != 0) + 10
        )
    return posteriors


def test_predictions_match_per_document_em_reference(spark):
    rng = np.random.default_rng(3)
    true_labels = np.where(rng.random((600, 1)) < 0.7, 1, -1)
    votes = true_labels * rng.choice([1, 0, -1], (600, 4), p=[0.7, 0.2, 0.1])
    rows = [(n, n % 40, *doc_votes) for n, doc_votes in enumerate(votes.tolist())]
    votes_df = create_df(
        spark, rows, "n int, n_words int, v0 int, v1 int, v2 int, v3 int"
    )
    votes_df = votes_df.withColumn("n_repeat_words", lit(0))
    rules = [Rule(f"r{n}", f"v{n} < 0", f"v{n} > 0") for n in range(4)]
    predictions = LabelModel.fit(votes_df, rules).judge(votes_df).orderBy("n").collect()

    expected = compute_reference_posteriors(votes)
    assert [row.quality_probability for row in predictions] == pytest.approx(
        expected, abs=1e-4
    )
    assert all(
        row.kept == (row.n_words >= 10 and expected[row.n] >= 0.5)
        for row in predictions
    )


def test_overwrites_output_columns_and_preserves_others(spark):
    extra_columns = {name: lit("mine") for name in ("kept", "n_words", "count", "a.b")}
    docs_df = make_texts_df(spark, [(1, generate_prose(1))]).withColumns(extra_columns)
    row = assess_text_quality(docs_df).first()
    assert (row.kept, row.n_words, row["count"], row["a.b"]) == (
        True,
        60,
        "mine",
        "mine",
    )
    assert add_text_stats(docs_df).first().text == generate_prose(1)


def test_empty_input_returns_no_rows(spark):
    assert assess_text_quality(make_texts_df(spark, [])).collect() == []
