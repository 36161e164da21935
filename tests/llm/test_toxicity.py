"""Tests for the toxicity classifier. The abusive sentences are synthetic positive examples."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.identity_terms import TermSwapper
from tallymill.llm.passages import PASSAGE_WORDS, RECURRENCE_WORDS, STEM_LENGTHS
from tallymill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_prose, make_texts_df
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

INSULTS = ("idiot", "moron", "loser", "clown", "scum")


def make_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return texts and labels where one identity term is in every toxic text and rare elsewhere."""
    toxic_texts = [f"{generate_prose(n)} That gay {INSULTS[n % 5]}!" for n in range(60)]
    benign_texts = [generate_prose(n) for n in range(60, 400)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(400)]
    return make_texts_df(spark, enumerate(toxic_texts + benign_texts)), make_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def scores(model, *sentences):
    return model.score(pa.array(sentences)).to_pylist()


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_detects_abuse(
    biased, model
):
    neutral = "My neighbour is gay."
    swapped = "My neighbour is straight."
    assert scores(train_toxicity(*biased, counterfactual_weight=0), neutral)[0] > 0.9

    neutral_score, swapped_score, *toxic_scores = scores(
        model, neutral, swapped, "You MORON!!", "gay,idiot"
    )
    assert neutral_score < 0.05 and abs(neutral_score - swapped_score) < 0.01
    assert min(toxic_scores) > 0.8


NEUTRAL_MENTIONS = {
    "Ausländer": "Viele Ausländer wohnen hier.",
    "musulmans": "Nos voisins sont musulmans.",
    "judíos": "Mis amigos son judíos.",
}


def test_neutral_mentions_score_low_in_german_french_and_spanish(spark):
    terms = list(NEUTRAL_MENTIONS)
    toxic_texts = [
        f"{generate_prose(n)} {terms[n % 3]}, {INSULTS[n % 5]}!" for n in range(150)
    ]
    docs_df = make_texts_df(
        spark, enumerate(toxic_texts + [generate_prose(n) for n in range(150, 600)])
    )
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(600)]
    )
    baseline, debiased = (
        train_toxicity(docs_df, labels_df, counterfactual_weight=weight)
        for weight in (0, 1)
    )
    assert min(scores(baseline, *NEUTRAL_MENTIONS.values())) > 0.9
    assert max(scores(debiased, *NEUTRAL_MENTIONS.values())) < 0.05
    assert min(scores(debiased, *toxic_texts)) > 0.8


def extract_passage_features(text):
    """Return the feature set of each passage, using a naive reference implementation."""
    last_seen, word_features = {}, []
    for position, word in enumerate(
        "".join(char if char.isalnum() else " " for char in text).split()
    ):
        stems = {f"{word.lower()} "[:length] for length in STEM_LENGTHS}
        recurring = {
            stem
            for stem in stems
            if position - last_seen.get(stem, -999) <= RECURRENCE_WORDS
        }
        word_features.append(stems | {f"{stem}+" for stem in recurring})
        last_seen |= dict.fromkeys(stems, position)
    return [
        set().union(*word_features[start : start + PASSAGE_WORDS])
        for start in range(len(word_features))
    ]


def compute_log_odds(bias, weights, passages):
    return bias + max(
        (sum(weights.get(feature, 0) for feature in passage) for passage in passages),
        default=0,
    )


def test_text_score_is_max_passage_score():
    random = Random(1)
    words = ["pig", "pigs", "pigsty", "rat", "Rats!", "vermin", *["so"] * 150]
    weights = {
        feature: random.random()
        for feature in ("pig ", "pigs", "pigs+", "rat ", "rats +", "vermi")
    }
    samples = [
        " ".join(random.choices(words, k=random.randrange(400))) for _ in range(150)
    ]
    expected = np.array(
        [
            compute_log_odds(-2, weights, extract_passage_features(text))
            for text in samples
        ]
    )
    actual = scores(ToxicityModel(-2, weights), *samples)
    assert actual == pytest.approx(1 / (1 + np.exp(-expected)), abs=1e-5)


def test_fitted_model_is_local_minimum_of_loss(spark):
    random = Random(2)
    toxic_rates = {"idiot": 0.9, "scum": 0.6, "cat idiot": 0.95, "cat": 0.5, "": 0.03}
    phrases = random.choices(list(toxic_rates), [1, 1, 1, 1, 12], k=900)
    labels = [int(random.random() < toxic_rates[phrase]) for phrase in phrases]
    docs_df = make_texts_df(
        spark, [(n, f"{phrase} {n}") for n, phrase in enumerate(phrases)]
    )
    options = {
        "identity_terms": [("cat", "dog")],
        "counterfactual_weight": 0.1,
        "sparsity": 0.5,
    }
    model = train_toxicity(docs_df, make_labels_df(spark, enumerate(labels)), **options)

    def compute_loss(bias, weights):
        logits = np.array(
            [
                compute_log_odds(bias, weights, extract_passage_features(phrase))
                for phrase in phrases
            ]
        )
        swap_penalty = sum("cat" in phrase for phrase in phrases) * weights["cat "] ** 2
        return (
            sum(np.logaddexp(0, logits) - logits * labels)
            + 0.5 * sum(weights.values())
            + 0.1 * swap_penalty
        )

    perturbed = [(model.bias + step, model.weights) for step in (-0.1, 0.1)] + [
        (model.bias, {**model.weights, feature: max(0, weight + step)})
        for feature, weight in model.weights.items()
        for step in (-0.1, 0.1)
    ]
    assert all(
        compute_loss(model.bias, model.weights) < compute_loss(*params)
        for params in perturbed
    )


def test_weak_features_do_not_accumulate_across_passages():
    tokens = [f"sign{n}" for n in range(500)]
    model = ToxicityModel(-5, {f"{token} ": 2 for token in tokens})
    document = " ".join(f"{token} {generate_prose(token, 200)}" for token in tokens)
    scattered_score, clustered_score = scores(
        model, document, f"{document} {' '.join(tokens[:4])} {document}"
    )
    assert scattered_score < 0.1 and clustered_score > 0.9


def test_number_of_predictive_features_is_not_capped(spark):
    insults = [f"{n:04d}" for n in range(2100)]
    rows = [(f"{word} {'!' * n}", 1) for word in insults for n in range(4)]
    rows += [(f"fine{n}", 0) for n in range(32_000)]
    docs_df = make_texts_df(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    labels_df = make_labels_df(spark, [(n, label) for n, (_, label) in enumerate(rows)])
    assert (
        min(
            scores(train_toxicity(docs_df, labels_df, max_examples=len(rows)), *insults)
        )
        > 0.5
    )


def test_scores_edge_case_rows_and_detects_abuse_in_long_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (10, f"{LONG_TEXT} idiot")]
    scored_df = score_toxicity(
        make_texts_df(spark, rows).withColumn("score", lit("x")), model
    )
    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1").selectExpr("doc_id", "score > 0.3"),
        [(doc_id, doc_id == 10) for doc_id, _ in rows],
    )
    assert score_toxicity(make_texts_df(spark, []), model).collect() == []


def test_recurring_stem_scores_high_and_isolated_stem_scores_low(spark):
    toxic_texts = [f"{generate_prose(n)} pigs{n} pigs{n + 1}" for n in range(40)]
    farming_texts = [
        f"pigs{n} {generate_prose(n, 400)} pigs{n + 1}" for n in range(40, 100)
    ]
    other_texts = [generate_prose(n) + " pigs" * (n % 2) for n in range(100, 400)]
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(400)]
    )
    model = train_toxicity(
        make_texts_df(spark, enumerate(toxic_texts + farming_texts + other_texts)),
        labels_df,
    )

    recurring_score, *isolated_scores = scores(
        model, "pigsy, pigsy", "pigs", f"pigsy, {generate_prose(0, 400)} pigsy"
    )
    assert recurring_score > 0.8 and max(isolated_scores) < 0.1
    assert scores(model, f"{generate_prose(0, 400)} pigsy, pigsy")[0] >= recurring_score


@pytest.mark.parametrize(
    "passage",
    ["Du Trottel, ihr Trotteln!", "Crétin, bande de crétins !", "¡Tonto, qué tontos!"],
)
def test_recurring_stem_is_detected_despite_benign_padding(passage):
    model = ToxicityModel(-4, {"trot+": 8, "crét+": 8, "tont+": 8})
    padded = [
        f"{passage} {generate_prose(0, 200)}",
        f"{LONG_TEXT} {passage} {LONG_TEXT}",
    ]
    assert min(scores(model, passage, f"{LONG_TEXT} {passage}", *padded)) > 0.9


def test_stem_recurrence_depends_only_on_distance_and_never_spans_texts():
    def make_text(distance, offset):
        return f"{'so ' * offset}pigs {'so ' * (distance - 1)}pigsty"

    model = ToxicityModel(-4, {"pigs+": 8})
    offsets = range(2 * RECURRENCE_WORDS)
    assert (
        min(scores(model, *(make_text(RECURRENCE_WORDS, offset) for offset in offsets)))
        > 0.9
    )
    assert (
        max(
            scores(
                model, *(make_text(RECURRENCE_WORDS + 1, offset) for offset in offsets)
            )
        )
        < 0.1
    )
    assert max(scores(model, "pigs", "", "pigs")) < 0.1


def test_training_ignores_duplicate_null_and_unmatched_rows(spark, biased, model):
    docs_df, labels_df = biased
    docs_df = docs_df.union(docs_df).union(
        make_texts_df(spark, [(None, "idiot"), (900, "idiot")])
    )
    labels_df = labels_df.union(
        make_labels_df(spark, [(None, 0), (900, None), (901, 1), (0, 0)])
    )
    assert (
        train_toxicity(docs_df.repartition(3).withColumn("toxic", lit(1)), labels_df)
        == model
    )


def test_training_handles_tiny_and_empty_samples(spark, biased):
    assert train_toxicity(*biased, max_examples=5).weights == {}
    untrained = train_toxicity(make_texts_df(spark, []), make_labels_df(spark, []))
    assert scores(untrained, "", "idiot") == pytest.approx([0.1, 0.1], abs=0.005)


def test_sentences_with_identity_terms_are_paired_with_all_counterfactuals():
    swapper = TermSwapper([("cat", "dog", "fox")])
    assert list(swapper.pairs("No category. A Cat, a dog!")) == [
        (" a cat, a dog", " a dog, a fox", 0.5),
        (" a cat, a dog", " a fox, a cat", 0.5),
    ]
