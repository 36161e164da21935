"""Test language identification on synthetic languages that share letters but differ in syllables."""

import re
from collections import Counter, defaultdict
from math import exp, log, sqrt
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.llm.language import (
    MAX_NGRAM_LENGTH,
    SMOOTHING_COUNT,
    identify_languages,
    train_language_model,
)
from tests.llm.support import make_texts_df
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

SYLLABLES = {
    "north": "ka ki ko ta ti sa si na ni ak it".split(),
    "south": "la lo sa so na no ra ro al os ón".split(),
    "east": "ke te se ne re en er ek et ül ka".split(),
}


def generate_sentence(lang, seed, num_words):
    random = Random(f"{lang} {seed}")
    words = (
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 5)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_labelled_df(spark, rows):
    return create_df(spark, rows, "lang string, text string")


EXAMPLE_COUNTS = {"north": 60, "south": 30, "east": 10}
TRAINING_EXAMPLES = [
    (lang, generate_sentence(lang, n, 20))
    for lang, size in EXAMPLE_COUNTS.items()
    for n in range(size)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_labelled_df(spark, TRAINING_EXAMPLES))


def predict_languages(model, *samples):
    return [
        tuple(prediction.values())
        for prediction in model.identify(pa.array(samples)).to_pylist()
    ]


def features(word, order):
    ngrams = (
        f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
    )
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def words_of(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def brute_force_predictions(examples, samples):
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, text in examples:
        for word in words_of(text):
            for order in range(MAX_NGRAM_LENGTH + 1):
                counts[order][lang].update(features(word, order))
    totals = {
        order: {lang: counter.total() for lang, counter in counts[order].items()}
        for order in counts
    }

    def score_word(word, lang):
        for order in (0, *range(MAX_NGRAM_LENGTH, 0, -1)):
            counters = counts[order].values()
            if known_features := [
                f
                for f in features(word, order)
                if any(f in counter for counter in counters)
            ]:
                unseen_prob = SMOOTHING_COUNT / max(totals[order].values())
                probs = (
                    counts[order][lang][f] / totals[order][lang] or unseen_prob
                    for f in known_features
                )
                return sum(map(log, probs)) / len(known_features)
        return 0

    for words in map(words_of, samples):
        scores = {
            lang: sum(score_word(word, lang) for word in words)
            for lang in EXAMPLE_COUNTS
        }
        best_lang = max(scores, key=scores.get)
        yield best_lang, 1 / sum(
            exp((score - scores[best_lang]) / sqrt(len(words)))
            for score in scores.values()
        )


def test_matches_brute_force(model):
    random = Random(1)
    samples = [
        generate_sentence(lang, -n, 1 + n % 3)
        for lang in EXAMPLE_COUNTS
        for n in range(1, 40)
    ]
    samples += [
        "".join(random.choices("katslnroeüxq", k=1 + n % 7)) for n in range(100)
    ]
    samples += ["Kaki,soroón 12 tekeül"]
    for (lang, score), expected in zip(
        predict_languages(model, *samples),
        brute_force_predictions(TRAINING_EXAMPLES, samples),
    ):
        assert (lang, pytest.approx(score, abs=1e-5)) == expected


def test_unseen_words_are_classified_by_character_ngrams(model):
    seen_words = {word for _, text in TRAINING_EXAMPLES for word in words_of(text)}
    for lang in EXAMPLE_COUNTS:
        unseen_words = sorted(
            set(words_of(generate_sentence(lang, "new", 400))) - seen_words
        )
        assert (
            sum(
                predicted == lang
                for predicted, _ in predict_languages(model, *unseen_words)
            )
            > 0.95 * len(unseen_words)
            > 90
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    mixed_text = (
        generate_sentence("north", "start", 300)
        + " "
        + generate_sentence("east", "end", 60_000)
    )
    rows = [(1, None), (2, ""), (3, "12 + 3 😀 ́"), (4, "漢字"), (None, "LOSOROÓN")]
    rows += [(5, mixed_text), (5, mixed_text), (6, "ül" * 500_000)]
    docs_df = make_texts_df(spark, rows).withColumns(
        {name: lit(0) for name in ("lang", "lang_pred", "score")}
    )
    assert_same_rows(
        identify_languages(docs_df, model).select(
            "doc_id", "lang_pred", F.round("score", 1)
        ),
        [(n, "und", 0) for n in (1, 2, 3)]
        + [
            (4, "north", 0.3),
            (None, "south", 1),
            (5, "east", 1),
            (5, "east", 1),
            (6, "east", 1),
        ],
    )
    assert identify_languages(make_texts_df(spark, []), model).collect() == []


def test_training_ignores_duplicates_and_rows_without_label_or_letters(spark, model):
    ignored_rows = [TRAINING_EXAMPLES[0]] * 50 + [
        (None, "soso"),
        ("west", None),
        ("west", "1 2 3"),
    ]
    docs_df = (
        make_labelled_df(spark, ignored_rows + TRAINING_EXAMPLES)
        .repartition(3)
        .withColumn("key", lit(1))
    )
    samples = [
        generate_sentence(lang, -n, 1) for lang in EXAMPLE_COUNTS for n in range(20)
    ]
    assert predict_languages(
        train_language_model(docs_df), *samples
    ) == predict_languages(model, *samples)


@pytest.mark.parametrize("bound", [{"max_examples": 30}, {"max_bytes": 4000}])
def test_small_training_sample_includes_rare_language(spark, model, bound):
    rows = [
        ("north", generate_sentence("north", n, 20)) for n in range(3000)
    ] + TRAINING_EXAMPLES[-3:]
    small_model = train_language_model(make_labelled_df(spark, rows), **bound)
    assert len(small_model.hashes) < len(model.hashes)
    assert (
        predict_languages(small_model, generate_sentence("east", "new", 8))[0][0]
        == "east"
    )


def test_empty_training_set_predicts_undetermined(spark):
    assert (
        predict_languages(train_language_model(make_labelled_df(spark, [])), "kaki", "")
        == [("und", 0)] * 2
    )
