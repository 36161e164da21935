import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallymill.llm import collocations
from tallymill.llm.collocations import count_phrases, find_collocations
from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.tables import create_df
from tests.support.work import work_done


def make_corpus_df(spark, rows):
    return create_df(spark, rows, "lang string, text string")


def phrase_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force_collocations(
    rows, max_words=3, min_count=10, absorbed_percent=50, top=2000
):
    for lang, freqs in phrase_counts(rows, max_words).items():
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            " ".join(ngram): ngram
            for ngram in freqs
            if len(ngram) > 1 and freqs[ngram] >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            freq = freqs[words]
            containing_ngrams = (
                ngram
                for text, ngram in candidates.items()
                if f" {phrase} " in f" {text} "
            )
            if any(
                ngram != words and 100 * freqs[ngram] >= absorbed_percent * freq
                for ngram in containing_ngrams
            ):
                continue
            split_freqs = [
                (freqs[words[:split]], freqs[words[split:]])
                for split in range(1, len(words))
            ]
            scores = [
                10**6 * freq * freq // (left * right) for left, right in split_freqs
            ]
            scored.append(
                (
                    -min(scores),
                    -freq,
                    phrase.encode(),
                    split_freqs[scores.index(min(scores))],
                )
            )
        for rank, (neg_score, neg_freq, phrase, part_freqs) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -neg_freq, *part_freqs, total_words, -neg_score


def make_random_rows(seed):
    random = Random(seed)
    fragments = [
        *"a b C é É ～ 😀 x\xa0y - new york".split(" "),
        "New York Times",
        "a a a a",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ", ",
        ".",
        "?!",
        "\n",
        "\x0b",
        "\r\n",
        " ; ",
        ":",
    ]

    def generate_text():
        return "".join(
            random.choice(fragments) + random.choice(separators) for _ in range(40)
        )

    rows = [
        (random.choice(["en", "de", "", "und", None]), generate_text())
        for _ in range(120)
    ]
    return rows + rows[:3] * 4


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"max_words": 2, "min_count": 1, "top": 7},
        {"max_words": 5, "min_count": 4, "absorbed_percent": 80},
    ],
)
def test_matches_brute_force(spark, use_settings, options):
    use_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rows = make_random_rows(1)
    expected = list(brute_force_collocations(rows, **options))
    assert len(expected) > 20
    assert_same_rows(
        find_collocations(make_corpus_df(spark, rows), task_bytes=3000, **options),
        expected,
    )


def test_salting_a_skewed_word_does_not_change_results(spark, use_settings):
    use_settings(LARGE_SCALE_SETTINGS)
    rows = [("en", f"the w{n % 150} x{n % 3}") for n in range(1500)]
    assert_same_rows(
        find_collocations(make_corpus_df(spark, rows)), brute_force_collocations(rows)
    )


def test_shorter_phrases_are_aggregated_from_one_window_per_word(spark):
    rows = make_random_rows(2)
    with work_done(spark) as work:
        counts_df = count_phrases(make_corpus_df(spark, rows), min_count=2)
    expected = []
    for lang, freqs in phrase_counts(rows, 3).items():
        expected += [
            (lang, " ".join(words), len(words), n)
            for words, n in freqs.items()
            if n >= 2
        ]
        expected.append(
            (lang, "", 0, sum(n for words, n in freqs.items() if len(words) == 1))
        )
    assert_same_rows(counts_df, expected)

    (window_plan,) = (plan for plan in work.plans if "lead(" in plan)
    assert "Expand" in window_plan and not re.search(
        r"hashpartitioning\(.*piece#", window_plan
    )


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    freq = 3 * 10**14 + 1
    left = 7 * 10**14 + 3
    right = 9 * 10**14 + 7
    counts = [("", 0, 10**16), ("a", 1, left), ("b", 1, right), ("a b", 2, freq)]
    counts = create_df(spark, counts, "phrase string, n_words int, occurrences bigint")
    counts = counts.withColumn("lang", lit("en"))
    monkeypatch.setattr(collocations, "count_phrases", lambda *_, **__: counts)
    score = 10**6 * freq * freq // (left * right)
    assert_same_rows(
        find_collocations(counts), [("en", 1, "a b", freq, left, right, 10**16, score)]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None if doc_id == 6 else "en", text) for doc_id, text in EDGE_CASE_ROWS]
    extra_columns = {
        name: lit("x") for name in ("key", "copies", "word_0", "phrase", "a", "rank")
    }
    result_df = find_collocations(
        make_corpus_df(spark, rows).withColumns(extra_columns), min_count=2, top=40
    )
    assert_same_rows(result_df, brute_force_collocations(rows, min_count=2, top=40))


def test_empty_input_returns_no_rows(spark):
    assert find_collocations(make_corpus_df(spark, [])).collect() == []
