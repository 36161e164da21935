"""Unsupervised text quality scoring with heuristic rules and a label model (weak supervision).

Requiring a text to pass every rule compounds the errors of all rules. Instead, each rule votes good
or bad, or abstains. Expectation-maximisation (EM) estimates each rule's per-class accuracy from the
agreement between rules, and Bayes' rule converts a text's votes into a probability.

Text statistics use built-in functions, and the texts are never shuffled. The model is fitted on the
counts of distinct vote patterns across all texts, of which there are at most 3 ** len(rules).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallymill.functions import bind, temp_column_name
from tallymill.llm.columns import WORD_PATTERN, text_or_empty, extract_words
from tallymill.sources.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The most common function words of English, German, French and Spanish, one language per line.
FUNCTION_WORDS = """
    the of and to a in is that it for was on are as with be by this from have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al
""".split()

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Rule:
    """A labelling rule of two SQL predicates on text statistics. Abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str

    @classmethod
    def limit_share(
        cls, name: str, numerator: str, denominator: str, bad: float, good: float
    ) -> "Rule":
        """Build a rule that votes bad if the ratio is above `bad` and good if below `good`."""
        return cls(
            name,
            f"{numerator} > {bad} * {denominator}",
            f"{numerator} < {good} * {denominator}",
        )

    def vote(self) -> Column:
        """Return a column that evaluates to `GOOD`, `BAD` or `ABSTAIN`."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", f"n_words < {MIN_WORDS}", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "word_chars > 3 * n_words AND word_chars < 8 * n_words",
    ),
    Rule(
        "function_words",
        "n_words >= 30 AND n_function_words < 2",
        "n_function_words >= 5",
    ),
    Rule.limit_share("symbols", "n_symbols", "n_words", bad=0.1, good=0.02),
    Rule.limit_share("punctuation", "n_punctuation", "word_chars", bad=0.12, good=0.07),
    Rule.limit_share(
        "letterless_words", "n_letterless_words", "n_words", bad=0.2, good=0.05
    ),
    Rule.limit_share("capitals", "n_capitals", "word_chars", bad=0.3, good=0.1),
    Rule.limit_share(
        "unfinished_lines", "n_unfinished_lines", "n_lines", bad=0.6, good=0.2
    ),
    Rule.limit_share("repeated_lines", "n_dup_lines", "n_lines", bad=0.3, good=0.1),
    Rule.limit_share(
        "repeated_passages", "n_repeat_words", "n_words", bad=0.2, good=0.05
    ),
    Rule.limit_share("stutter", "n_stutters", "n_words", bad=0.15, good=0.05),
)


def assess_text_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Replace `text` with its statistics and add `base_failed`, `quality_probability` and `kept`.

    A text fails the base check if it is null or empty, has fewer than 10 words, or has over 20% of
    its words in repeated 5-grams. Any other text is kept if it reaches `min_probability`.
    Every row, including duplicates, is scored and used to fit the model. To retain the `text`
    column, apply `LabelModel.judge` to the output of `add_text_stats` instead.
    """
    stats_df = materialize(add_text_stats(docs).drop("text"))
    return LabelModel.fit(stats_df, rules).judge(stats_df, min_probability)


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add the following counts over the full `text`. All are 0 for an empty or null text.

    n_words             words, delimited by ASCII whitespace
    word_chars          code points in words
    n_symbols           occurrences of the characters #*$%&|<>
    n_dup_lines         non-blank lines that duplicate an earlier line
    n_repeat_words      words covered by a 5-gram that occurs more than once in the text
    n_lines             non-blank lines
    n_unfinished_lines  non-blank lines without terminal punctuation
    n_function_words    distinct words from `FUNCTION_WORDS`
    n_stutters          words equal to the previous word
    n_letterless_words  words without a letter
    n_punctuation       code points in words that are neither letters nor digits
    n_capitals          uppercase letters
    """
    text = text_or_empty()
    temp_col = temp_column_name()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = bind(
        extract_words(text),
        lambda words: bind(lines, partial(_build_text_stats, text, words)),
    )
    stats_df = docs.withColumn(temp_col, stats)
    fields = stats_df.schema[temp_col].dataType.names
    return stats_df.withColumns(
        {field: col(temp_col)[field].cast("long") for field in fields}
    ).drop(temp_col)


def _build_text_stats(text: Column, words: Column, lines: Column) -> Column:
    def count_matched_chars(pattern: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))

    def is_unterminated(line: Column) -> Column:
        return ~substring(rtrim(line, lit(" \t\r\"')”’»")), -1, 1).isin(*".!?…。！？")

    stats = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matched_chars("[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": size(lines),
        "n_unfinished_lines": size(F.filter(lines, is_unterminated)),
        "n_function_words": size(array_intersect(words, lit(FUNCTION_WORDS))),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_punctuation": count_matched_chars(r"[^\p{L}\s\p{M}\p{N}]+"),
        "n_capitals": count_matched_chars(r"\p{Lu}+"),
    }
    return struct(*(value.alias(name) for name, value in stats.items()))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams. Sorts by hash first, then by text only for repeated hashes."""

    def count_repeated_words(hashes: Column) -> Column:
        # Pack the hash (high 32 bits) and start index (low 32 bits) so an n-gram sorts as one long.
        packed = transform(
            hashes, lambda x, start: shiftleft(x.cast("long"), 32) + start
        )
        candidates = _filter_duplicate_entries(packed, lambda x: shiftright(x, 32))
        ngrams = transform(candidates, lambda x: build_ngram(x.bitwiseAND(2**31 - 1)))
        starts = sort_array(
            _filter_duplicate_entries(ngrams, lambda ngram: ngram["words"])["start"]
        )
        has_duplicate_hashes = size(array_distinct(hashes)) < size(hashes)
        return when(has_duplicate_hashes, bind(starts, count_covered_words)).otherwise(
            0
        )

    def build_ngram(start: Column) -> Column:
        ngram = F.slice(words, start.cast("int") + 1, WINDOW_WORDS)
        return struct(
            concat_ws(" ", ngram).alias("words"), start.cast("int").alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, words: acc + words)

    def hash_ngram(word: Column, start: Column) -> Column:
        return F.hash(
            word, *(get(words, start + offset) for offset in range(1, WINDOW_WORDS))
        )

    # The last four n-grams are truncated, each to a different length, so they never match another.
    return bind(transform(words, hash_ngram), count_repeated_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Entries must sort by key first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind(sort_array(entries), keep_duplicates)


@dataclass(frozen=True)
class RuleAccuracy:
    """A rule's accuracy on good texts and on bad texts, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio for good, or 0 if no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


# Priors and their weight as a pseudo-count of texts. A rule rarely rejects a good text, but it
# checks for only one kind of defect and therefore passes many bad ones.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY = RuleAccuracy(on_good=0.97, on_bad=0.4)
_PRIOR_SAMPLE_SIZE = 10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and per-rule accuracies, assuming conditional independence."""

    good_share: float
    accuracies: Mapping[Rule, RuleAccuracy]

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        rules: Sequence[Rule] = RULES,
        max_iterations: int = 200,
    ) -> "LabelModel":
        """Fit the model with EM on the votes for all rows. Return the prior if there are none."""
        if not 0 < len(set(rules)) == len(rules) <= MAX_RULES:
            raise ValueError(
                f"there must be from 1 to {MAX_RULES} rules, all different"
            )
        count_rows = (
            stats_df.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
        )
        pattern_counts = dict(
            sorted((tuple(votes), count) for votes, count in count_rows)
        )
        model = cls(_PRIOR_GOOD_FRACTION, dict.fromkeys(rules, _PRIOR_ACCURACY))
        posteriors: dict[Votes, float] = {}
        for _ in range(max_iterations):
            previous, posteriors = posteriors, {
                votes: model.probability(votes) for votes in pattern_counts
            }
            if all(
                abs(p_good - previous.get(votes, -1)) < 1e-6
                for votes, p_good in posteriors.items()
            ):
                break
            model = model._maximised(pattern_counts, posteriors)
        return model

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a text with these votes is good."""
        evidence = sum(map(RuleAccuracy.evidence, self.accuracies.values(), votes))
        return 1 / (1 + math.exp(-self._log_odds - evidence))

    def judge(self, stats_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add `base_failed`, `quality_probability` and `kept` to the output of `add_text_stats`."""
        log_odds = lit(self._log_odds)
        for rule, accuracy in self.accuracies.items():
            evidence = lit([accuracy.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)])
            log_odds += get(evidence, rule.vote() - BAD)
        probability = 1 / (1 + exp(-log_odds))
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        return stats_df.withColumns(
            {
                "base_failed": base_failed,
                "quality_probability": probability,
                "kept": ~base_failed & (probability >= min_probability),
            }
        )

    @property
    def _log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _maximised(
        self, pattern_counts: Mapping[Votes, int], good: Mapping[Votes, float]
    ) -> "LabelModel":
        """Run the M-step, given each vote pattern's count and its posterior probability `good`."""
        expected_counts = {
            GOOD: {
                votes: count * good[votes] for votes, count in pattern_counts.items()
            },
            BAD: {
                votes: count * (1 - good[votes])
                for votes, count in pattern_counts.items()
            },
        }

        def smooth_ratio(numerator: float, denominator: float, prior: float) -> float:
            return (numerator + _PRIOR_SAMPLE_SIZE * prior) / (
                denominator + _PRIOR_SAMPLE_SIZE
            )

        def estimate_accuracy(rule_index: int, label: int, prior: float) -> float:
            correct = sum(
                count
                for votes, count in expected_counts[label].items()
                if votes[rule_index] == label
            )
            total = sum(
                count
                for votes, count in expected_counts[label].items()
                if votes[rule_index] != ABSTAIN
            )
            return smooth_ratio(correct, total, prior)

        prior = _PRIOR_ACCURACY
        return LabelModel(
            smooth_ratio(
                sum(expected_counts[GOOD].values()),
                sum(pattern_counts.values()),
                _PRIOR_GOOD_FRACTION,
            ),
            {
                rule: RuleAccuracy(
                    estimate_accuracy(i, GOOD, prior.on_good),
                    estimate_accuracy(i, BAD, prior.on_bad),
                )
                for i, rule in enumerate(self.accuracies)
            },
        )
