"""Word-based language identification with character n-gram backoff.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the longest character n-grams for which the model has any match, and is scored by the
mean of their log frequencies (based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for
Language Identification", 2016). The prediction is the language with the highest total score.

Training counts words and n-grams on the cluster, over a sample of labelled texts capped by row
count and byte size. No features are pruned from the model. Inference requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import (
    configure_arrow_tasks,
    splitmix64,
    split_words,
    with_arrow_column,
)
from tallymill.llm.columns import broadcast_if_small, text_or_empty
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Pseudo-count for features unseen in a language, relative to the largest language's total count.
SMOOTHING_COUNT = 0.1

# An n-gram's order is its length; this value is reserved for whole-word features.
_WORD_FEATURE_ORDER = 0


class LanguageProfile(NamedTuple):
    """A language's feature indices and their log frequencies relative to an unseen feature."""

    language: str
    features: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted hashes of all known words and n-grams, plus profiles by descending word count."""

    hashes: np.ndarray
    profiles: Sequence[LanguageProfile]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and confidence (`score`) for each text."""
        vocabulary, word_ids, offsets = _tokenise_words(texts)
        n_words = np.diff(offsets)
        text_ids = np.arange(len(texts)).repeat(n_words)
        feature_word_ids, feature_ids, weights = self._evidence(vocabulary)

        scores = np.zeros((max(1, len(self.profiles)), len(texts)))
        for lang_scores, profile in zip(scores, self.profiles):
            log_ratios = np.zeros(len(self.hashes))
            log_ratios[profile.features] = profile.gains
            word_scores = np.bincount(
                feature_word_ids, weights * log_ratios[feature_ids], len(vocabulary)
            )
            lang_scores += np.bincount(text_ids, word_scores[word_ids], len(texts))

        # Words in a text are highly correlated, so divide by sqrt(n_words) to avoid overconfidence.
        odds = np.exp((scores - scores.max(axis=0)) / np.sqrt(n_words.clip(1)))
        can_classify = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
            self.profiles
        )
        labels = pa.array(
            [UNDETERMINED, *(profile.language for profile in self.profiles)]
        )
        predictions = labels.take(
            (1 + scores.argmax(axis=0)) * can_classify
        ), can_classify / odds.sum(axis=0)
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    def _evidence(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of word index, feature index and weight for scoring `words`."""
        is_known, feature_ids = self._find(_hash_words(words))
        matches = [(np.flatnonzero(is_known), feature_ids, np.ones(len(feature_ids)))]
        oov_ids = np.flatnonzero(~is_known)
        needs_backoff = np.ones(len(oov_ids), bool)
        for word_ids, hashes in reversed(list(_hash_ngrams(words[oov_ids]))):
            is_known, feature_ids = self._find(hashes[needs_backoff[word_ids]])
            word_ids = word_ids[needs_backoff[word_ids]][is_known]
            matches.append(
                (oov_ids[word_ids], feature_ids, 1 / np.bincount(word_ids)[word_ids])
            )
            needs_backoff[word_ids] = False
        return tuple(map(np.concatenate, zip(*matches)))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `hashes` present in the model, and their feature indices."""
        indices = np.searchsorted(self.hashes, hashes)
        is_known = indices < len(self.hashes)
        is_known[is_known] = self.hashes[indices[is_known]] == hashes[is_known]
        return is_known, indices[is_known]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from each row's full `text`, and a confidence `score` in [0, 1].

    Texts with no letters, including empty and null ones, get `UNDETERMINED` and a score of 0, as
    do all texts if the model has no languages. Ties, such as for a script unseen in training, go
    to the language with the most words in the training sample. Duplicate rows get the same
    prediction, and empty input gives empty output.
    """
    schema = "struct<lang_pred: string, score: double>"
    predictions = with_arrow_column(
        docs, "lang_pred", schema, model.identify, text_or_empty()
    )
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def train_language_model(
    docs: DataFrame, *, max_examples: int = 50_000, max_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model on the rows of `docs` with a non-null `lang` and a letter in their `text`.

    The training sample has at most `max_examples` untruncated texts totalling at most `max_bytes`.
    Sampling is hash-based and splits the byte budget evenly across languages, so rare languages
    are included in full. Texts are deduplicated within each language. No other columns are read.
    """
    configure_arrow_tasks(docs.sparkSession)
    with scratch_scope():
        feature_counts = (
            _sample_training_texts(docs, max_examples, max_bytes)
            .mapInArrow(
                _count_features, "lang string, order byte, hash long, uses long"
            )
            .groupBy("lang", "order", "hash")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
    return _build_model(feature_counts)


def _sample_training_texts(
    docs: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    labelled = (
        docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
        .filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
        .withColumn("key", xxhash64("lang", "text"))
    )
    text_sizes = labelled.select("lang", "key", octet_length("text").alias("bytes"))
    text_sizes = materialize(text_sizes.filter(col("bytes") <= max_bytes).distinct())
    lang_sizes = materialize(
        text_sizes.groupBy("lang").agg(F.sum("bytes").alias("lang_bytes"))
    )

    # Estimate the language's cumulative bytes in hash order, up to and including this text.
    sort_key = shiftrightunsigned("key", 11) / 2**53 * col("lang_bytes") + col("bytes")
    candidates = (
        lookup_join(text_sizes, lang_sizes, ["lang"])
        .orderBy(sort_key, "key")
        .limit(max_examples)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy(lit(0)).orderBy(sort_key, "key")
    )
    sampled = materialize(
        candidates.withColumn("taken", cumulative_bytes).filter(
            col("taken") <= max_bytes
        )
    )
    return (
        labelled.join(broadcast_if_small(sampled.select("key")), "key")
        .dropDuplicates(["key"])
        .select("lang", "text")
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            vocabulary, word_ids, _ = _tokenise_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            unique_ids, word_counts = np.unique(word_ids, return_counts=True)
            word_features = np.arange(len(unique_ids)), _hash_words(
                vocabulary[unique_ids]
            )
            features_by_order = enumerate(
                [word_features, *_hash_ngrams(vocabulary[unique_ids])],
                _WORD_FEATURE_ORDER,
            )
            for order, (feature_word_ids, hashes) in features_by_order:
                hashes, feature_ids = np.unique(hashes, return_inverse=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(hashes)),
                        "order": np.full(len(hashes), order, np.int8),
                        "hash": hashes,
                        "uses": np.bincount(
                            feature_ids, word_counts[feature_word_ids]
                        ).astype(np.int64),
                    }
                )


def _build_model(feature_counts: pa.Table) -> LanguageModel:
    languages = sorted(feature_counts["lang"].unique().to_pylist())
    lang_ids = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    orders = feature_counts["order"].to_numpy()
    counts = feature_counts["uses"].to_numpy()
    hashes, feature_ids = np.unique(
        feature_counts["hash"].to_numpy(), return_inverse=True
    )

    totals = np.zeros((len(languages), MAX_NGRAM_LENGTH + 1))
    np.add.at(totals, (lang_ids, orders), counts)
    unseen_freqs = SMOOTHING_COUNT / totals.max(axis=0, initial=1)
    log_ratios = np.log(
        counts / totals[lang_ids, orders] / unseen_freqs[orders]
    ).astype(np.float32)

    def build_profile(lang_id: int) -> LanguageProfile:
        mask = lang_ids == lang_id
        return LanguageProfile(
            languages[lang_id], feature_ids[mask].astype(np.int32), log_ratios[mask]
        )

    largest_first = np.argsort(-totals[:, _WORD_FEATURE_ORDER], kind="stable")
    return LanguageModel(hashes, list(map(build_profile, largest_first)))


def _tokenise_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise like `split_words`, where a word is a lowercased run of letters and their marks."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    vocabulary, word_ids, offsets = split_words(normalised)
    return vocabulary.to_numpy(zero_copy_only=False), word_ids, offsets


def _hash_words(words: np.ndarray) -> np.ndarray:
    hashes = (xxh3_64_intdigest(word.encode()) for word in words)
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def _hash_ngrams(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hashes of all character n-grams, for each length from 1 up.

    Words are padded with spaces so that prefixes and suffixes get distinct n-grams.
    """
    padded = [f" {word} " for word in words]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_ids = np.arange(len(padded)).repeat(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )
    hashes = splitmix64(code_points)
    is_letter = code_points != ord(" ")
    yield word_ids[is_letter], hashes[is_letter].view(np.int64)
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes[:-1] + code_points[offset:])
        within_word = word_ids[:-offset] == word_ids[offset:]
        yield word_ids[offset:][within_word], hashes[within_word].view(np.int64)
