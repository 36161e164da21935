"""A toxicity classifier with counterfactual regularization against identity-term bias.

The model is a logistic regression on the presence and repetition of words and word stems in a
passage. A text's score is the maximum over its passages, so weak signals scattered across a long
document do not accumulate. Weights are non-negative, so benign padding cannot mask toxic content.

Abusive text often names its targets, so an ordinary model learns identity terms as signals of
toxicity. To counter this, each labelled sentence containing an identity term is paired with the
same sentence about other groups, and any difference in log odds is penalised.

Feature counting and selection run on the cluster, on a bounded sample of labelled documents. Only
the sample's selected features are collected to fit the weights. Scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    log,
    try_divide,
    xxhash64,
)

from tallymill.llm.batches import (
    list_offsets,
    lengths_to_offsets,
    configure_arrow_tasks,
    with_arrow_column,
)
from tallymill.llm.columns import broadcast_if_small, fingerprint, text_or_empty
from tallymill.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from tallymill.llm.passages import (
    Passages,
    FeatureOccurrences,
    deduplicate_occurrences,
    find_features,
)
from tallymill.sources.workspace import materialize, scratch_scope

# Critical value of the G-test for independence of feature and label, at p = 0.001.
MIN_G_STATISTIC = 10.8
# In a large sample even common words are significant, so a feature must also be this many times as
# frequent in toxic texts as in non-toxic texts.
MIN_LIFT = 2

_FIT_STEPS, _FIRST_STEP_SIZE = 400, 0.5
# Number of optimizer steps between recomputations of each example's highest-scoring passage.
_STEPS_PER_SEARCH = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A model whose log odds are `bias` plus the feature weights of the highest-scoring passage."""

    bias: float
    weights: Mapping[str, float]

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        _, occurrences = find_features(texts, pa.array(list(self.weights), pa.string()))
        max_passage_scores = Passages(occurrences, len(texts)).greatest_weights(
            np.array([*self.weights.values()])
        )
        return pa.array(_sigmoid(self.bias + max_passage_scores))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for the full `text` of every row, including duplicates.

    Empty or null texts get the model's minimum score, as do texts with no toxic features.
    Adding text never lowers a score. Empty input produces empty output.
    """
    return with_arrow_column(docs, "score", "double", model.score, text_or_empty())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    sparsity: float = 0.2,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on the texts in `docs` whose `doc_id` has a `toxic` of 0 or 1 in `labels`.

    At most `max_examples` labelled documents are sampled by id hash. There are no other limits:
    all informative features and all swaps in the sample are used. `sparsity` is the L1 penalty
    coefficient, and `counterfactual_weight` scales the penalty on the squared change in a
    sentence's log odds when its `identity_terms` are swapped.

    Null ids and labels are ignored. Examples are deduplicated by id and by text, and an example is
    toxic if any of its labels is. With no examples, every text scores 0.1.
    """
    configure_arrow_tasks(docs.sparkSession)
    with scratch_scope():
        examples = materialize(_sample_training_examples(docs, labels, max_examples))
        features = _select_features(examples)
        occurrences_type = "array<struct<place: int, feature: int>>"
        training_data = with_arrow_column(
            examples,
            "uses",
            occurrences_type,
            partial(_build_feature_occurrence_lists, features),
            col("text"),
        )
        training_data = (
            training_data.select("key", "toxic", "uses").toArrow().sort_by("key")
        )
        swap_effects = _collect_swap_effects(
            examples, features, TermSwapper(identity_terms)
        )
    bias, weights = _fit_weights(
        training_data, swap_effects, len(features), sparsity, counterfactual_weight
    )
    feature_weights = zip(features.to_pylist(), weights.tolist())
    return ToxicityModel(
        bias, {feature: weight for feature, weight in feature_weights if weight}
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts, each with a fingerprint `key` and a `toxic` label."""
    sampled_labels = materialize(
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(fingerprint(col("text")).alias("key"))
        .agg(first("text").alias("text"), F.max("toxic").alias("toxic"))
    )


def _build_feature_occurrence_lists(
    features: pa.Array, texts: pa.Array
) -> pa.ListArray:
    text_indices, *fields = find_features(texts, features)[1]
    sort_order = np.argsort(text_indices, kind="stable")
    occurrences = pa.StructArray.from_arrays(
        [field[sort_order] for field in fields], ["place", "feature"]
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), occurrences)


def _select_features(examples: DataFrame) -> pa.Array:
    """Select the features that are significantly more frequent in toxic texts, using a G-test."""
    total_texts, total_toxic = examples.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    text_count = col("texts")
    toxic_count = col("toxic")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        terms = (
            n * log(try_divide(n, trials)) for n in (successes, trials - successes)
        )
        return sum(coalesce(term, lit(0.0)) for term in terms)

    alt_log_likelihood = log_likelihood(toxic_count, text_count) + log_likelihood(
        total_toxic - toxic_count, total_texts - text_count
    )
    selected = (
        examples.mapInArrow(_count_features, "feature string, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum(text_count).alias("texts"), F.sum(toxic_count).alias("toxic"))
        .filter(
            toxic_count * (total_texts - total_toxic)
            >= MIN_LIFT * (text_count - toxic_count) * total_toxic
        )
        .withColumn(
            "g",
            2
            * (alt_log_likelihood - log_likelihood(lit(total_toxic), lit(total_texts))),
        )
        .filter(col("g") >= MIN_G_STATISTIC)
    )
    return pa.array(
        sorted(row.feature for row in selected.select("feature").collect()), pa.string()
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, occurrences = find_features(batch["text"])
        text_indices, feature_indices = deduplicate_occurrences(occurrences)
        toxic_feature_indices = feature_indices[
            batch["toxic"].to_numpy()[text_indices] == 1
        ]
        counts = (
            np.bincount(indices, minlength=len(features))
            for indices in (feature_indices, toxic_feature_indices)
        )
        yield pa.record_batch([features, *counts], ["feature", "texts", "toxic"])


def _collect_swap_effects(
    examples: DataFrame, features: pa.Array, swapper: TermSwapper
) -> pa.Table:
    """Collect the distinct features `lost` and `gained` by term swaps, with frequency `often`."""
    compute_effects = partial(_compute_swap_effects, features, swapper)
    return (
        examples.mapInArrow(
            compute_effects, "lost array<int>, gained array<int>, often double"
        )
        .groupBy("lost", "gained")
        .agg(F.round(F.sum("often"), 6).alias("often"))
        .orderBy("lost", "gained")
        .toArrow()
    )


def _compute_swap_effects(
    features: pa.Array, swapper: TermSwapper, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_feature_sets(sentences: Sequence[str]) -> list[set[int]]:
        feature_sets = [set() for _ in sentences]
        occurrences = find_features(pa.array(sentences), features)[1]
        for sentence_index, feature_index in zip(
            occurrences.text.tolist(), occurrences.feature.tolist()
        ):
            feature_sets[sentence_index].add(feature_index)
        return feature_sets

    def subtract_sets(left: list[set[int]], right: list[set[int]]) -> pa.Array:
        return pa.array(
            [sorted(a - b) for a, b in zip(left, right)], pa.list_(pa.int32())
        )

    for batch in batches:
        has_identity_term = pc.match_substring_regex(
            pc.utf8_lower(batch["text"]), swapper.pattern
        )
        texts = batch["text"].filter(has_identity_term).to_pylist()
        for pairs in batched(chain.from_iterable(map(swapper.pairs, texts)), 256):
            *sentences, pair_weights = zip(*pairs)
            before, after = map(extract_feature_sets, sentences)
            lost = subtract_sets(before, after)
            gained = subtract_sets(after, before)
            yield pa.record_batch(
                {"lost": lost, "gained": gained, "often": pair_weights}
            )


def _fit_weights(
    training_data: pa.Table,
    swap_effects: pa.Table,
    features: int,
    sparsity: float,
    counterfactual_weight: float,
) -> tuple[float, np.ndarray]:
    """Minimise log loss plus L1 and counterfactual penalties with Adam, keeping weights >= 0."""
    labels = training_data["toxic"].to_numpy()
    occurrence_lists = training_data["uses"].combine_chunks()
    positions, feature_indices = (
        field.to_numpy() for field in occurrence_lists.flatten().flatten()
    )
    passages = Passages(
        FeatureOccurrences(
            _list_parent_indices(occurrence_lists), positions, feature_indices
        ),
        len(training_data),
    )
    lost, gained = (
        _Incidence.of(swap_effects[name].combine_chunks())
        for name in ("lost", "gained")
    )
    swap_costs = counterfactual_weight * swap_effects["often"].to_numpy()

    def compute_gradient(
        design_matrix: _Incidence, bias: float, weights: np.ndarray
    ) -> np.ndarray:
        residuals = _sigmoid(bias + design_matrix.times(weights)) - labels
        swap_grads = 2 * swap_costs * (gained.times(weights) - lost.times(weights))
        penalty_grad = gained.transposed_times(swap_grads, features)
        penalty_grad = penalty_grad - lost.transposed_times(swap_grads, features)
        # One pseudo-example with label 0.1 keeps the bias finite regardless of the labels.
        bias_grad = residuals.sum() + _sigmoid(bias) - 0.1
        return np.append(
            bias_grad,
            design_matrix.transposed_times(residuals, features)
            + sparsity
            + penalty_grad,
        )

    parameters, first_moment, second_moment = np.zeros((3, features + 1))
    for step, step_size in enumerate(np.linspace(_FIRST_STEP_SIZE, 0, _FIT_STEPS)):
        if step % _STEPS_PER_SEARCH == 0:
            # Add a small epsilon so that zero-weight features can be selected and gain weight.
            top_passage_features = _Incidence(
                len(training_data), *passages.heaviest(parameters[1:] + 1e-3)
            )
        gradient = compute_gradient(top_passage_features, parameters[0], parameters[1:])
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
        parameters[1:] = parameters[1:].clip(0)
    return float(parameters[0]), parameters[1:]


@dataclass(frozen=True)
class _Incidence:
    """A sparse binary matrix in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, column_lists: pa.ListArray) -> "_Incidence":
        return cls(
            len(column_lists),
            _list_parent_indices(column_lists),
            column_lists.flatten().to_numpy(),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], num_columns)


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.arange(len(lists)).repeat(np.diff(list_offsets(lists)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
