"""Find groups of near-duplicate documents using bottom-k MinHash sketches.

Most documents have no near-duplicate, and a small sketch is enough to screen them out: sketches of
similar texts share many pairs of consecutive values, which rarely happens by chance. Only the
distinct texts of the remaining documents get a larger sketch and go on to the inverted index in
`overlaps`.

Every match is verified on the full shingle sets. The false negative probability is about one in a
billion for a pair exactly at the threshold, far lower above it, and zero if the texts are short
enough for the sketches to hold all their shingles. There is no cap on posting list length, group
size or matches per document.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallymill.llm.batches import with_arrow_column
from tallymill.llm.columns import broadcast_if_small, fingerprint, text_or_empty
from tallymill.llm.overlaps import cluster_similar_texts, with_sketch
from tallymill.llm.sketches import SKETCH_TYPE, ShingleSimilarity
from tallymill.operators.skew import lookup_as_struct
from tallymill.sources.workspace import materialize, materialize_with_cleanup

SCREENING_SKETCH_SIZE = 64


def group_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and the `kept` flag for each input row.

    `component_id` is the smallest id in the row's connected component of similar texts, and `kept`
    is true if that is the row's own id. A row whose text is null or has no words forms a singleton
    group. Duplicate rows get identical results. `component_id` is null only if the group has no
    non-null id. Texts are not truncated, other columns are ignored, and empty input gives empty
    output.
    """
    sketches = _add_screening_sketches(docs, similarity)
    groups = materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_candidates(docs, sketches, similarity)
    )
    joined, group = lookup_as_struct(
        sketches, col("text_key"), broadcast_if_small(groups)
    )
    component_id = coalesce(group["component_id"], "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each `group_near_duplicates` group."""
    groups = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _cluster_candidates(
            docs, _add_screening_sketches(docs, similarity), similarity
        ),
    )
    joined, group = lookup_as_struct(
        docs, fingerprint(text_or_empty()), broadcast_if_small(groups)
    )
    is_representative = group["has_first_id"] & group["component_id"].eqNullSafe(
        col("doc_id")
    )
    representatives = joined.filter(is_representative).dropDuplicates(
        joined.columns[-1:]
    )
    return joined.filter(group.isNull()).union(representatives).drop(group)


def _add_screening_sketches(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Compute each `row`'s `text_key`, `n_shingles` and hashed pairs of consecutive sketch values."""
    hash_neighbours = partial(similarity.neighbours, SCREENING_SKETCH_SIZE)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        with_arrow_column(
            texts, "sketch", SKETCH_TYPE, hash_neighbours, col("text")
        ).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            fingerprint(col("text")).alias("text_key"),
            "sketch.*",
        )
    )


def _find_candidate_texts(
    sketches: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the `key` and `first_id` of texts with enough shared hashes to have a near-duplicate."""
    unshared_counts = (
        sketches.select("row", explode("values").alias("value"))
        .groupBy("value")
        .agg(count("*").alias("holders"), F.min("row").alias("row"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("unshared"))
    )
    shared_count = least("n_shingles", lit(SCREENING_SKETCH_SIZE)) - coalesce(
        "unshared", lit(0)
    )
    # If the sketches hold all shingles, each shingle found in only one text breaks at most one pair.
    full_set_overlap = ceil(col("n_shingles") * (2 * similarity.percent - 100) / 100)
    min_overlap = least(
        full_set_overlap, lit(similarity.sure_overlap(SCREENING_SKETCH_SIZE, run=2))
    )
    return (
        sketches.join(unshared_counts, "row", "left")
        .filter((col("n_shingles") > 0) & (shared_count >= min_overlap))
        .groupBy(col("text_key").alias("key"))
        .agg(F.min("doc_id").alias("first_id"))
    )


def _cluster_candidates(
    docs: DataFrame, sketches: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Map each candidate text's `key` to its `component_id`, flagging the text that has that id."""
    candidates = broadcast_if_small(
        materialize(_find_candidate_texts(sketches, similarity))
    )
    texts = docs.select(text_or_empty().alias("text"))
    texts, candidate = lookup_as_struct(texts, fingerprint(col("text")), candidates)
    texts = (
        texts.filter(candidate.isNotNull())
        .select(
            candidate["key"].alias("text_key"),
            candidate["first_id"].alias("first_id"),
            "text",
        )
        .dropDuplicates(["text_key"])
    )
    texts = with_sketch(texts, similarity)
    texts = materialize(texts.withColumn("node", monotonically_increasing_id()))
    clustered = texts.join(
        cluster_similar_texts(texts, similarity), "node", "left"
    ).select("text_key", "first_id", coalesce("root", "node").alias("root"))
    representative = F.min(struct(isnull("first_id"), "first_id", "text_key")).alias(
        "first"
    )
    representatives = clustered.groupBy(col("root").alias("key")).agg(representative)
    joined, component = lookup_as_struct(clustered, col("root"), representatives)
    return joined.select(
        col("text_key").alias("key"),
        component["first"]["first_id"].alias("component_id"),
        (component["first"]["text_key"] == col("text_key")).alias("has_first_id"),
    )
