"""Cluster similar texts using an inverted index of their sketch values.

Similar texts share so many values that they must co-occur in the posting list of one of their
rarest (prefix filtering), so the lists of common phrases stay nearly empty. Lists that are still
long belong to large groups of near-duplicates. Their members are first compared with one pivot per
list, which merges such a group in linear time. This leaves outsiders, members outside the list's
largest component, which usually fall just below the similarity threshold with all the others.
A sketch is too coarse to resolve that difference, so members of long lists are reindexed by their
full shingle sets, where counts and parity bits prune nearly every dissimilar pair.

Every candidate pair must pass a similarity estimate on its union sketch before the two texts are
fetched for exact verification.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallymill.llm.batches import with_arrow_column
from tallymill.llm.sketches import SKETCH_TYPE, ShingleSimilarity
from tallymill.operators.components import connected_components
from tallymill.operators.skew import find_hot_keys, lookup_as_struct, salted_join
from tallymill.sources.workspace import materialize

SKETCH_SIZE = 256
# Approximate cost of one more pivot pass per posting, measured in pairwise comparisons.
COMPARISONS_PER_POSTING = 100
# Posting lists with more texts than this are treated as long.
SHORT_POSTING_LIST_SIZE = 16
# Each task compares a tile of about TILE_SIDE x TILE_SIDE members of a posting list.
TILE_SIDE = 500
# Number of longs in a full shingle set's parity signature (Sandes et al., "Bitmap Filter", 2020).
PARITY_WORDS = 16


class _UnresolvedPostingLists(NamedTuple):
    """Posting lists that span several components, with counts of their postings and outsider pairs."""

    members: DataFrame
    postings: int
    comparisons: float


def cluster_similar_texts(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return the components of similar texts, in the output format of `connected_components`.

    `texts` must be materialized and contain `node`, `text` and the columns added by `with_sketch`.
    """

    def merge_verified_pairs(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            components.union(_verified(pairs, texts, similarity))
        )

    postings = materialize(_postings(texts, similarity, SKETCH_SIZE))
    components = postings.selectExpr("node", "node AS root").limit(0)
    unresolved = _find_unresolved_lists(postings, components)
    for attempt in count(1):
        if not unresolved.comparisons:
            return components
        outsiders = unresolved.members.filter("root != list.root")
        pairs = outsiders.select("node", "list.pivot")
        if attempt > 1:
            pairs = pairs.union(_pair_outsiders_with_representative(outsiders))
        components = merge_verified_pairs(components, pairs)
        previous = unresolved
        unresolved = _find_unresolved_lists(postings, components, attempt)
        pivot_pass_cost = COMPARISONS_PER_POSTING * unresolved.postings
        if pivot_pass_cost < unresolved.comparisons < previous.comparisons / 2:
            # A resolved list stays resolved, so later passes only need the unresolved ones.
            remaining_postings = unresolved.members.withColumn("value", col("list.key"))
            postings = materialize(remaining_postings.select(postings.columns))
        elif unresolved.comparisons:
            break

    is_long = col("list.size") > SHORT_POSTING_LIST_SIZE
    long_list_texts = texts.select("node", "text").join(
        unresolved.members.filter(is_long), "node", "left_semi"
    )
    full_sets = materialize(with_sketch(long_list_texts, similarity, k=None))
    exact_lists = _find_unresolved_lists(
        materialize(_postings(full_sets, similarity, k=None)), components
    )
    pairs = _generate_remaining_pairs(
        unresolved.members.filter(~is_long), similarity, SKETCH_SIZE
    )
    pairs = pairs.union(
        _generate_remaining_pairs(exact_lists.members, similarity, k=None)
    )
    return merge_verified_pairs(components, pairs)


def with_sketch(
    texts: DataFrame, similarity: ShingleSimilarity, k: int | None = SKETCH_SIZE
) -> DataFrame:
    """Add `n_shingles` and the bottom-k sketch `values` of `text`. If `k` is None, keep all values."""
    compute_sketch = partial(similarity.sketch, k)
    sketched = with_arrow_column(
        texts, "sketch", SKETCH_TYPE, compute_sketch, col("text")
    )
    return sketched.select(*texts.columns, "sketch.*")


def _postings(
    texts: DataFrame, similarity: ShingleSimilarity, k: int | None
) -> DataFrame:
    """Index each text by its rarest shared values, omitting one fewer than the required overlap.

    `rest` counts the text's shared values from the current one onward, and `oddness` is the
    fraction of its values that no other text has. Full shingle sets also get an `outline`, the
    parity signature of their shared values.
    """
    sketch_values = texts.select("node", "n_shingles", explode("values").alias("value"))
    doc_frequencies = (
        sketch_values.groupBy(col("value").alias("key")).count().filter("count > 1")
    )
    joined, frequency = lookup_as_struct(sketch_values, col("value"), doc_frequencies)
    values_by_rarity = sort_array(
        collect_list(struct(frequency["count"], frequency["key"]))
    )["key"]
    shared_values = joined.filter(frequency.isNotNull())
    texts = shared_values.groupBy("node", "n_shingles").agg(
        values_by_rarity.alias("shared")
    )

    min_overlap = _min_required_overlap(
        similarity, k, col("n_shingles") * similarity.percent / 100
    )
    prefix = F.slice("shared", 1, greatest(F.size("shared") - min_overlap + 1, lit(0)))
    unshared_ratio = 1 - F.size("shared") / least("n_shingles", lit(k))
    if k is None:
        texts = texts.withColumn("outline", _parity_signature(col("shared")))
    return texts.select("*", posexplode(prefix).alias("place", "value")).select(
        "value",
        *texts.drop("shared").columns,
        (F.size("shared") - col("place")).alias("rest"),
        unshared_ratio.alias("oddness"),
    )


def _parity_signature(shared_values: Column) -> Column:
    """Build a struct of the `unshared` count and a `parities` bitmap; each shared value flips a bit."""

    def compute_parity_word(word_index: Column) -> Column:
        word_values = F.filter(
            shared_values,
            lambda value: pmod(shiftright(value, 6), PARITY_WORDS) == word_index,
        )
        bits = transform(
            word_values, lambda value: call_function("shiftleft", one, value % 64)
        )
        return aggregate(bits, one - 1, lambda acc, bit: acc.bitwiseXOR(bit))

    one = lit(1).cast("long")
    return struct(
        (col("n_shingles") - F.size(shared_values)).alias("unshared"),
        transform(lit(list(range(PARITY_WORDS))), compute_parity_word).alias(
            "parities"
        ),
    )


def _symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two sets, given their signatures."""
    xor_words = (
        left["parities"][i].bitwiseXOR(right["parities"][i])
        for i in range(PARITY_WORDS)
    )
    return sum(map(bit_count, xor_words), left["unshared"] + right["unshared"])


def _min_required_overlap(
    similarity: ShingleSimilarity, k: int | None, full_set_overlap: Column
) -> Column:
    """Return the overlap required of similar sketches: that of the full sets, capped at `sure_overlap`."""
    return least(ceil(full_set_overlap), lit(k and similarity.sure_overlap(k))).cast(
        "int"
    )


def _find_unresolved_lists(
    postings: DataFrame, components: DataFrame, attempt: int = 0
) -> _UnresolvedPostingLists:
    """Add the component `root` and a `list` summary to postings, dropping single-component lists.

    The summary holds the list's `size`, its `smallest` shingle count, the `root` of its largest
    component, a `pivot` from that component, and the number of `outsiders`. The first pivot is the
    member with the lowest `oddness`, likely the original; later attempts pick one pseudo-randomly.
    """
    members = postings.join(components, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    pivot_priority = xxhash64("node", lit(attempt)) if attempt else -col("oddness")
    largest_component = F.max(struct("members", "pivot", "root"))
    summaries = materialize(
        members.groupBy("value", "root")
        .agg(
            F.count("*").alias("members"),
            F.min("n_shingles").alias("smallest"),
            F.max(struct(pivot_priority, "node")).alias("pivot"),
        )
        .groupBy(col("value").alias("key"))
        .agg(
            F.sum("members").alias("size"),
            F.min("smallest").alias("smallest"),
            largest_component["root"].alias("root"),
            largest_component["pivot"]["node"].alias("pivot"),
            (F.sum("members") - largest_component["members"]).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    num_postings, num_comparisons = summaries.selectExpr(
        "sum(size)", "sum(double(size) * outsiders)"
    ).first()
    members, summary = lookup_as_struct(members, col("value"), summaries)
    members = (
        members.filter(summary.isNotNull())
        .withColumn("list", summary)
        .drop(summary, "value")
    )
    return _UnresolvedPostingLists(members, num_postings or 0, num_comparisons or 0)


def _pair_outsiders_with_representative(outsiders: DataFrame) -> DataFrame:
    """Pair a list's outsiders with the most typical one if there are many, as they may form a cluster."""
    large_groups = outsiders.filter(col("list.outsiders") > SHORT_POSTING_LIST_SIZE)
    representatives = large_groups.groupBy("list.key").agg(
        F.min(struct("oddness", "node")).alias("typical")
    )
    joined, representative = lookup_as_struct(
        large_groups, col("list.key"), representatives
    )
    return joined.select(
        "node", representative["typical"]["node"].alias("rival")
    ).filter("node != rival")


def _generate_remaining_pairs(
    members: DataFrame, similarity: ShingleSimilarity, k: int | None
) -> DataFrame:
    """Pair each outsider with the potentially similar members of other components in its list."""

    def could_be_similar(
        max_overlap: Column, size: Column, other_size: Column
    ) -> Column:
        # In the first list where two texts co-occur, either one's `rest` bounds their overlap.
        full_set_overlap = (
            (size + other_size) * similarity.percent / (100 + similarity.percent)
        )
        return max_overlap >= _min_required_overlap(similarity, k, full_set_overlap)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            ceil(col("list")[field] / TILE_SIDE) for field in (side, other_side)
        )
        return df.select(
            "list.key",
            struct(*df.drop("list", "oddness").columns).alias(side),
            pmod(xxhash64("node"), num_tiles).alias(f"{side}_tile"),
            explode(sequence(lit(0), num_other_tiles - 1)).alias(f"{other_side}_tile"),
        )

    is_candidate = could_be_similar(*map(col, ("rest", "n_shingles", "list.smallest")))
    outsiders = assign_tiles(
        members.filter(is_candidate).filter("root != list.root"), "outsiders", "size"
    )
    all_members = assign_tiles(members.filter(is_candidate), "size", "outsiders")
    left, right = col("outsiders"), col("size")
    sizes = left["n_shingles"], right["n_shingles"]
    pairs = (
        outsiders.join(all_members, ["key", "outsiders_tile", "size_tile"])
        .filter(left["root"] != right["root"])
        .filter(100 * least(*sizes) >= similarity.percent * greatest(*sizes))
        .filter(could_be_similar(least(left["rest"], right["rest"]), *sizes))
    )
    if k is None:
        min_difference = _symmetric_difference_lower_bound(
            left["outline"], right["outline"]
        )
        pairs = pairs.filter(
            could_be_similar((sum(sizes) - min_difference) / 2, *sizes)
        )
    return pairs.select(left["node"].alias("a"), right["node"].alias("b"))


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the distinct node pairs whose texts meet the similarity threshold."""
    pairs = pairs.toDF("a", "b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    pairs = materialize(pairs.distinct())
    # Pairs are small but expensive to verify, so Spark would not split a pivot's skewed partition itself.
    endpoints = pairs.select(explode(array("a", "b")).alias("node"))
    has_hot_node = not find_hot_keys(endpoints, ["node"]).isEmpty()

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            lookup = texts.select(
                col("node").alias(side), col(column).alias(f"{column}_{side}")
            )
            pairs = (
                salted_join(pairs, lookup, [side])
                if has_hot_node
                else pairs.join(lookup, side)
            )
        return pairs

    union_sketch = F.slice(
        sort_array(array_union("values_a", "values_b")), 1, SKETCH_SIZE
    )
    overlap = F.size(
        array_intersect(array_intersect("values_a", "values_b"), union_sketch)
    )
    full_set_overlap = F.size(union_sketch) * similarity.percent / 100
    min_overlap = _min_required_overlap(similarity, SKETCH_SIZE, full_set_overlap)
    candidates = (
        join_both_sides(pairs, "values").filter(overlap >= min_overlap).select("a", "b")
    )

    text_pairs = join_both_sides(
        materialize(candidates) if has_hot_node else candidates, "text"
    )
    text_columns = col("text_a"), col("text_b")
    compared = with_arrow_column(
        text_pairs, "similar", "boolean", similarity.holds, *text_columns
    )
    return compared.filter("similar").select("a", "b")
