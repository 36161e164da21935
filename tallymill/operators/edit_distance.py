"""Edit-distance similarity self-join that avoids comparing all pairs of texts.

If a text that allows k edits is split into k + 1 segments, any match contains one segment unchanged
at nearly the same position (Li et al., "Pass-Join", 2011). Texts are therefore indexed by segment
and probed by texts of equal or slightly greater length.

Names generated from one template share most segments and would all land in one bucket. Removing
the shared segment from a matching pair leaves a matching pair, so oversized buckets are split
recursively by the segments of the remaining text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize

# A bucket is split again while its indexed text count and probe count both exceed this limit.
BUCKET_TEXTS = 16


def find_fuzzy_matches(
    texts: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Return each pair of matching texts as `id`, a larger `other_id`, and their edit `distance`.

    `texts` must be materialized, with unique `id` and `text` values. Two texts match if their
    Levenshtein distance in code points is at most `max_edits`, and the shorter text has at least
    `chars_per_edit` code points per edit.
    """
    if max_edits < 0 or chars_per_edit < 2:
        raise ValueError(
            "max_edits must not be negative, and chars_per_edit must be at least 2"
        )

    def allowed_edits(length: Column) -> Column:
        return least(floor(length / chars_per_edit).cast("int"), lit(max_edits))

    # Each text is indexed under its own length and probes every length it could match.
    length = F.length("text")
    entries = (
        texts.withColumn("size", explode(sequence(length - max_edits, length)))
        .withColumn("edits", allowed_edits(col("size")))
        .withColumn("is_filed", explode(lit([True, False])))
        .filter(col("edits") >= greatest(length - col("size"), lit(1)))
        .filter((col("size") == length) | ~col("is_filed"))
        .selectExpr(
            "id", "is_filed", "edits", "bigint(size) AS bucket", "size", "text AS rest"
        )
    )
    other_texts = texts.selectExpr("id AS other_id", "text AS other_text")
    pairs = lookup_join(
        materialize(_candidates(entries)), texts.select("id", "text"), ["id"]
    )
    max_distance = allowed_edits(least(length, F.length("other_text")))
    return (
        lookup_join(pairs, other_texts, ["other_id"])
        .withColumn("distance", levenshtein("text", "other_text", max_edits))
        .filter(col("distance").between(0, max_distance))
        .select("id", "other_id", "distance")
    )


def _candidates(entries: DataFrame) -> DataFrame:
    """Return the candidate pairs that share a bucket. Hash collisions only add extra candidates."""
    indexed_count = count_if("is_filed")
    probe_count = count_if(~col("is_filed"))
    pair_dfs = []
    needs_split = (least(indexed_count, probe_count) > BUCKET_TEXTS) & bool_and(
        expr("size > edits")
    )
    has_pair = (least(indexed_count, probe_count) > 0) & (F.min("id") < F.max("id"))
    while not pair_dfs or not entries.isEmpty():
        split_entries = materialize(_split_buckets_by_segment(entries))
        buckets = materialize(
            split_entries.groupBy("bucket")
            .agg(when(has_pair, needs_split).alias("crowded"))
            .filter(isnotnull("crowded"))
        )
        bucket_entries = materialize(lookup_join(split_entries, buckets, ["bucket"]))
        leaf_entries = bucket_entries.filter("NOT crowded")
        entries = bucket_entries.filter("crowded").drop("crowded")
        probes = leaf_entries.filter("NOT is_filed").select(
            "bucket", col("id").alias("probe")
        )
        pair_dfs.append(
            leaf_entries.filter("is_filed").join(probes, "bucket").select("id", "probe")
        )
    pairs = reduce(DataFrame.union, pair_dfs).filter("id != probe")
    return pairs.selectExpr(
        "least(id, probe) AS id", "greatest(id, probe) AS other_id"
    ).distinct()


def _split_buckets_by_segment(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per segment, removing that segment from its `rest`.

    `size` is the length of `rest` for the bucket's indexed entries. In any match, some unchanged
    segment has no more edits than segments on either side of it, which bounds the shifts to try.
    """
    size = col("size")
    edits = col("edits")
    segment = col("segment")
    segment_start, segment_end = (
        floor(i * size / (edits + 1)).cast("int") for i in (segment, segment + 1)
    )
    shift = col("shift")
    length_diff = F.length("rest") - size
    remainder = col("rest")
    shifted_start = segment_start + shift
    shifted_end = segment_end + shift
    return (
        entries.withColumn("segment", explode(sequence(lit(0), edits)))
        .withColumn("shift", explode(sequence(-segment, segment)))
        .filter((shift == 0) | ~col("is_filed"))
        .filter(F.abs(length_diff - shift) <= edits - segment)
        .filter((shifted_start >= 0) & (shifted_end <= F.length(remainder)))
        .select(
            "id",
            "is_filed",
            "edits",
            xxhash64(
                "bucket",
                segment,
                substr(remainder, shifted_start + 1, segment_end - segment_start),
            ).alias("bucket"),
            (size - (segment_end - segment_start)).alias("size"),
            concat(
                left(remainder, shifted_start), substr(remainder, shifted_end + 1)
            ).alias("rest"),
        )
        .distinct()
    )
