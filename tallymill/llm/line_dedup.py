"""Deduplicate lines that recur across documents, such as notices, signatures and menus.

Lines are compared by a normalised key, with ASCII whitespace trimmed and A-Z lowercased. A key that
meets the length and document frequency thresholds is kept only in the document with the largest id.
Counts are stored in a `LineIndex`, so incremental runs never rescan old texts. Aggregations and
joins operate on hashes and use only built-in functions; the texts are shuffled at most once.
"""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallymill.functions import bind
from tallymill.llm.columns import WHITE_SPACE, fingerprint, text_or_empty
from tallymill.llm.line_index import LineIndex
from tallymill.operators.skew import lookup_as_struct
from tallymill.sources.workspace import materialize, create_scratch_folder

MIN_KEY_CHARS = 20


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = 3,
    batches: int = 4,
) -> DataFrame:
    """Remove repeated lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    A line whose key has at least `min_chars` code points and occurs in at least `min_documents`
    documents is removed from all of them except the one with the largest `doc_id`. The corpus is
    added to a new index in up to `batches` id ranges, which bounds the work per step without
    affecting the result.

    An empty or null text counts as one empty line, and a text with every line removed becomes
    empty. Rows sharing a `doc_id` count as one document, and a null id sorts before all others.
    Empty input gives empty output.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    spark = docs.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark).path, min_documents)
    occurrences = materialize(_extract_line_occurrences(docs, min_chars))
    # Index the largest ids first, so lines already known to repeat need no further entries.
    for batch_id, range_filter in enumerate(
        reversed(_build_id_range_filters(occurrences, batches))
    ):
        index.add(str(batch_id), occurrences.filter(range_filter))
    return _drop_repeated_lines(docs, occurrences, index)


def dedup_new_lines(
    docs: DataFrame,
    index: LineIndex,
    batch_name: str,
    *,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Add a batch of new documents to a persistent `index` and deduplicate their lines.

    The result matches what `dedup_lines` would return for these documents given the whole corpus
    so far. Rerunning an earlier batch under the same name leaves the index unchanged and
    deduplicates that batch against the current index.
    """
    occurrences = materialize(_extract_line_occurrences(docs, min_chars))
    index.add(batch_name, occurrences)
    return _drop_repeated_lines(docs, occurrences, index)


def _row_key() -> Column:
    """Return a join key that distinguishes rows with the same id but different text."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash and position of every line whose key has at least `min_chars` code points."""
    lines = docs.select(_row_key().alias("key"), text_or_empty().alias("text")).select(
        "key.*", posexplode(split("text", "\n")).alias("position", "line")
    )
    line = col("line")
    # `lower` is much faster than `translate` but also changes non-ASCII letters, so use it only
    # for pure ASCII lines.
    lowercased = when(length(line) == octet_length(line), F.lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        lines.withColumn("line", btrim(line, lit(WHITE_SPACE)))
        .filter(length(line) >= min_chars)
        .withColumn("line", fingerprint(lowercased))
    )


def _build_id_range_filters(occurrences: DataFrame, n_ranges: int) -> list[Column]:
    """Return filters splitting all ids into up to `n_ranges` ascending ranges, nulls first."""
    fractions = [i / n_ranges for i in range(1, n_ranges + 1)]
    quantiles = (
        occurrences.agg(percentile_approx("doc_id", fractions, 100)).first()[0] or []
    )
    above_bounds = [
        coalesce(col("doc_id") > bound, lit(False))
        for bound in sorted(set(quantiles[:-1]))
    ]
    return [
        lower & ~upper
        for lower, upper in pairwise([lit(True), *above_bounds, lit(False)])
    ]


def _drop_repeated_lines(
    docs: DataFrame, occurrences: DataFrame, index: LineIndex
) -> DataFrame:
    repeated = index.repeated_lines().withColumnRenamed("line", "key")
    occurrences, index_entry = lookup_as_struct(occurrences, col("line"), repeated)
    drops_by_row = (
        occurrences.filter(
            index_entry.isNotNull() & ~col("doc_id").eqNullSafe(index_entry["keeper"])
        )
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(collect_set("position").alias("positions"))
    )
    joined, drop_entry = lookup_as_struct(docs, _row_key(), drops_by_row)
    dropped_positions = coalesce(drop_entry["positions"], array())

    def rebuild_text(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
        return concat_ws("\n", transform(positions, lambda position: lines[position]))

    lines = split(text_or_empty(), "\n")
    return joined.withColumns(
        {
            "text": when(drop_entry.isNull(), text_or_empty()).otherwise(
                bind(lines, rebuild_text)
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": size(dropped_positions).cast("long"),
        }
    ).drop(drop_entry)
