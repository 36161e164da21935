"""Frequent subsequence mining by prefix growth.

A sequence that contains a pattern is represented by its remainder after the pattern's earliest
match (Pei et al., "PrefixSpan", 2001). Each pass extends the frequent patterns by every symbol that
occurs in those remainders. A pattern's support never exceeds that of its prefix, so the search is
complete and needs no maximum pattern length.

Remainders far outnumber sequences, so they are counted in the tasks that produce them, and only
those of frequent patterns are materialized for the next pass. Within a pass, a pattern is keyed by
`stem`, the ID of the frequent pattern it extends, and `suffix`, the symbols appended since.

Sequences are stored as string chunks of bounded length. A sequence that spans multiple chunks gets
a next-chunk index, which records the next occurrence of each symbol after each chunk.
"""

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    col,
    collect_list,
    concat,
    contains,
    count,
    desc,
    explode,
    expr,
    getbit,
    instr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from tallymill.operators.skew import lookup_join, get_rows_per_task
from tallymill.sources.workspace import materialize

CHUNK_SYMBOLS = 4096
# A pass runs several extension steps before counting, if the worst-case row count fits this limit.
ROWS_ON_SPECULATION = 5_000_000
MAX_STEPS_PER_PASS = 8

_SEQUENCE_KEY = ("owner", "sequence")
_CHUNK_KEY = (*_SEQUENCE_KEY, "chunk")
_PATTERN_KEY = ("stem", "suffix")


def mine_frequent_subsequences(
    steps: DataFrame, alphabet: str, min_sequences: int, min_percent: int
) -> DataFrame:
    """Return each `pattern` found in at least `min_sequences` and `min_percent` of the sequences.

    Matches may contain gaps. `steps` has one row per `symbol`, a character of `alphabet`. `owner`
    and `sequence` identify a sequence, within which `position` values are consecutive. The result
    includes the number of `sequences` containing the pattern, their distinct `owners`, and
    `prefix_sequences`, the support of the pattern without its last symbol.
    """
    chunks = materialize(_build_chunks(steps))
    chunk_index = materialize(_build_next_chunk_index(chunks, alphabet))
    has_index = not chunk_index.isEmpty()
    sequence_count = chunks.select(*_SEQUENCE_KEY).distinct().count()
    min_support = max(1, min_sequences, -(-sequence_count * min_percent // 100))

    # The first chunk of a sequence is the one that no index entry points to.
    later_chunks = chunk_index.select(*_SEQUENCE_KEY, col("next_chunk").alias("chunk"))
    remainders = chunks.join(later_chunks, list(_CHUNK_KEY), "left_anti").selectExpr(
        "*", "0L AS stem"
    )
    stems = steps.sparkSession.range(1).selectExpr("id AS stem", "'' AS pattern")
    results, pending_count = [], sequence_count
    while pending_count or not results:
        step_budget = int(
            log(ROWS_ON_SPECULATION / max(pending_count, 1), max(len(alphabet), 2))
        )
        levels = [remainders.withColumn("suffix", lit(""))]
        # Joining the next-chunk index doubles the size of the query plan at each step.
        for _ in range(
            max(1, min(step_budget, 2 if has_index else MAX_STEPS_PER_PASS))
        ):
            levels.append(
                _extend_patterns(
                    levels[-1], chunk_index if has_index else None, alphabet
                )
            )
        extended = reduce(DataFrame.union, levels[1:])
        results.append(
            materialize(_find_frequent_patterns(extended, stems, alphabet, min_support))
        )

        longest_patterns = results[-1].filter(length("suffix") == len(levels) - 1)
        stems = longest_patterns.selectExpr("number AS stem", "pattern")
        if pending_count := longest_patterns.agg(F.sum("sequences")).first()[0] or 0:
            remainders = _materialize_frequent_remainders(levels[-1], longest_patterns)

    patterns = materialize(
        reduce(DataFrame.union, results).select("pattern", "sequences", "owners")
    )
    prefixes = patterns.selectExpr("pattern AS prefix", "sequences AS prefix_sequences")
    patterns = patterns.withColumn("prefix", left("pattern", length("pattern") - 1))
    joined = lookup_join(patterns, prefixes, ["prefix"], "left")
    return joined.fillna({"prefix_sequences": sequence_count}).drop("prefix")


def _build_chunks(steps: DataFrame) -> DataFrame:
    """Concatenate each `chunk`'s symbols into `rest` and flag whether they reach its boundaries."""
    sorted_steps = sort_array(collect_list(struct("position", "symbol")))
    chunk = expr(f"position div {CHUNK_SYMBOLS}").alias("chunk")
    return steps.groupBy(*_SEQUENCE_KEY, chunk).agg(
        array_join(sorted_steps["symbol"], "").alias("rest"),
        (F.min("position") % CHUNK_SYMBOLS == 0).alias("may_continue"),
        (F.max("position") % CHUNK_SYMBOLS == CHUNK_SYMBOLS - 1).alias("may_go_on"),
    )


def _build_next_chunk_index(chunks: DataFrame, alphabet: str) -> DataFrame:
    """Map each `chunk` and `symbol` to the `next_chunk` with that symbol and the `rest` after it."""
    linked_chunks = chunks.filter("may_continue OR may_go_on")
    desc_window = Window.partitionBy(*_SEQUENCE_KEY, "symbol").orderBy(desc("chunk"))
    next_chunk = F.min("holder").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    targets = linked_chunks.select(
        *_SEQUENCE_KEY, col("chunk").alias("next_chunk"), "rest", "may_go_on"
    )
    return (
        linked_chunks.withColumn("symbol", explode(lit(list(alphabet))))
        .withColumn("holder", when(contains("rest", "symbol"), col("chunk")))
        .select(*_CHUNK_KEY, "symbol", next_chunk.alias("next_chunk"))
        .join(targets, [*_SEQUENCE_KEY, "next_chunk"])
        .withColumn("rest", _suffix_after_symbol())
    )


def _extend_patterns(
    remainders: DataFrame, chunk_index: DataFrame | None, alphabet: str
) -> DataFrame:
    """Extend each pattern by one symbol and return the resulting remainders."""
    candidates = remainders.withColumn("symbol", explode(lit(list(alphabet)))).select(
        *_CHUNK_KEY,
        "symbol",
        "stem",
        concat("suffix", "symbol").alias("suffix"),
        "rest",
        "may_go_on",
    )
    is_in_chunk = contains("rest", "symbol")
    matched = candidates.filter(is_in_chunk).withColumn("rest", _suffix_after_symbol())
    if chunk_index is not None:
        unmatched = candidates.filter(~is_in_chunk & col("may_go_on")).drop(
            "rest", "may_go_on"
        )
        later_matches = unmatched.join(chunk_index, [*_CHUNK_KEY, "symbol"]).drop(
            "chunk"
        )
        matched = matched.unionByName(
            later_matches.withColumnRenamed("next_chunk", "chunk")
        )
    return matched.drop("symbol")


def _find_frequent_patterns(
    remainders: DataFrame, stems: DataFrame, alphabet: str, min_support: int
) -> DataFrame:
    """Return each frequent `pattern` with its `sequences` and `owners` counts and an ID, `number`.

    Patterns are sorted within partitions so that related ones get nearby IDs.
    """
    return (
        remainders.groupBy(*_PATTERN_KEY)
        .agg(count("*").alias("sequences"))
        .filter(col("sequences") >= min_support)
        .join(_count_distinct_owners(remainders, alphabet), list(_PATTERN_KEY))
        .join(stems, "stem")
        .withColumn("pattern", concat("pattern", "suffix"))
        .sortWithinPartitions(length("pattern"), "pattern")
        .withColumn("number", monotonically_increasing_id())
    )


def _count_distinct_owners(remainders: DataFrame, alphabet: str) -> DataFrame:
    """Return the exact number of distinct `owners` per pattern.

    Each (stem, last symbol) pair maps to one bit in a per-owner bitmap of 64-bit words, so a single
    shuffled row covers many patterns.
    """
    alphabet_size = len(alphabet)
    symbols = lit(alphabet)
    bit_index = (
        col("stem") * alphabet_size + instr(symbols, substring("suffix", -1, 1)) - 1
    )
    middle_symbols = left("suffix", length("suffix") - 1)
    last_symbol = substr(symbols, (col("slot") % alphabet_size + 1).cast("int"), lit(1))
    stem = expr(f"slot div {alphabet_size}")
    return (
        remainders.select(
            "owner", middle_symbols.alias("middle"), bit_index.alias("slot")
        )
        .groupBy("owner", "middle", expr("slot div 64").alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("bits", "bit") == 1)
        .groupBy(expr("word * 64 + bit").alias("slot"), "middle")
        .agg(count("*").alias("owners"))
        .select(
            stem.alias("stem"), concat("middle", last_symbol).alias("suffix"), "owners"
        )
    )


def _materialize_frequent_remainders(
    remainders: DataFrame, frequent_patterns: DataFrame
) -> DataFrame:
    """Materialize the extendable remainders of `frequent_patterns`, keyed by their new stems."""
    extendable = remainders.filter("rest != '' OR may_go_on")
    matched = lookup_join(
        extendable, frequent_patterns.select(*_PATTERN_KEY, "number"), _PATTERN_KEY
    )
    rekeyed = matched.select(
        *_CHUNK_KEY, col("number").alias("stem"), "rest", "may_go_on"
    )
    return materialize(rekeyed, file_rows=get_rows_per_task(remainders.sparkSession))


def _suffix_after_symbol() -> Column:
    return expr("substr(rest, instr(rest, symbol) + 1)")
