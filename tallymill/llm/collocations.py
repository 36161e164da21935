"""Collocation extraction: find phrases whose words occur together far more often than apart.

Only maximum-length n-gram windows are built: one per word, from `lead` columns, padded with nulls
at the end of a text segment. Every shorter phrase is a prefix of such a window, so a ROLLUP of the
window counts yields the counts for all lengths, and the total word count, without another explode.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    call_function,
    coalesce,
    concat_ws,
    count,
    desc,
    explode,
    first,
    grouping_id,
    isnull,
    lead,
    lit,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallymill.llm.batches import translated, with_arrow_column
from tallymill.llm.columns import text_or_empty
from tallymill.llm.window_counts import count_windows
from tallymill.operators.running import with_prefix_sums
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import freeing_shuffles, materialize

# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000
# Bytes of text a task processes at a time; its windows use roughly 30 times as much memory.
DEFAULT_TASK_BYTES = 4 << 20

# Lowercases ASCII and maps word delimiters to a space and segment delimiters to a comma.
_NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{ascii_lowercase} {',' * len(SEGMENT_DELIMITERS)}".encode(),
)


def find_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
    task_bytes: int = DEFAULT_TASK_BYTES,
) -> DataFrame:
    """Return the `top` collocations for each language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Candidates are the phrases of two or more words from `count_phrases`, which also documents how
    nulls, duplicates and empty input are handled. A candidate occurs `a` times among its language's
    `n` words. Splitting it in two gives parts that occur `l` and `r` times, and the integer score
    `MAX_SCORE * a * a / (l * r)`. The lowest-scoring split is used, with ties going to the first.

    A candidate is dropped if a longer candidate contains it and occurs at least `absorbed_percent`
    percent as often; for example, "new york times" can subsume "new york". Phrases are ranked by
    score, then `a`, then the bytes of the phrase, so there are no ties.
    """
    counts = count_phrases(
        docs, max_words=max_words, min_count=min_count, task_bytes=task_bytes
    )
    candidates = counts.filter("n_words > 1").withColumnRenamed("occurrences", "a")
    is_subsumed = 100 * F.col("longer") >= absorbed_percent * F.col("a")
    joined = candidates.join(
        _find_subphrases(candidates, max_words), ["lang", "phrase"], "left"
    )
    scored = _find_weakest_splits(joined.filter(~is_subsumed.eqNullSafe(True)), counts)

    rank_order = [desc("score"), desc("a"), "phrase"]
    ranked = with_prefix_sums(scored, ["lang"], rank_order, {"rank": lit(1)})
    totals = counts.filter("n_words = 0").select(
        "lang", F.col("occurrences").alias("n")
    )
    return lookup_join(
        ranked.filter(F.col("rank") <= top), materialize(totals), ["lang"]
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    task_bytes: int = DEFAULT_TASK_BYTES,
) -> DataFrame:
    """Return `occurrences` and `n_words` per `lang` for each `phrase` that reaches `min_count`.

    Texts are ASCII-lowercased, split into segments on `SEGMENT_DELIMITERS`, and split into words on
    spaces and tabs. Overlapping occurrences and duplicate rows are all counted, and texts are never
    truncated. The empty phrase holds the language's total word count, even below `min_count`.

    A null `lang` becomes `UNKNOWN_LANGUAGE`. Null and empty texts have no words, input without
    words produces no rows, and columns other than `lang` and `text` are ignored. Increasing
    `task_bytes` keeps shuffles compact on a large corpus and does not change the result.
    """
    if max_words < 2:
        raise ValueError(f"max_words must be at least 2, not {max_words}")
    words = [f"word_{i}" for i in range(max_words)]
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    windows = _build_word_windows(docs, words)
    num_buckets = ceil(total_bytes / task_bytes)
    window_counts = count_windows(
        windows, words, min_count, num_buckets, max_words * task_bytes
    )
    window_counts = window_counts.withColumn("lang", unhex("group").cast("string"))
    with freeing_shuffles(docs.sparkSession):
        return materialize(_sum_prefix_counts(window_counts, words, min_count))


def _build_word_windows(docs: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return one n-gram window per word of each distinct text, with the text's `occurrences`.

    `words` names the window's columns. `group` is the language, hex-encoded so that it never
    contains spaces.
    """
    group = F.hex(coalesce(F.col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))).alias(
        "group"
    )
    normalise = partial(translated, _NORMALISATION_TABLE)
    # Key each text by two 64-bit hashes, which sort much faster than one binary fingerprint.
    keys = {f"key_{seed}": xxhash64(lit(seed), "group", "text") for seed in range(2)}
    # Shuffle the texts before exploding them. The window function below reuses this partitioning.
    deduped = (
        with_arrow_column(
            docs.select(group, "text"), "text", "string", normalise, text_or_empty()
        )
        .withColumns(keys)
        .groupBy(*keys)
        .agg(
            *(first(col).alias(col) for col in ("group", "text")),
            count("*").alias("copies"),
        )
    )
    doc_cols = [*keys, "group", "copies"]
    segment_window = Window.partitionBy(*keys, "piece").orderBy("place")
    next_words = (
        lead("word", offset).over(segment_window) for offset in range(1, len(words))
    )
    return (
        deduped.select(*doc_cols, posexplode(split("text", ",")).alias("piece", "text"))
        .select(
            *doc_cols, "piece", posexplode(split("text", " ")).alias("place", "word")
        )
        .filter("word != ''")
        .select("group", "copies", "word", *next_words)
        .toDF("group", "occurrences", *words)
    )


def _sum_prefix_counts(
    window_counts: DataFrame, words: Sequence[str], min_count: int
) -> DataFrame:
    """Roll up the window counts into a count for each prefix."""
    occurrences = F.col("occurrences")
    # A group is a valid phrase only if all its nulls come from the rollup rather than from padding.
    # Spark pushes this filter below the aggregation.
    null_mask = sum(
        isnull(word).cast("long") * 2**bit for bit, word in enumerate(reversed(words))
    )
    return (
        window_counts.rollup("lang", *words)
        .agg(F.sum(occurrences).alias("occurrences"), grouping_id().alias("rolled_up"))
        .filter(F.col("rolled_up") == null_mask)
        .filter((occurrences >= min_count) | isnull(words[0]))
        .select(
            "lang",
            concat_ws(" ", *words).alias("phrase"),
            (len(words) - bit_count("rolled_up")).alias("n_words"),
            occurrences,
        )
    )


def _find_subphrases(candidates: DataFrame, max_words: int) -> DataFrame:
    """Return each subphrase with `longer`, the highest count of any candidate containing it."""
    n_words = F.col("n_words")
    subphrases = [
        when(
            (n_words > length) & (n_words >= offset + length),
            _slice_phrase(offset, length),
        )
        for length in range(2, max_words)
        for offset in range(max_words - length + 1)
    ]
    phrases = array_compact(array(*subphrases).cast("array<string>"))
    return (
        candidates.select("lang", explode(phrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring two-way split of each candidate.

    A part occurs at least as often as its phrase, so every part is present in `counts`.
    """
    split_pos = F.col("cut")
    n_words = F.col("n_words")
    parts = materialize(
        candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1))).select(
            "lang",
            "phrase",
            "a",
            "cut",
            # The skew join salts on numeric columns; this hash spreads hot words across tasks.
            xxhash64("phrase").alias("spread"),
            posexplode(
                array(_slice_phrase(0, split_pos), _slice_phrase(split_pos, n_words))
            ).alias("side", "part"),
        )
    )
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "occurrences")
    side_counts = (
        F.max(when(F.col("side") == side, F.col("occurrences"))).alias(name)
        for side, name in enumerate("lr")
    )
    splits = (
        lookup_join(parts, part_counts, ["lang", "part"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*side_counts)
    )
    phrase_count, left_count, right_count = (
        F.col(name).cast("decimal(19,0)") for name in "alr"
    )
    score = call_function(
        "div", MAX_SCORE * phrase_count * phrase_count, left_count * right_count
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )


def _slice_phrase(offset: Column | int, length: Column | int) -> Column:
    """Return up to `length` words of `phrase`, starting at the zero-based `offset`."""
    return concat_ws(" ", F.slice(split("phrase", " "), offset + 1, length))
