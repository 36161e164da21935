"""Exact batch BM25 search with integer scores.

Texts are scanned once and reduced to term frequencies, from which corpus statistics are computed.
Documents are then hash-partitioned into shards and queries into blocks, both of bounded size, so
common terms and heavily duplicated texts are spread across all shards. Each task builds the
`PostingLists` for one shard and runs one query block against it; the per-shard top k are merged.
"""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    xxhash64,
)

from tallymill.llm.batches import (
    list_offsets,
    split_words,
    translated,
    with_arrow_column,
)
from tallymill.llm.columns import text_or_empty
from tallymill.llm.postings import PostingLists
from tallymill.llm.tiles import SEARCH_RESULT_SCHEMA, search_in_tiles
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize

# A query vocabulary up to this size is sent to every task, which then counts only those terms.
MAX_VOCABULARY_BYTES = 4 << 20

# UTF-8 byte mapping: lowercases A-Z, turns term separators into spaces and keeps all other bytes.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def search_texts(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    *,
    saturation_tenths: int = 20,
    length_percent: int = 50,
    shard_postings: int = 2_000_000,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, 1-based `rank`, `doc_id` and `score`.

    `queries` has an integer `query_id` and a `text`. Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Let N be the number of documents with any terms and
    L their total length in terms. For a document of length n, a query term with term frequency tf
    and document frequency df contributes

        floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf div (1000 * tf + k1 * m))

    where m is `100 - b + b * n * N div L`, k1 is `saturation_tenths` and b is `length_percent`.
    Only positive scores are returned, and ties are broken by ascending `doc_id`.

    Texts are never truncated; null and empty texts have no terms. Rows sharing a `query_id`,
    including null, form one query whose terms are deduplicated. Every row with a non-null `doc_id`
    is a separate document, even if duplicated; rows with a null `doc_id` are excluded. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if min(k, shard_postings, block_terms) < 1:
        raise ValueError("k, shard_postings and block_terms must be at least 1")
    if saturation_tenths < 0 or not 0 <= length_percent <= 100:
        raise ValueError(
            "the saturation must not be negative, and the percentage from 0 to 100"
        )
    query_terms = _compute_term_frequencies(queries, "query_id").select(
        "query_id", explode("terms").alias("term")
    )
    query_terms = materialize(query_terms.distinct())
    doc_terms = _compute_term_frequencies(
        docs.filter(isnotnull("doc_id")),
        "doc_id",
        _collect_query_vocabulary(query_terms),
    )
    doc_terms = materialize(
        doc_terms.filter("length > 0").withColumn("row", monotonically_increasing_id())
    )
    totals = doc_terms.agg(count("*"), F.sum("length"), F.sum(size("terms"))).first()
    n_docs, total_length, n_postings = (total or 0 for total in totals)

    scaled_length = col("length").cast("decimal(19,0)") * (length_percent * n_docs)
    length_norm = (
        100
        - length_percent
        + call_function("div", scaled_length, lit(total_length or 1))
    )
    candidates = doc_terms.filter(size("terms") > 0).select(
        "doc_id",
        "terms",
        "counts",
        (saturation_tenths * length_norm).alias("damping"),
        xxhash64("row").alias("row_hash"),
    )
    return search_in_tiles(
        _add_query_term_weights(query_terms, doc_terms, n_docs),
        candidates,
        k,
        lambda block, shard: _search_tile(block, shard, k),
        blocks=ceil(query_terms.count() / block_terms),
        shards=ceil(n_postings / shard_postings),
    ).withColumnRenamed("found_id", "doc_id")


def _compute_term_frequencies(
    rows: DataFrame, id_col: str, wanted: pa.Array | None = None
) -> DataFrame:
    """Return each row's id, `length` in terms, distinct `terms` and their `counts`.

    If `wanted` is given, `terms` and `counts` are restricted to that vocabulary.
    """
    schema = "struct<length: long, terms: array<string>, counts: array<long>>"
    rows = rows.select(col(id_col).cast("long"), text_or_empty().alias("text"))
    term_counts = with_arrow_column(
        rows, "counted", schema, partial(_count_terms, wanted), col("text")
    )
    return term_counts.select(id_col, "counted.*")


def _count_terms(wanted: pa.Array | None, texts: pa.Array) -> pa.StructArray:
    vocabulary, term_ids, offsets = split_words(
        translated(_TERM_TRANSLATION_TABLE, texts)
    )
    text_term_keys = np.arange(len(texts)).repeat(np.diff(offsets)) << 32 | term_ids
    if wanted is not None:
        text_term_keys = text_term_keys[
            pc.is_in(vocabulary, wanted).to_numpy(zero_copy_only=False)[term_ids]
        ]
    unique_keys, counts = np.unique(text_term_keys, return_counts=True)
    starts = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    list_arrays = (
        pa.ListArray.from_arrays(starts, values)
        for values in (vocabulary.take(unique_keys % 2**32), counts)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *list_arrays], ["length", "terms", "counts"]
    )


def _collect_query_vocabulary(query_terms: DataFrame) -> pa.Array | None:
    """Collect the distinct query terms, or return None if they exceed `MAX_VOCABULARY_BYTES`."""
    terms = query_terms.select("term").distinct()
    if (terms.agg(F.sum(octet_length("term"))).first()[0] or 0) > MAX_VOCABULARY_BYTES:
        return None
    return terms.toArrow()["term"].combine_chunks()


def _add_query_term_weights(
    query_terms: DataFrame, doc_terms: DataFrame, n_docs: int
) -> DataFrame:
    """Return one row per query with its terms that occur in the corpus and their IDF weights."""
    doc_freqs = doc_terms.select(explode("terms").alias("term")).groupBy("term").count()
    weights = materialize(doc_freqs.select("term", _idf_weight(col("count"), n_docs)))
    return (
        lookup_join(query_terms, weights, ["term"])
        .groupBy("query_id")
        .agg(collect_list(struct("term", "weight")).alias("weighted"))
        .withColumn("row_hash", xxhash64("query_id"))
    )


def _idf_weight(doc_freq: Column, n_docs: int) -> Column:
    return floor(1000 * ln(float(2 * n_docs + 2) / (2 * doc_freq + 1))).alias("weight")


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    # Sort so that breaking ties by row position is equivalent to breaking them by doc_id.
    shard = shard.sort_by("doc_id")
    vocabulary, posting_lists = _build_inverted_index(shard)
    weighted_terms = block["weighted"].combine_chunks()
    terms, weights = weighted_terms.flatten().flatten()
    terms = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)

    results = [SEARCH_RESULT_SCHEMA.empty_table()]
    for query_idx, (start, end) in enumerate(pairwise(list_offsets(weighted_terms))):
        matched = start + np.flatnonzero(terms[start:end] >= 0)
        threshold = block["to_beat"][query_idx].as_py() or 0
        hits = posting_lists.search(
            terms[matched], weights.take(matched).to_numpy(), k, threshold
        )
        query_cols = (
            pa.repeat(block[name][query_idx], len(hits.places))
            for name in ("query_id", "row_hash")
        )
        results.append(
            pa.table(
                [*query_cols, shard["doc_id"].take(hits.places), hits.scores],
                SEARCH_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _build_inverted_index(shard: pa.Table) -> tuple[pa.Array, PostingLists]:
    """Return the shard's vocabulary and its posting lists of impact scores, keyed by term id."""
    term_lists, count_lists = (
        shard[name].combine_chunks() for name in ("terms", "counts")
    )
    terms = term_lists.flatten().dictionary_encode()
    counts = count_lists.flatten().to_numpy()
    doc_indices = np.arange(len(shard)).repeat(np.diff(list_offsets(term_lists)))
    impacts = (
        10**9 * counts // (1000 * counts + shard["damping"].to_numpy()[doc_indices])
    )
    return terms.dictionary, PostingLists(
        terms.indices.to_numpy(), doc_indices, impacts
    )
