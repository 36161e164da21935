"""Queries that run each corpus operator on the full input tables and return a compact report.

The input directory holds `documents`, `labels`, `pages`, `embeddings` and `benchmark` as
`<name>.parquet`. Reports use hashes in place of texts and tokens, so runs are cheap to store and
compare.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from tallymill.llm.batches import split_byte_buffer, list_offsets, with_arrow_column
from tallymill.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tallymill.llm.collocations import find_collocations
from tallymill.llm.html_text import extract_main_text
from tallymill.llm.language import identify_languages, train_language_model
from tallymill.llm.lexical_search import search_texts
from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.mixing import round_robin_weights, plan_mix
from tallymill.llm.near_duplicates import group_near_duplicates
from tallymill.llm.pii import PII_TYPES, find_personal_data
from tallymill.llm.quality import assess_text_quality
from tallymill.llm.search import quantize, search_top_k
from tallymill.llm.shards import write_shards
from tallymill.llm.sketches import ShingleSimilarity
from tallymill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallymill.sources.workspace import resolve_output_dir

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(shingle_words=2, percent=80)


def read(spark: SparkSession, input_dir: str, table: str, *columns: str) -> DataFrame:
    """Read a Parquet table from `input_dir`, selecting the given columns (all by default)."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet").select(*columns or "*")


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag whether it passes the quality filter."""
    return assess_text_quality(
        read(spark, input_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def training_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents, write them as shards in training order, and return the index.

    The document separator is the first token id not used by the vocabulary.
    """
    vocabulary = Vocabulary.load()
    tokenized_df = encode_texts(
        read(spark, input_dir, "documents", "doc_id", "text"), vocabulary
    )
    return write_shards(
        tokenized_df,
        resolve_output_dir(spark, output_dir),
        separator_id=len(vocabulary),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 80% and flag the first per group."""
    docs = read(spark, input_dir, "documents", "doc_id", "text")
    return group_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and hash each document's unobfuscated PII spans, and list all as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)
    return find_personal_data(
        read(spark, input_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    tokenized_df = encode_texts(
        read(spark, input_dir, "documents", "doc_id", "text"), vocabulary
    )
    decoded_df = decode_tokens(tokenized_df.drop("text"), vocabulary)
    return with_arrow_column(
        decoded_df, "id_bytes", "binary", _to_uint32_bytes, col("token_ids")
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = extract_main_text(read(spark, input_dir, "pages", "page_id", "url", "html"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix with round-robin source weights 1, 2, 3."""
    docs = read(spark, input_dir, "documents", "doc_id", "source", "text")
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_line_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lines that deduplication drops from each document, and hash the remaining text."""
    docs = dedup_lines(read(spark, input_dir, "documents", "doc_id", "text"))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th embedding by quantized inner product."""
    embeddings = read(spark, input_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return search_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def build_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of four folds."""
    labels = read(spark, input_dir, "labels", "doc_id", "toxic").filter(
        ~_is_in_fold(2, of=4)
    )
    return train_toxicity(read(spark, input_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    docs = read(spark, input_dir, "documents", "doc_id", "text")
    return score_toxicity(docs, build_toxicity_model(spark, input_dir)).select(
        "doc_id",
        _is_in_fold(2, of=4).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language and flag the third that is held out from training."""
    docs = read(spark, input_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _is_in_fold(1, of=3))
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def top_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 2,000 strongest bigram and trigram collocations for each language."""
    docs = read(spark, input_dir, "documents", "lang", "text")
    return find_collocations(
        docs, max_words=3, min_count=10, absorbed_percent=50, top=2000
    )


def benchmark_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top 50 documents for each benchmark item using lexical search."""
    queries = read(spark, input_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    matches_df = search_texts(
        queries, read(spark, input_dir, "documents", "doc_id", "text"), k=50
    )
    return matches_df.withColumnRenamed("query_id", "item_id")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _to_uint32_bytes(id_lists: pa.ListArray) -> pa.Array:
    return split_byte_buffer(
        id_lists.flatten().to_numpy().astype("<u4"), 4 * list_offsets(id_lists)
    )
