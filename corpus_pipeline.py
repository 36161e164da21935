"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output, and the input directory. All but the
last preserve the input schema. Each result is materialized as Parquet before the next stage reads
it, so an executor failure never recomputes more than one stage.

In every stage, empty input yields empty output, text is never truncated, and extra columns pass
through unchanged, even if their names collide with an operator's own output columns.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tallymill.llm.bpe import Vocabulary, encode_and_decode
from tallymill.llm.columns import pack_rows, unpack_rows
from tallymill.llm.line_dedup import dedup_lines
from tallymill.llm.mixing import round_robin_weights, mix_sources
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.queries import (
    NEAR_DUPLICATE_SIMILARITY,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read,
    build_toxicity_model,
)
from tallymill.llm.toxicity import score_toxicity
from tallymill.session import build_session
from tallymill.sources.workspace import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in `sf_dir`.

    Null text is treated as empty. Duplicate rows are all kept or all dropped, and a score equal to
    the threshold counts as toxic.
    """
    scored = score_toxicity(pack_rows(docs), build_toxicity_model(spark, sf_dir))
    return unpack_rows(scored.filter(col("score") < TOXICITY_THRESHOLD), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents and recompute `n_chars`; null text becomes empty.

    No rows are dropped. A duplicate line is kept in the document with the largest `doc_id`, and
    rows that share an id are treated as one document.
    """
    cleaned = unpack_rows(dedup_lines(pack_rows(docs, "doc_id")), docs)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates, defined as sharing 80% of their word bigrams.

    The row with the smallest `doc_id` is kept, only once even if it has exact duplicates. Rows with
    no words are always kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match round-robin source weights of 1, 2, 3.

    Rows with no words are dropped. Duplicate rows are sampled equally often, and a null source is
    treated as a source of its own.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`; null text yields no tokens.

    `decoded_sha256` hashes the decoded ids so the round trip can be verified against the text.
    Input columns with these three names are overwritten. Duplicate rows are preserved.
    """
    tokens = encode_and_decode(pack_rows(docs), Vocabulary.load())
    token_columns = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    passthrough = {
        name: col("_row")[name] for name in docs.drop("text", *token_columns).columns
    }
    return tokens.select(
        *(column.alias(name) for name, column in (passthrough | token_columns).items())
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "input_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tokenized documents")
    options = parser.parse_args()
    run(build_session(), options.input_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
