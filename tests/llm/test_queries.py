"""Integration tests for the report queries and the corpus pipeline on the sample tables."""

import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

import corpus_pipeline
from tallymill.llm import queries
from tallymill.llm.bpe import Vocabulary
from tallymill.llm.shards import ShardReader
from tallymill.sources.workspace import materialize
from tests.llm import test_line_dedup, test_near_duplicates
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_ROWS,
    edited,
    generate_prose,
    make_texts_df,
)
from tests.llm.test_pii import find_reference_spans
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.tables import create_df


@pytest.fixture(scope="module")
def documents(sample_dir):
    return run_sql("SELECT doc_id, text FROM documents", sample_dir)


def digest(data):
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_line_removal,
        queries.nearest_vectors,
        queries.top_collocations,
        queries.benchmark_matches,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


def test_quality_predictions_agree_with_unseen_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    labeled_df = queries.document_quality(spark, sample_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] > 0.97


def test_toxicity_predictions_agree_with_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    flag_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[0] < 0.01 and flag_rates[1] > 0.9


def test_language_predictions_agree_with_held_out_labels(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    labeled_df = predictions_df.join(
        queries.read(spark, sample_dir, "documents", "doc_id", "lang"), "doc_id"
    )
    accuracy_by_lang = (
        labeled_df.groupBy("lang").agg(avg(expr("int(lang = lang_pred)"))).collect()
    )
    assert len(accuracy_by_lang) == 4 and all(
        accuracy > 0.95 for _, accuracy in accuracy_by_lang
    )


def test_near_duplicate_groups(spark, sample_dir, documents):
    expected = test_near_duplicates.brute_force_near_duplicates(documents, width=2)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_personal_data_spans(spark, sample_dir, documents):
    def summarize_spans(text):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return *counts, digest(serialized.encode()), serialized

    expected = [(doc_id, *summarize_spans(text)) for doc_id, text in documents]
    assert_same_rows(queries.personal_data_spans(spark, sample_dir), expected)


def test_tokens_round_trip_and_are_all_written_to_shards(
    spark, sample_dir, documents, output_dir
):
    encoded = (
        Vocabulary.load().encode(pa.array([text for _, text in documents])).to_pylist()
    )
    assert_same_rows(
        queries.token_round_trip(spark, sample_dir),
        [
            (
                doc_id,
                len(ids),
                digest(struct.pack(f"<{len(ids)}I", *ids)),
                digest(text.encode()),
            )
            for (doc_id, text), ids in zip(documents, encoded)
        ],
    )
    index = queries.training_shards(spark, sample_dir, output_dir).collect()
    assert sum(entry.n_tokens for entry in index) == sum(
        len(ids) + 1 for ids in encoded
    )
    assert len(list(ShardReader(output_dir).sequences())) == len(index)


def test_extracted_page_text_matches_article_element(spark, sample_dir):
    articles = run_sql(
        """SELECT page_id, regexp_replace(html, '^.*<article>|</article>.*$|<[^>]*>|\\s', '', 'gs')
        FROM pages WHERE NOT regexp_matches(html, '<article>.*&.*</article>', 's')""",
        sample_dir,
    )
    pages = queries.page_texts(spark, sample_dir).collect()
    text_by_page_id = {page.page_id: "".join(page.text.split()) for page in pages}
    assert articles and all(
        text_by_page_id[page_id] == text for page_id, text in articles
    )


def test_source_mix_meets_targets(spark, sample_dir):
    sources = queries.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    sources = sources.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in sources)


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    boilerplate = test_line_dedup.BOILERPLATE_LINE
    original = generate_prose("original", 300)
    # Inject a synthetic toxic document, three documents that share a line, and a near-duplicate.
    injected_rows = [
        (20, f"{generate_prose(20)} idiot moron loser scum"),
        (31, edited(original, 2, 1)),
    ]
    injected_rows += [
        (30, original),
        *((n, f"{generate_prose(n)}\n{boilerplate}") for n in (40, 41, 42)),
    ]
    rows = [
        (n, text, None, None, None) for n, text in (*EDGE_CASE_ROWS, *injected_rows)
    ]
    extra_columns = {
        name: lit(name) for name in ("score", "n_lines", "copies", "size", "kept")
    }
    docs_df = create_df(spark, rows, DOCUMENT_COLUMNS).withColumns(extra_columns)

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_dir)))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])

    expected = {row for row in EDGE_CASE_ROWS if (row[1] or "").strip()}
    expected |= {
        (30, original),
        (40, generate_prose(40)),
        (41, generate_prose(41)),
        injected_rows[-1],
    }
    expected_mix = [
        (doc_id, text, None, None, len(text), *extra_columns)
        for doc_id, text in expected
    ]
    assert_same_rows(outputs[-2], expected_mix)
    result = outputs[-1].toArrow()
    decoded = (
        Vocabulary.load().decode(result["token_ids"].combine_chunks()).cast(pa.string())
    )
    assert_same_rows(zip(result["doc_id"].to_pylist(), decoded.to_pylist()), expected)


def test_tokenize_output_decodes_to_original_bytes(spark, sample_dir):
    result_df = corpus_pipeline.tokenize(
        spark, make_texts_df(spark, EDGE_CASE_ROWS), sample_dir
    )
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert_same_rows(
        result_df.select("doc_id", "decoded_sha256"),
        [(doc_id, digest((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_tokenize_overwrites_only_its_output_columns(spark, sample_dir):
    extra_columns = {
        name: lit(name) for name in ("decoded", "_row", "a.b", "token_ids", "n_tokens")
    }
    result_df = corpus_pipeline.tokenize(
        spark, make_texts_df(spark, [(1, "")]).withColumns(extra_columns), sample_dir
    )
    assert_same_rows(result_df, [(1, "decoded", "_row", "a.b", [], 0, digest(b""))])


def test_pipeline_keeps_one_document_per_near_duplicate_group(
    spark, sample_dir, documents
):
    docs_df = queries.read(spark, sample_dir, "documents")
    groups = test_near_duplicates.brute_force_near_duplicates(documents, width=2)
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, sample_dir).select(
            "doc_id"
        ),
        [(doc_id,) for doc_id, *_, is_kept in groups if is_kept],
    )


def test_pipeline_handles_empty_tables(spark, output_dir):
    create_df(spark, [], DOCUMENT_COLUMNS).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, output_dir).collect() == []
