"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from quayline.llm import queries
from quayline.llm.pii.patterns import find_base_spans
from quayline.llm.tables import read
from quayline.storage import materialize
from tests.llm.support import make_documents_df, generate_text, run_reference_sql
from tests.support import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.packed_sequences: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    ),
    queries.page_verdicts: (
        "page_id bigint, host string, path string, rule string, verdict string, blocked_by string"
    ),
    queries.near_duplicate_components: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string"
    ),
    queries.leaked_secrets: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.benchmark_contamination: (
        "doc_id bigint, contaminated boolean, coverage double, reparameterised boolean, "
        "item_ids array<bigint>"
    ),
    queries.document_toxicity: (
        "doc_id bigint, toxic boolean, score double, obscene_score double, threat_score double, "
        "insult_score double, held_out boolean"
    ),
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, no_rows_dir, query):
    result = query(spark, no_rows_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result.collect() == []


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.near_duplicate_components]
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_reference_sql(query, sample_dir))


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.document_quality, "labels", "predicted = quality", 0.97),
        (queries.document_toxicity, "labels", "found.toxic = (truth.toxic = 1)", 0.975),
    ],
)
def test_models_meet_minimum_held_out_accuracy(
    spark, data_root, query, truth, is_right, least
):
    data_dir = str(data_root / "sf0.1")
    predictions = query(spark, data_dir).where("held_out").alias("found")
    joined = predictions.join(read(spark, data_dir, truth).alias("truth"), "doc_id")
    assert joined.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


def test_counts_and_digests_match_reported_spans(spark, sample_dir):
    rows = queries.leaked_secrets(spark, sample_dir).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert (row.n_assign, row.n_hex) == (
            row.spans.count("assign:"),
            row.spans.count("hex:"),
        )


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir):
    docs = read(spark, sample_dir, "documents")
    schema = docs.dtypes
    snapshots = [{row.doc_id: row for row in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == schema
        snapshots.append({row.doc_id: row for row in docs.collect()})
    raw, filtered, deduplicated, decontaminated, redacted = snapshots

    labels = read(spark, sample_dir, "labels").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) > 0.98 * len(
        labels
    )
    component_ids = {
        row[2]
        for row in run_reference_sql(queries.near_duplicate_components, sample_dir)
    }
    assert (
        component_ids & filtered.keys()
        <= deduplicated.keys()
        < filtered.keys()
        < raw.keys()
    )
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    benchmark_items = [
        row.text.lower() for row in read(spark, sample_dir, "benchmark").collect()
    ]
    contaminated_ids = {
        doc_id
        for doc_id in deduplicated
        if any(item in raw[doc_id].text.lower() for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and decontaminated.keys()
        == deduplicated.keys() - contaminated_ids
        == redacted.keys()
    )
    for doc_id, row in redacted.items():
        assert row.n_chars == len(row.text) and not any(find_base_spans(row.text))
        assert row == raw[doc_id] or any(map(str.isdigit, raw[doc_id].text))

    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    assert {piece.doc_id for piece in pieces} == redacted.keys()
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)


@pytest.mark.parametrize(
    "name", ["quality", "near_duplicates", "decontamination", "pii"]
)
def test_stage_preserves_clean_documents_and_schema_with_edge_case_rows(
    spark, sample_dir, name
):
    clean_rows = [
        (1, generate_text(1)),
        (None, generate_text(2)),
        (3, generate_text(3, 50_000)),
    ]
    docs = make_documents_df(
        spark,
        [*clean_rows, (4, None), (5, ""), (6, "twice"), (6, "twice"), (None, None)],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert result.dtypes == docs.dtypes
    assert {row[:2] for row in result.collect()} >= {*clean_rows}


def test_pipeline_handles_empty_tables_and_preserves_session_config(spark, no_rows_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, no_rows_dir).collect() == []
    assert session.conf.getAll == original_conf
