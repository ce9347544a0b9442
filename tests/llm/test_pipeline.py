"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

import shutil

import pytest

import corpus_pipeline
from claimsieve.llm.queries import read_table
from claimsieve.llm.token_files import preserve_row_order
from claimsieve.sources.staging import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.llm.test_decontamination import find_reference_matches
from tests.llm.test_near_duplicates import compute_reference_groups

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, documents_df, data_dir: str) -> list:
    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(df.dtypes == documents_df.dtypes for df in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark, sample_dir):
    *results, tokens_df = collect_stage_results(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in results
    )
    labels = read_table(spark, sample_dir, "labels").collect()
    toxic_ids, benign_ids = (
        {row.doc_id for row in labels if row.toxic == label} for label in (1, 0)
    )
    benchmark_matches = find_reference_matches(
        deduplicated, read_table(spark, sample_dir, "benchmark").collect()
    )

    assert (
        mixed.items()
        < decontaminated.items()
        < deduplicated.items()
        < non_toxic.items()
        < raw.items()
    )
    assert len(toxic_ids & non_toxic.keys()) < 0.2 * len(toxic_ids) and len(
        benign_ids & non_toxic.keys()
    ) > 0.97 * len(benign_ids)
    assert deduplicated.keys() == {
        doc_id for doc_id, *_, is_kept in compute_reference_groups(non_toxic) if is_kept
    }
    assert decontaminated.keys() == {
        doc_id for doc_id, (_, hit, _) in benchmark_matches.items() if not hit
    }
    mixed_ids_df = (
        results[-1]
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .select("doc_id")
    )
    assert (
        tokens_df.orderBy("start").select("doc_id").collect() == mixed_ids_df.collect()
    )


def test_write_tokens_preserves_row_order_of_transformed_input(spark, sample_dir):
    documents_df = materialize(
        read_table(spark, sample_dir, "documents").where("n_chars < 500"), "short"
    )
    for ordered_df in (
        corpus_pipeline.mix_sources(spark, documents_df, sample_dir),
        documents_df.orderBy("n_chars", "doc_id"),
    ):
        tokens_df = corpus_pipeline.write_tokens(spark, ordered_df, sample_dir)
        assert (
            tokens_df.orderBy("start").select("doc_id").collect()
            == ordered_df.select("doc_id").collect()
        )
    for scan_df in (
        documents_df,
        documents_df.where("doc_id > 5").select("doc_id", "text"),
    ):
        assert preserve_row_order(scan_df)[0] is scan_df


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, tmp_path, texts
):
    rows = [(-i - 1, text, None, None, None) for i, text in enumerate(texts)]
    rows += rows[:2] + [(None, text, "en", "web", 1) for text in texts[:1]]
    add_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    output_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))
    assert sorted(row.doc_id for row in output_df.collect()) == list(
        range(-len(texts), 0)
    )
