"""Test that each pipeline stage is applied and that all jobs handle empty tables."""

from random import Random

import pytest

import corpus_pipeline
from nightrate.llm import jobs
from nightrate.session import create_small_dataframe
from tests.llm.support import collect_sorted_by_id, generate_words

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, key int, kept int, spans int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
NATIVE_JOBS = [
    jobs.url_verdicts,
    jobs.secret_findings,
    jobs.license_matches,
    jobs.personal_data_spans,
    jobs.quality_verdicts,
]
OTHER_JOBS = [
    jobs.benchmark_contamination,
    jobs.quality_scores,
    jobs.token_length_histogram,
    jobs.piece_encodings,
    jobs.jaccard_components,
    corpus_pipeline.run,
]


def write_corpus(spark, corpus_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_small_dataframe(
            spark, rows_by_table.get(name, []), schema
        ).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = [" ".join(generate_words(rng, 100, 300)) for _ in range(30)]
    passage, contaminated_prefix, pii_prefix = (
        " ".join(generate_words(rng, n_words, 300)) for n_words in (15, 80, 80)
    )
    # The email address is synthetic.
    dirty_texts = [
        clean_texts[0],
        clean_texts[1] + " more",
        f"{contaminated_prefix} {passage}",
        f"{pii_prefix} pat@example.org",
    ]
    texts = (
        clean_texts
        + dirty_texts
        + [" | ".join(generate_words(rng, 400, 300)), "too short", "", None]
    )
    rows = [
        (doc_id, text, None, None, None, 1, 2, 3) for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, 1, None) for doc_id in range(20)] + [(None, None, None)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[5:6],
        labels=labels,
        benchmark=[(1, passage)],
    )

    output_rows = collect_sorted_by_id(
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
    )
    stage_dfs = [
        spark.read.parquet(f"{corpus_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        [row.doc_id for row in collect_sorted_by_id(stage_df) if row.doc_id >= 30]
        for stage_df in stage_dfs
    ] == [
        [30, 31, 32, 33],
        [32, 33],
        *3 * [[33]],
    ]
    assert all(
        stage_df.dtypes == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        for stage_df in stage_dfs[:-1]
    )
    assert [row.text for row in output_rows] == [*clean_texts, f"{pii_prefix} [EMAIL]"]
    assert all(
        row.n_chars == len(row.text) and row.round_trips and row[5:8] == (1, 2, 3)
        for row in output_rows
    )


@pytest.mark.parametrize("job", NATIVE_JOBS + OTHER_JOBS)
def test_empty_input_produces_empty_output(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.personal_data_spans, jobs.quality_verdicts, jobs.piece_encodings]
)
def test_inference_uses_single_column_pruned_scan(spark, sample, job):
    plan = job(spark, sample.folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert plan.count("EvalPython") == (job not in NATIVE_JOBS)
