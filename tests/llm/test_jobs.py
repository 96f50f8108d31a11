"""Test all operators on sample tables, empty tables and tables with conflicting column names."""

import duckdb
import pytest

from lectern import cli
from lectern.llm import jobs, plain_sql
from lectern.llm.corpus import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, create_documents_df
from tests.test_cluster_conditions import simulate_executor_loss

TABLES = ["documents", "benchmark", "labels", "pages"]
NATIVE_JOBS = [
    jobs.documents_without_repeated_lines,
    jobs.documents_with_surrogates,
    jobs.exact_duplicate_report,
]
DOCUMENT_JOBS = [job for job in jobs.CORPUS_JOBS if job is not jobs.archive_pages]
SQL_STATEMENTS = {
    jobs.exact_duplicate_report: plain_sql.EXACT_DUPLICATE_REPORT_SQL,
    jobs.contamination_report: plain_sql.CONTAMINATION_REPORT_SQL,
    jobs.archive_pages: plain_sql.ARCHIVED_PAGES_SQL,
}


def create_data_dir(spark, sample_dir, data_dir, **table_dfs):
    """Write the given tables to a data directory, creating empty tables for the rest."""
    for name in TABLES:
        df = table_dfs.get(name, read_table(spark, sample_dir, name).limit(0))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    return create_data_dir(spark, sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def clashing_corpus(spark, sample_dir, tmp_path_factory):
    base_df = create_documents_df(
        spark, [(1, None), (2, ""), (None, None), (3, "one"), (3, "one")]
    )
    column_names = [name for name in CONFLICTING_COLUMN_NAMES if name.lower() != "text"]
    df = base_df.withColumns(dict.fromkeys(column_names, base_df.text))
    return create_data_dir(
        spark, sample_dir, tmp_path_factory.mktemp("clashing"), documents=df
    )


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_STATEMENTS[job]).to_arrow_table()
    assert_same_rows(job(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("job", jobs.CORPUS_JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_edge_case_rows_are_preserved_and_stable_after_executor_loss(
    spark, clashing_corpus, job
):
    result = job(spark, clashing_corpus)
    rows = collect_sorted_rows(result)
    assert [row[0] for row in rows] == [None, 1, 2, 3, 3]
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == rows


def test_cli_runs_corpus_job(spark, clashing_corpus):
    parser = cli.build_parser(jobs.CORPUS_JOBS)
    assert (
        cli.run(spark, parser.parse_args(["packing_manifest", clashing_corpus])).count()
        == 5
    )


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_native_job_plans_have_no_python_operators(spark, sample_dir, monkeypatch, job):
    dfs = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or original_write(df))
    )
    dfs.append(job(spark, sample_dir))
    plans = " ".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    for operator in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert operator not in plans


def test_quality_is_predicted_for_held_out_documents(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "labels")
    predictions = (
        jobs.quality_report(spark, large_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.99 and positive_rate_by_label[0] <= 0.1
