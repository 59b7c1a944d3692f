import duckdb
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from chainsieve.llm import jobs, jobs_sql
from tests.llm.support import sort_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES),
        (jobs.repeated_word_spans, jobs_sql.REPEATED_WORD_SPANS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for table_name in jobs.TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql).to_arrow_table()
    result_df = job(spark, sample_dir)
    assert (result_df.columns, to_arrow_schema(result_df.schema).types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sort_rows(result_df) == sort_rows(
        row.values() for row in expected.to_pylist()
    )
