import duckdb
import pyarrow as pa
import pytest

from tallydock.llm import queries
from tests.support import collect_sorted_rows, sample_dir

REFERENCE_SQL_BY_QUERY = {
    queries.boilerplate_free_documents: queries.BOILERPLATE_FREE_DOCUMENTS_SQL,
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir('sf0.01')}/documents.parquet'"
        )
        expected = pa.table(connection.sql(REFERENCE_SQL_BY_QUERY[query]))
    result_df = query(spark, sample_dir("sf0.01"))
    assert result_df.columns == expected.column_names
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
