"""Check corpus query results against their reference SQL, where available."""

import pytest

from shardalign.llm import queries
from tests.support.rows import assert_rows_equal, run_sql

SQL_BY_QUERY = {
    queries.near_duplicate_classes: queries.SIMILARITY_CLASSES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.embedding_neighbours: queries.NEAREST_NEIGHBOURS_SQL,
}


@pytest.mark.parametrize("run", SQL_BY_QUERY, ids=lambda run: run.__name__)
def test_query_matches_reference_sql(spark, sample_tables, run):
    columns, expected = run_sql(sample_tables, SQL_BY_QUERY[run])
    result = run(spark, sample_tables)
    assert result.columns == columns
    assert_rows_equal(result, expected)
