"""Test the built-in queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from cupel.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["repeated_passages", "web_archive_records", "url_verdicts"]
)
def test_query_matches_sql(spark, data_root, name):
    folder = data_root / "sf0.01"
    actual = getattr(queries, name)(spark, str(folder)).toArrow()
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder / table}.parquet'")
        expected = conn.sql(queries.equivalent_sql(name))
        assert actual.column_names == expected.columns
        assert_same_rows(actual, expected.fetchall())
