"""Tests for corpus queries that have a SQL equivalent, using DuckDB as the reference."""

from __future__ import annotations

import duckdb
import pytest

from cellarbook.llm import queries, queries_sql
from tests.compare import assert_same_rows, rows


@pytest.mark.parametrize(
    ("query", "sql", "name"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS, "embeddings"),
        (queries.url_verdicts, queries_sql.URL_VERDICTS, "pages"),
    ],
    ids=["nearest embeddings", "url verdicts"],
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, sql, name):
    connection = duckdb.connect()
    result_df = query(spark, sample_dir)
    cursor = connection.execute(
        f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'; {sql}"
    )
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(rows(result_df), cursor.fetchall())
