"""Test the corpus queries against their reference SQL, using the sample corpus plus edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import to_multiset
from tiepoint.llm import queries, sql
from tiepoint.llm.__main__ import main

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [
        {"page_id": -1},
        {"page_id": -2, "url": "no scheme"},
        {"page_id": -3, "url": "x://WWW.example.com/en/#a"},
    ],
}


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{small}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.host_quality, sql.TEXT_MEASURES, id="text measures"),
        pytest.param(queries.url_verdicts, sql.MATCHING_URL_RULES, id="URL rules"),
        pytest.param(queries.source_mix, sql.SOURCE_SIZES, id="source sizes"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    connection = duckdb.connect()
    for name in EDGE_CASE_ROWS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.sql(statement)
    assert to_multiset(
        query(spark, folder).select(*expected.columns).collect()
    ) == to_multiset(expected.fetchall())


def test_cli_writes_all_result_rows(spark, folder, tmp_path):
    main(["shard_placement", folder, str(tmp_path / "result")], spark)
    assert len(pq.read_table(tmp_path / "result")) == len(
        pq.read_table(f"{folder}/documents.parquet")
    )
