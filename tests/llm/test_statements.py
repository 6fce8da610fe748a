"""Test the corpus queries that have a SQL equivalent against DuckDB."""

import random

import duckdb
import pytest

from smeltery.llm import queries
from smeltery.queries.statements import statement_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    lines = [
        f"{pad}A Line That Is Long Enough {i}{pad}"
        for i in range(60)
        for pad in ("", " \t", "\r")
    ]
    lines += ["", "short"]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(3))) for _ in range(200)
    ]
    texts = [text.lower() if text and rng.random() < 0.3 else text for text in texts]
    ids = [rng.choice([None, *range(-5, 150)]) for _ in texts]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    make_documents(spark, texts + texts[20:40], ids + ids[20:40]).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    make_documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.exact_duplicates]
)
def test_query_matches_duckdb_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_table(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(statement_of(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )
