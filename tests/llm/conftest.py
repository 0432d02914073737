import duckdb
import pytest

from offermill.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    """Return the test corpus texts keyed by document id."""
    return dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture
def rows_by_sql(corpus_dir):
    """Yield a function that runs a DuckDB query on the test corpus and returns sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield lambda query: sorted(connection.sql(query).fetchall())
