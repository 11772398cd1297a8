"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_corpus):
    """Return a function that reads the given columns of a sample table as row tuples."""

    def read_rows(table, *columns):
        rows = pq.read_table(
            f"{sample_corpus}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_rows


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for document DataFrames.

    Ids start at 0 unless given. Extra keyword arguments become constant string columns.
    """

    def create_documents(texts, ids=None, **extra_cols):
        rows = [
            (*row, *extra_cols.values()) for row in zip(ids or range(len(texts)), texts)
        ]
        extra_schema = "".join(f", {name} string" for name in extra_cols)
        return spark.createDataFrame(rows, f"doc_id long, text string{extra_schema}")

    return create_documents
