"""Fixtures for the sample documents, extended with edge-case rows."""

import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import make_df, read_table_rows


@pytest.fixture(scope="session")
def corpus(tiny_dir):
    edge_case_rows = [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return read_table_rows(tiny_dir, "documents") + edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, corpus, DOCUMENTS_SCHEMA).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
