import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def large_dir():
    """Path to a dataset of about 10,000 documents, large enough to evaluate a language model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def odd_documents(spark):
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture
def plans_behind(monkeypatch, capsys):
    """Return a function that captures the query plans of a DataFrame and of all intermediate Parquet writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plans(df):
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans
