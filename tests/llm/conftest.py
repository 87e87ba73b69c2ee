"""Edge-case inputs that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_clashing_columns


@pytest.fixture(params=["odd", "empty"])
def odd_rows(request) -> list[tuple]:
    """Return edge-case rows (nulls, empty and very long texts, duplicate rows and ids) or an empty list."""
    return EDGE_CASE_DOCUMENTS if request.param == "odd" else []


@pytest.fixture
def odd_docs(spark, odd_rows) -> DataFrame:
    """Return ``odd_rows`` as a DataFrame with extra columns that collide with the operators' internal column names."""
    return with_clashing_columns(table(spark, odd_rows))
