"""Fixtures for building document DataFrames."""

import pytest
from pyspark.sql.functions import lit

from footfall.llm import arrays
from footfall.plans.staging import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMA


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for two-partition document DataFrames with extra, conflicting columns."""

    def build_documents(rows):
        df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
        return materialize(
            df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        )

    return build_documents


@pytest.fixture(scope="package", autouse=True)
def small_slices():
    """Lower the slice size so that even small corpora are processed in many slices."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "SLICE_BYTES", 20_000)
        yield
