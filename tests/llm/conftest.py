import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def documents(spark):
    """Builds documents from texts; ids count up, and an extra column has a name that the operators use inside."""
    def build(texts, sources=None):
        rows = [(i, t, (sources or {}).get(i, "web")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row", F.lit(1))
    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
