import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a small documents table from texts, numbered from 0, or from (doc_id, text, lang, source) rows."""
    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENT)

    return make
