"""Shared corpus fixtures."""

import math

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import write_data_dir

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture
def corpus(table):
    """Return a factory that builds a three-partition documents DataFrame from tuples."""
    return lambda rows: table(DOCUMENTS_SCHEMA, rows).repartition(3)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (12, 0),
        (100, 1),
        (100, 1),
        (-5, 1),
        (77, 1),
    ]
    embeddings = [
        (0, [0.5, -0.25]),
        (20, [0.0, 0.0]),
        (40, None),
        (60, [math.nan, 1.0]),
        (-20, [-0.001, 0.999]),
        (1, [0.5, -0.25]),
        (2, [0.5, -0.25]),
        (3, [None, 1.0]),
        (4, [math.inf, 0.0]),
        (5, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS),
        "labels": (LABELS_SCHEMA, labels),
        "embeddings": (EMBEDDINGS_SCHEMA, embeddings),
    }
    return write_data_dir(tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
    }
    tables = {name: (schema, []) for name, schema in schemas.items()}
    return write_data_dir(tmp_path_factory.mktemp("empty-corpus"), tables)
