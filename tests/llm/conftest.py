"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldbrief.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Corpus:
    """A corpus of about 1,000 documents with their labels, pages, vectors and benchmark."""
    return Corpus(spark, Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
