"""Shared fixtures for the sample corpus and models."""

import pyarrow.parquet as pq
import pytest

from nightrate.llm.frames import BROADCAST_SETTING
from nightrate.llm.pii import fit_span_model
from nightrate.llm.pii_examples import generate_synthetic_examples
from nightrate.session import default_settings


@pytest.fixture(scope="session")
def sample_texts(sample):
    return (
        pq.read_table(sample.path / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def sample_quality(sample):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(sample.path / "labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasting so that every lookup uses the code path for large tables."""
    with default_settings(spark, {BROADCAST_SETTING: "-1"}):
        yield
