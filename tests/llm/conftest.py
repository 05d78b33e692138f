import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def jvm_only(spark, monkeypatch):
    """Fail any Spark operation that starts a Python worker."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-allowed")
