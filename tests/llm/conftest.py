import pytest
from tokenizers import Tokenizer

from spinledger.llm.vocabulary import read_definition
from spinledger.session import settings


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Path to a dataset of 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test with auto-broadcast on and off, to cover the shuffle joins used at scale."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_definition())
