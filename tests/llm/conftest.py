import pytest

from linepulse.llm.pii import train_pii_model
from linepulse.llm.pii_examples import generate_synthetic_examples
from linepulse.scratch import get_scratch_dir


@pytest.fixture(scope="session")
def pii_model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


@pytest.fixture(autouse=True)
def checkpoints(spark):
    get_scratch_dir(spark)
