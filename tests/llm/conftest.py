import os
from pathlib import Path

import pytest

from cupel.llm.recipe import TOKENIZER_FILE
from tests.support import create_large_data_session


@pytest.fixture(scope="session")
def large(spark):
    return create_large_data_session(spark, **{"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
