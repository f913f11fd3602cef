from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from daybook.llm.tokenizer import DEFAULT_FILE, FOLDER_VARIABLE
from tests.conftest import get_folder_from_env


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return get_folder_from_env(FOLDER_VARIABLE, "the tokenizer files")


@pytest.fixture(scope="session", params=[DEFAULT_FILE, "byte_bpe_50k.json"])
def tokenizer_path(request, tokenizer_folder) -> str:
    return os.path.join(tokenizer_folder, request.param)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def default_tokenizer(tokenizer_folder) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_folder, DEFAULT_FILE))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE shuffle partition coalescing to mimic the partitioning of a large input."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
