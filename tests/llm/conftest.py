"""Fixtures for the tokenizer and a Spark session that uses very small Arrow batches."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from listinglake.llm.queries import PIECE_MODEL, load_piece_model
from tests.support import LARGE_SCALE_SETTINGS, create_isolated_session


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model()


@pytest.fixture(scope="session")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@pytest.fixture(scope="session")
def choppy_spark(spark):
    return create_isolated_session(
        spark,
        LARGE_SCALE_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    )
