"""Fixtures for the corpus tests."""

import pytest

from pentaframe.llm.piece_model import PieceModel, load_piece_model
from tests.llm.corpora import BENCHMARK_ITEMS, make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Create an input directory with a small corpus of edge-case texts."""
    labels = {107: 0, 109: 0, 110: 1, 115: 1, 116: 1, 112: 0, 100: None}
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_edge_case_corpus(),
        BENCHMARK_ITEMS,
        labels,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample and edge-case corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return load_piece_model()
