"""Shared fixtures for the test corpora."""

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.support import edge_case_benchmark, edge_case_documents, write_corpus
from tests.support import sample_data_dir

settings.register_profile(
    "busy machine", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("busy machine")


@pytest.fixture(scope="session")
def corpora(tmp_path_factory):
    return {
        "sample": sample_data_dir("sf0.001"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"),
            documents=edge_case_documents(),
            benchmark=edge_case_benchmark(),
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, corpora):
    """Parametrize a test over the corpus directories."""
    return corpora[request.param]
