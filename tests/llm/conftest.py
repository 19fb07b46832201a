import pytest

from tests.llm.corpora import make_docs_df, make_edge_case_rows


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd):
    return make_docs_df(spark, odd)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs_df(spark, [])


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")
