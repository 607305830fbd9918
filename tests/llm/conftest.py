import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpora


def _write_corpus(folder, n_rows=None):
    tables = {
        "documents": corpora.to_documents_table(corpora.make_edge_case_documents()),
        "pages": corpora.make_edge_case_pages(),
        "embeddings": corpora.make_edge_case_embeddings(),
    }
    for name, table in tables.items():
        pq.write_table(table.slice(0, n_rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def nothing(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("nothing"), 0)


@pytest.fixture(scope="session", params=["sample", "awkward", "nothing"])
def corpus(request):
    """Parametrize a test over the corpus directories on which results must be exact."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def with_clashes():
    return lambda df: df.withColumns(
        {name: lit(name) for name in corpora.CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def unruly(spark, with_clashes):
    """Dirty documents with ids 1 to 3: a duplicate row, an id with two texts, null ids and conflicting column names."""
    first_text = corpora.generate_text(1, 50)
    second_text = corpora.generate_text(2, 60)
    rows = [
        (1, first_text),
        (1, first_text),
        (2, "a"),
        (2, second_text),
        (3, first_text),
        (None, second_text),
        (None, None, None, None),
    ]
    return with_clashes(corpora.documents(spark, rows))
