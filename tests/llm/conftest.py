import pyarrow.parquet as pq
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    table = pq.read_table(f"{sample_folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def sample_quality(sample_folder) -> dict[int, int]:
    table = pq.read_table(f"{sample_folder}/labels.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["quality"]))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return made_up.with_conflicting_columns(
        made_up.documents(spark, made_up.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.documents(spark, [])
