from __future__ import annotations

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from quejario.session import settings
from tests.comparing import to_tuples


@pytest.fixture(autouse=True)
def few_partitions_and_small_batches(request: pytest.FixtureRequest) -> Iterator[None]:
    """Use small Arrow batches so that groups cross batch boundaries, as they do on real data."""
    if "spark" not in request.fixturenames:
        yield
        return
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(request.getfixturevalue("spark"), conf):
        yield


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(to_tuples(table))
