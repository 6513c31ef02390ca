from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    """Return the directory of the 1,000-document sample dataset, which is large enough for training."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def table(corpus_dir):
    """Return a function that reads the given columns of a sample table as tuples."""
    return lambda name, *columns: list(
        zip(
            *pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
