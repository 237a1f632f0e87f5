from __future__ import annotations

import os
import tempfile

import pytest

from bucketry.session import build_session


def data_dir(name: str) -> str:
    """A folder of the shared test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bucketry-tests-")
    session = build_session(
        "local[8]",
        "bucketry-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": scratch,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session
    session.stop()


def rows(df, columns=None) -> list[tuple]:
    """Collected rows as tuples, in a stable order."""
    cols = columns or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)
