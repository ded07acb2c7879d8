from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from liftline.models import binned
from liftline.models.components import materialize_training_rows
from liftline.operators import joins
from liftline.queries import catalog
from liftline.runtime import build_session
from liftline.sources import ranged
from liftline.sources.store import Store
from liftline.sources.tables import Tables
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def arrow_tables():
    return made_up.make_tables()


@pytest.fixture(scope="session")
def folder(arrow_tables, tmp_path_factory):
    """Write the synthetic tables to a temporary directory and return its path."""
    return made_up.write_tables(arrow_tables, tmp_path_factory.mktemp("made-up"))


@pytest.fixture(scope="session")
def tables(spark, folder):
    return Tables(spark, folder)


@pytest.fixture(scope="session")
def frames(arrow_tables):
    """Return the synthetic tables as pandas DataFrames."""
    return {name: table.to_pandas() for name, table in arrow_tables.items()}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that operators use their large-input code path."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def count_as_large(monkeypatch):
    """Return a function that forces the binned tree training used for large tables, with several blocks per task."""

    def force_binned_training():
        monkeypatch.setattr(binned, "MOST_ROWS_UNBINNED", 0)
        monkeypatch.setattr(binned, "ROWS_PER_BLOCK", 1024)

    return force_binned_training


@pytest.fixture(scope="session")
def coarse_rows(spark):
    """Return synthetic training rows with low-cardinality features ``a`` to ``d``, so each value gets its own bin."""
    rng, n = np.random.default_rng(5), 8000
    a, b, c, d = rng.integers(-3, 7, (4, n)) / 2
    visit_prob = 1 / (1 + np.exp(1 - a + b))
    t = rng.uniform(-1, 1, n)
    columns = {
        "a": a,
        "b": b,
        "c": c,
        "d": d,
        "chance": visit_prob,
        "visit": (rng.random(n) < visit_prob).astype(int),
    }
    columns |= {
        "treatment_residual": t,
        "outcome_residual": a * c * t + rng.normal(size=n),
    }
    return materialize_training_rows(
        spark.createDataFrame(pa.table({"unit_id": range(n), **columns})),
        list(columns),
        "unit_id",
        n,
    )


@pytest.fixture
def small_ranges(monkeypatch):
    """Shrink the ID ranges of stored tables so that the synthetic tables span several, and return the range width."""
    monkeypatch.setattr(ranged, "RANGE_BITS", 11)
    return 2**11


@pytest.fixture(scope="module")
def start_query(spark):
    """Run a query in the background. Small queries spend most of their time waiting, so concurrency saves minutes."""
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda name, *args: pool.submit(
        lambda: catalog()[name](spark, *args).toArrow()
    )
    pool.shutdown(cancel_futures=True)
