from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore the original values afterwards."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
