from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdover.operators.slicing import SLICE_ROWS_SETTING
from holdover.session import temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a deliberately non-UTC SparkSession, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that any key with more than a few rows is treated as a hot key."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "7"}):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
