import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

# The expected SQL states ages and recency as of this day.
os.environ["STARWRIGHT_AS_OF"] = "2026-01-01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(root))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster-provided checkpoint folder.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session


@pytest.fixture()
def fresh_warehouse(spark, tmp_path):
    """Point the warehouse at a folder of this test only."""
    spark.conf.set("spark.starwright.warehouse.dir", str(tmp_path / "wh"))
    yield str(tmp_path / "wh")
    spark.conf.unset("spark.starwright.warehouse.dir")
