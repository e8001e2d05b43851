from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricelake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.shuffle.spill.numElementsForceSpillThreshold", "5000")  # as sorts of large tables do
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-ckpt-"))
    yield session


@pytest.fixture()
def workdir(tmp_path) -> Path:
    return tmp_path


@pytest.fixture()
def lake(tmp_path):
    from pricelake.lake import Lake

    tag = uuid.uuid4().hex[:8]
    return Lake(root=str(tmp_path / "lake"), database=f"pricelake_test_{tag}")


@pytest.fixture(scope="session")
def test_data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def write_csv(path: Path, header: str, lines: list[str]) -> Path:
    """Write a vendor-style CSV file: header line, then the given lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return path


TICK_HEADER = "<TICKER>,<PER>,<DATE>,<TIME>,<LAST>,<VOL>"
CANDLE_HEADER = "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>"

# Invented ticks: leading zeros, an exact repeat that must survive, midnight,
# and a quote in the code.
TICK_LINES = [
    "AAA,0,20180130,090000,100.5,2",
    "AAA,0,20180130,090000,100.5,2",
    "AAA,0,20180130,235959,101,1",
    "AAA,0,20180131,000000,101.25,3",
    "O'X,0,20180130,100000,7,5",
]

# Invented candles: unsorted, an overnight gap, a time without seconds, an
# unchanged bar and a one-row asset whose code looks numeric.
CANDLE_LINES = [
    "AAA,60,20180130,11:00:00,101,104,100,103,15",
    "AAA,60,20180130,10:00:00,100,102,99,101,10",
    "AAA,60,20180130,12:00:00,103,105,101,102,12",
    "AAA,60,20180131,10:00:00,102,108,102,107,20",
    "AAA,60,20180131,11:00,107,109,105,106,18",
    "BBB,60,20180130,10:00:00,50,51,49,50.5,100",
    "BBB,60,20180130,11:00:00,50,51,49,50.5,100",
    "BBB,60,20180131,10:00:00,50.5,53,50,52,80",
    "BBB,60,20180131,11:00:00,52,52.5,51,51.5,90",
    "0700,60,20180130,10:00:00,10,10,10,10,1",
]
