"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from yearlens.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="yearlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="yearlens-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def write_line_tables(folder: str, incident_files: dict[str, list[str]],
                      attendance_files: dict[str, list[str]]) -> str:
    """Write two line tables (file_name, line_no, line) into ``folder`` and return it."""
    for name, files in (("incident_lines", incident_files), ("attendance_lines", attendance_files)):
        rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
        table = pa.table({
            "file_name": pa.array([r[0] for r in rows], pa.string()),
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows], pa.string()),
        })
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def line_tables(tmp_path):
    """Factory writing hand-made line tables into a fresh folder."""
    counter = iter(range(1_000_000))

    def make(incidents: dict[str, list[str]], attendance: dict[str, list[str]]) -> str:
        folder = tmp_path / f"tables{next(counter)}"
        folder.mkdir()
        return write_line_tables(str(folder), incidents, attendance)
    return make
