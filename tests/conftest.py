"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from shoptrail.operators import skew
from shoptrail.session import build_session
from tests.hostile_shop import write_edge_case_shop
from tests.support import make_action, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shoptrail-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def busy_from(monkeypatch):
    """Return a function that lowers the hot-key threshold to a given row count."""

    def set_threshold(min_rows):
        monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
        monkeypatch.setattr(skew, "NEVER_BUSY_BELOW", min_rows)
        monkeypatch.setattr(skew, "ALWAYS_BUSY_FROM", min_rows)

    return set_threshold


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def hostile_shop(hostile_tables, busy_from):
    """The edge-case dataset, with its larger sessions and users treated as hot keys."""
    busy_from(12)
    return hostile_tables


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    """Twelve actions: users 1 and 2 are at the age bounds, 3 is too old and 9 is unknown."""
    columns = (
        "user_id",
        "session_id",
        "page_id",
        "click_category_id",
        "click_product_id",
        "order_category_ids",
        "pay_category_ids",
        "city_id",
    )
    rows = [
        ("1", "s1", 1, 1, 1, None, None, 1),
        ("1", "s1", 2, 1, 3, None, None, 1),
        ("1", "s1", 9, -1, -1, None, None, 1),
        ("1", "s1", 3, -1, -1, "1,2,2", None, 1),
        ("2", "s2", 1, 2, 1, None, None, 2),
        ("2", "s2", 2, 2, 2, "3", None, 2),
        ("2", "s2", 3, -1, -1, None, "2,3,", 2),
        ("2", "s2", 1, -1, -1, None, None, 2),
        ("3", "s3", 1, 3, 1, None, None, 1),
        ("3", "s3", 2, 3, 1, None, None, 1),
        ("9", "s4", 1, 3, 4, None, None, 3),
        ("9", "s4", 2, 3, 5, None, None, 3),
    ]
    return write_shop(
        tmp_path_factory.mktemp("tiny"),
        user_visit_action=[
            make_action(second, **dict(zip(columns, row)))
            for second, row in enumerate(rows)
        ],
        user_info=[
            {"user_id": user_id, "age": age}
            for user_id, age in [(1, 20), (2, 50), (3, 51)]
        ],
        product_info=list(enumerate(["pen", "ink", "pen", "cup", "mug"], start=1)),
        city_info=[(1, "港城", "北区"), (2, "山城", "北区"), (3, "湖城", "北区")],
    )
