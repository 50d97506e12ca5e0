import os
from pathlib import Path

import pytest

from monthmill import Warehouse, start_session
from monthmill.tables.writers import replace_table
from tests.awkward_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # DST skips midnight in this time zone each March; results must not depend on the zone.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def sales(spark, warehouse):
    """Register a source table spanning four months, with a non-numeric amount in February."""
    sales_df = spark.sql("""
        SELECT id, customer, CAST(sold_at AS TIMESTAMP_NTZ) AS sold_at, amount
        FROM VALUES
            (1, 1, '2024-11-01 00:00:00', '10'),
            (2, 2, '2024-11-30 23:59:59.999999', '20'),
            (3, 1, '2024-12-01 00:00:00', '30'),
            (4, 1, '2025-01-15 12:00:00', '40'),
            (5, 1, '2025-01-16 12:00:00', NULL),
            (6, 3, '2025-02-01 00:00:00', 'n/a')
            AS sales(id, customer, sold_at, amount)
    """)
    return replace_table(warehouse.table("sales", partition_by=()), sales_df)
