"""Shared fixtures: the Spark session and common test datasets."""

import pytest

from stallhouse.plans import build
from stallhouse.plans.raw_load import link_raw_layer
from stallhouse.storage.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import get_data_folder, start_session, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory):
    """Small Parquet source tables covering every kind of data quality issue."""
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


def _build_warehouse(spark, source_folder, warehouse_folder):
    warehouse = Warehouse(spark, str(warehouse_folder))
    link_raw_layer(warehouse, source_folder)
    build.build(warehouse)
    return warehouse


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_sources, tmp_path_factory):
    """A full warehouse built from the edge-case sources. Tests must not modify it."""
    return _build_warehouse(
        spark, odd_sources, tmp_path_factory.mktemp("odd_warehouse")
    )


@pytest.fixture(scope="session")
def shared_warehouse(spark, tmp_path_factory):
    """A full warehouse built from a shared dataset. Tests must not modify it."""
    return _build_warehouse(
        spark, get_data_folder("sf0.1"), tmp_path_factory.mktemp("shared_warehouse")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """A new, empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
