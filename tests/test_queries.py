"""End-to-end tests for every built-in query on dirty data, sample data and empty tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlog.plans.joins import BROADCAST_SETTING
from hearthlog.plans.slices import SLICE_SETTING
from hearthlog.queries.index import all_queries
from hearthlog.streaming.replay import WAVES_SETTING
from tests.brute_force import BruteForce
from tests.brute_force.basics import table_to_rows
from tests.builders import run_concurrently
from tests.compare import assert_same_rows
from tests.odd_fleet import TABLE_SCHEMAS, write_capture

QUERIES = all_queries()
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)


def run_selected_queries(request, test_func, spark, folder, settings):
    """Run the queries selected for ``test_func`` concurrently, each in its own Spark session."""

    def run_query(name):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, folder).toArrow()

    return run_concurrently(
        run_query,
        [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        ],
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_capture):
    settings = {WAVES_SETTING: "3", SLICE_SETTING: "1000", BROADCAST_SETTING: "0"}
    return run_selected_queries(
        request, test_matches_brute_force_on_dirty_data, spark, odd_capture, settings
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(BruteForce, name)]
)
def test_matches_brute_force_on_dirty_data(name, odd_results, expected):
    result = odd_results[name].result()
    expected_rows = (
        expected.watched(table_to_rows(result))
        if name == "watch_feeds"
        else getattr(expected, name)
    )
    assert expected_rows
    assert_same_rows(result, expected_rows)


@pytest.fixture(scope="module")
def database(samples):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(
                str(samples / "sf0.01" / f"{table}.parquet")
            ).create(table)
        yield connection


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    folder = write_capture(tmp_path_factory.mktemp("empty"), {})
    return run_selected_queries(
        request,
        test_keeps_its_columns_on_empty_tables,
        spark,
        folder,
        {WAVES_SETTING: "1"},
    )


@pytest.mark.parametrize("name", QUERIES)
def test_keeps_its_columns_on_empty_tables(name, empty_results):
    expected_row_counts = {"event_counts": 1, "session_gap_sensitivity": 5}
    assert empty_results[name].result().num_rows == expected_row_counts.get(name, 0)
    schema = from_arrow_schema(empty_results[name].result().schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == EXPECTED_COLUMNS[name]
    )
