"""Test that every job with a SQL definition matches its rows, columns and types exactly."""

from __future__ import annotations

import pyarrow as pa
import pytest

from retailflow.definitions import list_sql_names, render_sql
from retailflow.jobs import JOBS
from retailflow.operators.running import UNSLICED_ROWS_SETTING
from tests.overlap import started_together
from tests.shops import assert_same_rows, run_duckdb

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if name in list_sql_names()]

# Run the edge-case dataset like a large one (sliced, no broadcast joins) in a zone far from UTC.
EDGE_CASE_SETTINGS = {
    UNSLICED_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def shop_results(request, spark, data_dir, awkward_shop, empty_shop):
    """Yield a dataset folder and futures for the selected jobs running on it."""
    folders = {
        "sample": str(data_dir / "sf0.001"),
        "awkward": awkward_shop,
        "empty": empty_shop,
    }
    folder = folders[request.param]
    settings = EDGE_CASE_SETTINGS if request.param == "awkward" else {}

    def run_job(name: str) -> pa.Table:
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        return JOBS[name](session, folder).toArrow()

    with started_together(request, run_job) as futures:
        yield folder, futures


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(shop_results, name):
    folder, futures = shop_results
    actual = futures[name].result()
    expected = run_duckdb(folder, render_sql(name))
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
