"""Check that every plan with a SQL equivalent returns the same result as its SQL statement."""

import pytest

from orbitlake.cli import get_all_plans
from orbitlake.plans import sql
from orbitlake.series import SLICE_SETTING
from tests.comparing import assert_same_table, query_duckdb


def assert_plan_matches_sql(spark, name, data_dir):
    expected = query_duckdb(sql.build_statement(name), data_dir)
    assert expected.num_rows, "the data does not exercise this plan"
    assert_same_table(get_all_plans()[name](spark, str(data_dir)), expected)


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_sql_on_recorded_data(spark, data_root, name):
    assert_plan_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_sql_on_edge_cases_with_short_time_slices(
    spark, awkward_data, configure, name
):
    configure(SLICE_SETTING, 45)
    assert_plan_matches_sql(spark, name, awkward_data)
