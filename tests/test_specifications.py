"""Compare each plan that can be expressed in SQL with its reference query."""

from importlib.resources import files

import pytest

from playtide.plans import all_plans, load_reference_sql
from tests.support import assert_same_rows, run_sql

PLANS = all_plans()
PLANS_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in (files("playtide.plans") / "sql").iterdir()
    if file.name[0] != "_"
)


@pytest.fixture(scope="module")
def plan_results(spark, awkward_dir, run_ahead):
    return run_ahead(
        "plan_results",
        lambda name: PLANS[name](spark.newSession(), awkward_dir).toArrow(),
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(plan_results, awkward_dir, name):
    expected = run_sql(awkward_dir, load_reference_sql(name))
    result = plan_results[name].result()
    assert result.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
