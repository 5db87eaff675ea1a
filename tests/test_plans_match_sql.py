"""Check that every plan with a SQL equivalent returns the same rows as that query."""

import pytest

from forecourt.cli import get_plans
from forecourt.plans.sql import list_sql_plans, get_plan_sql
from tests.support import assert_same_rows, run_sql

pytestmark = pytest.mark.together


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_equivalent_sql(spark, folders, name, tables):
    assert_same_rows(
        get_plans()[name](spark, folders[tables]),
        run_sql(folders[tables], get_plan_sql(name)),
    )
