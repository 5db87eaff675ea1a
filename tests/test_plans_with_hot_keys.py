"""Check that plan results stay correct with hot key handling forced on and broadcast joins disabled."""

import pytest

from forecourt.cli import get_plans
from forecourt.operators import skew
from forecourt.session import setting
from forecourt.sources.tables import Tables
from tests.awkward import HOT_ID
from tests.support import select
from tests.test_lookalikes import assert_within_approximation_factor
from tests.test_sketches import assert_close_areas

pytestmark = pytest.mark.together


@pytest.fixture(scope="module", autouse=True)
def limits_of_a_large_cluster(spark):
    with pytest.MonkeyPatch.context() as patch, setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(skew, "MIN_ROWS_PER_SALT", 2)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        patch.setattr("forecourt.operators.sketches.MAX_BROADCAST_GROUPS", 0)
        yield


@pytest.mark.parametrize(
    "name", ["past_leads", "past_sales", "new_leads", "new_sales", "outside_scores"]
)
def test_hot_customer_id_is_detected_in_every_table(spark, awkward, name):
    assert (
        HOT_ID
        in skew.HotKeys.find(Tables(spark, awkward).read(name), "customer_id").ways
    )


def test_lookalikes_stay_within_approximation_factor(spark, awkward):
    assert_within_approximation_factor(
        get_plans()["lookalike_buyers"](spark, awkward), awkward, 1.5
    )


def test_approx_auc_stays_within_tolerance(spark, awkward):
    estimated = get_plans()["approx_curve_areas"](spark, awkward).toArrow()
    assert_close_areas(estimated, select(awkward, "FROM areas"))
