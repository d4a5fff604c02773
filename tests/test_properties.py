"""Properties: exact quantiles, partition independence and plan shape."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.operators import cleaning
from kirana.operators.quantiles import exact_quantiles
from kirana.plans import sales_reports
from kirana.sources import tables as t


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-50, 50).map(float), st.none()), min_size=0, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).first()
    present = [v for v in values if v is not None]
    if not present:
        assert (got["q25"], got["q50"], got["q75"]) == (None, None, None)
        return
    want = np.percentile(present, [25, 50, 75])
    assert [got["q25"], got["q50"], got["q75"]] == pytest.approx(list(want))


def test_cleaning_does_not_depend_on_partitioning(spark, small_dir):
    listings = t.listings(spark, small_dir)
    medians = cleaning.column_medians(listings, cleaning.IMPUTED_NUMERIC)
    one = cleaning.clean_listings(listings.repartition(1), medians=medians)
    many = cleaning.clean_listings(listings.repartition(7, "title"), medians=medians)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["orders_with_status", "customer_lifetime_value",
                                  "product_net_revenue", "reconcile_order_totals",
                                  "headline_figures", "tier_breakdown", "status_share"])
def test_reports_stay_in_the_jvm(spark, small_dir, capsys, name):
    plan = _plan(getattr(sales_reports, name)(spark, small_dir), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_bounds_reach_the_scan(spark, small_dir, capsys):
    plan = _plan(sales_reports.customers_joined_in_year(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in plan
    assert "LessThan(join_date,2025-01-01)" in plan
    plan = _plan(sales_reports.active_orders_between(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in plan


def test_first_row_per_key_is_one_aggregate_not_a_window(spark, small_dir, capsys):
    listings = t.listings(spark, small_dir)
    plan = _plan(cleaning.keep_first_by_key(listings), capsys)
    assert "Window" not in plan and "partial_min" in plan
