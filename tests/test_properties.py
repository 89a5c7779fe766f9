"""Properties of the panels over the sample tables (nulls, repeats and odd rows included)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from staylens.operators import prices
from staylens.plans import baseline, interval
from staylens.plans.baseline import BaselineInputs
from tests.compare import norm
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_scaffold_has_eight_leads_per_stay(spark, folder):
    s = baseline.inventory_scaffold(spark, folder)
    per = s.groupBy("hotel_id", "stay_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("lead_time").alias("d"))
    assert per.filter("n != 8 OR d != 8").count() == 0


def test_net_never_exceeds_gross(spark, folder):
    lab = baseline.demand_labels(spark, folder)
    assert lab.filter("net_bookings > gross_bookings OR net_rooms_pickup > gross_rooms_pickup").count() == 0


def test_later_quote_never_changes_an_earlier_asof_price(spark, folder):
    b = BaselineInputs(spark, folder)
    base = prices.own_price_asof(b.src.rate_amounts, b.active, b.settings)
    probe = base.orderBy("hotel_id", "stay_date", "lead_time").first()
    late = spark.createDataFrame(
        [(10**9, probe["hotel_id"], 1, probe["stay_date"], datetime.combine(probe["decision_date"], datetime.min.time()).replace(hour=23),
          None, 1.0)], b.src.rate_amounts.schema)
    after = prices.own_price_asof(b.src.rate_amounts.unionByName(late), b.active, b.settings)
    key = ["hotel_id", "stay_date", "lead_time"]
    j = base.alias("a").join(after.alias("b"), key).filter(F.col("b.decision_date") < F.lit(probe["decision_date"]))
    assert j.filter(F.col("a.own_price") != F.col("b.own_price")).count() == 0
    changed = after.filter((F.col("hotel_id") == probe["hotel_id"]) & (F.col("stay_date") == probe["stay_date"])
                           & (F.col("decision_date") >= F.lit(probe["decision_date"])))
    assert {r["own_price"] for r in changed.collect()} == {1.0}


def test_panel_of_one_hotel_equals_its_slice_of_all_hotels(spark, folder):
    full = baseline.baseline_panel(spark, folder)
    hotel = full.groupBy("hotel_id").count().orderBy(F.desc("count"), "hotel_id").first()["hotel_id"]
    one = BaselineInputs(spark, folder, requested=[hotel]).parts().baseline_panel()

    def rows(df):
        return sorted(tuple(norm(x) for x in r) for r in df.collect())

    assert rows(one) == rows(full.filter(F.col("hotel_id") == hotel))


def test_cumulative_pickup_is_non_decreasing(spark, folder):
    from pyspark.sql import Window

    c = interval.cumulative_pickup(spark, folder)
    w = Window.partitionBy("hotel_id", "stay_date").orderBy("decision_date")
    c = c.withColumn("prev", F.lag("cumulative_rooms").over(w))
    assert c.filter("cumulative_rooms < prev").count() == 0


def test_pace_curve_and_cancel_share_bounds(spark, folder):
    pace = baseline.booking_pace_curve(spark, folder)
    panel = baseline.demand_price_panel(spark, folder)
    at7 = pace.filter("lead_time = 7").join(panel.filter("lead_time = 7"), ["hotel_id", "stay_date", "lead_time"])
    assert at7.filter("rooms_since_dba7 != gross_rooms_pickup").count() == 0
    share = baseline.cancellation_share_by_lead(spark, folder)
    assert share.filter("cancel_share < 0 OR cancel_share > 1").count() == 0


def test_approximate_sketches_are_within_bounds(spark, folder):
    approx = baseline.approx_distinct_reservations(spark, folder)
    from staylens.sources import read_sources

    r = read_sources(spark, folder).reservations
    exact = r.groupBy("hotel_id", F.trunc("stay_date", "month").alias("stay_month")).agg(
        F.countDistinct("reservation_id").alias("exact"))
    j = approx.join(exact, ["hotel_id", "stay_month"])
    assert j.count() == exact.count()
    assert j.filter(F.abs(F.col("reservations_approx") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    bounds = baseline.approx_price_clip_bounds(spark, folder)
    assert bounds.filter("lower_bound > upper_bound").count() == 0


def test_approximate_lead_quantiles_are_near_their_exact_ranks(spark, folder):
    from staylens.operators import demand

    b = BaselineInputs(spark, folder)
    s = b.settings
    v = demand.latest_versions(b.src.reservations.join(b.active, "hotel_id", "left_semi"))
    v = v.filter(F.col("booked_at").isNotNull() & F.col("stay_date").between(F.lit(s.stay_start), F.lit(s.stay_end)))
    leads = v.select("hotel_id", F.datediff("stay_date", F.to_date("booked_at")).alias("lead")).toPandas()
    approx = {r["hotel_id"]: r for r in baseline.approx_lead_time_quantiles(spark, folder).collect()}
    assert set(approx) == set(leads.hotel_id)
    for hotel, grp in leads.groupby("hotel_id"):
        values = sorted(grp.lead)
        n = len(values)
        row = approx[hotel]
        assert row["nights"] == n
        for q, col in ((0.5, "lead_p50"), (0.9, "lead_p90"), (0.99, "lead_p99")):
            target = q * (n - 1)
            ranks = [i for i, x in enumerate(values) if x == row[col]]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1e-9, (hotel, col)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_sorted_in_a_given_number_of_parts_after_the_shuffle(spark, folder):
    plan = plan_of(baseline.latest_reservation_version(spark, folder))
    assert "SortAggregate" in plan and "SortAggregate" not in plan.partition("Exchange")[2]
    assert "REPARTITION_BY_NUM" in plan


def test_price_series_meet_their_grid_without_a_join(spark, folder):
    parts = BaselineInputs(spark, folder).parts()
    plan = plan_of(parts.cleaned_competitors)
    assert "REPARTITION_BY_NUM" in plan and "Join [hotel_id#" in plan and ", series#" not in "".join(
        line for line in plan.splitlines() if "Join [" in line)
