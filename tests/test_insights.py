"""Reports for revenue managers, with results worked out by hand."""

import shutil
from datetime import date, timedelta

import pytest

from staylens.operators import cleaning
from staylens.plans import baseline, interval
from tests.builders import hotel, inventory, quote, reservation, ts, write_tables

NIGHT = date(2025, 9, 1)  # a Monday


def test_a_competitor_called_own_keeps_its_own_series(spark):
    scaffold = spark.createDataFrame([("H1", NIGHT, 0)], "hotel_id string, stay_date date, lead_time int")
    own = spark.createDataFrame([("H1", NIGHT, 0, 100.0)], "hotel_id string, stay_date date, lead_time int, own_price double")
    theirs = spark.createDataFrame([("H1", NIGHT, 0, "own", 300.0)], "hotel_id string, stay_date date, lead_time int, token string, comp_price_raw double")
    tokens = spark.createDataFrame([("H1", "own")], "hotel_id string, token string")
    cleaned = cleaning.clean_series(scaffold, own, theirs, tokens)
    assert {(r.series == cleaning.OWN_SERIES, r.price) for r in cleaned.collect()} == {(True, 100.0), (False, 300.0)}


def test_revenue_counts_live_paid_nights_with_capacity(spark):
    other, late = NIGHT + timedelta(1), NIGHT + timedelta(40)
    folder = write_tables(spark, {
        "hotels": [hotel()], "inventories": [inventory(stay=NIGHT, qty=10), inventory(stay=other, qty=10), inventory(stay=late, qty=5)],
        "reservations": [
            reservation("A", stay=NIGHT, rooms=2, price=300.0), reservation("A", stay=NIGHT, rooms=2, price=300.0),
            reservation("B", stay=other, rooms=None, price=100.0), reservation("C", stay=other, price=0.0),
            reservation("D", stay=other, status="NoShow"), reservation("E", stay=other, status=None),
            reservation("F", stay=NIGHT + timedelta(2), price=999.0)]})
    found = {r.stay_month.month: tuple(r)[2:] for r in baseline.revenue_report(spark, folder).collect()}
    assert found == {9: (2, 20, 2, 400.0, 200.0, 20.0, 0.1), 10: (1, 5, 0, 0.0, None, 0.0, 0.0)}


def test_books_show_what_was_known_on_each_decision_date(spark):
    day = lambda lead, hour=12: ts(NIGHT - timedelta(lead), hour)
    folder = write_tables(spark, {
        "hotels": [hotel()], "inventories": [inventory(stay=NIGHT, qty=10)],
        "reservations": [
            reservation("A", stay=NIGHT, rooms=1, updated=day(30)), reservation("A", stay=NIGHT, rooms=3, updated=day(5)),
            reservation("A", stay=NIGHT, rooms=3, status="Canceled", updated=day(2)),
            reservation("B", stay=NIGHT, rooms=2, updated=day(1, 9)), reservation("B", stay=NIGHT, rooms=4, updated=day(1, 15)),
            reservation("C", stay=NIGHT, rooms=9, updated=day(-1)), reservation("D", stay=NIGHT, rooms=9, updated=None)]})
    found = {r.lead_time: (r.bookings_on_books, r.rooms_on_books, r.occupancy_on_books) for r in baseline.occupancy_asof(spark, folder).collect()}
    assert found == {7: (1, 1, 0.1), 6: (1, 1, 0.1), 5: (1, 3, 0.3), 4: (1, 3, 0.3), 3: (1, 3, 0.3), 2: (0, 0, 0.0), 1: (1, 4, 0.4), 0: (1, 4, 0.4)}


def test_each_unpriced_competitor_gets_its_first_reason(spark):
    before, after = ts(NIGHT - timedelta(20)), ts(NIGHT + timedelta(3))
    nights = [NIGHT + timedelta(i) for i in range(20)]
    folder = write_tables(spark, {
        "hotels": [hotel(competitors=["C-1", "gone", "free", "late", "rare", "good"])],
        "inventories": [inventory(stay=n) for n in nights],
        "ota_rates": [quote(80.0, before, hotel_id="c 1", stay=NIGHT), quote(0.0, before, hotel_id="free", stay=NIGHT),
                      quote(80.0, after, hotel_id="late", stay=NIGHT), quote(80.0, before, hotel_id="rare", stay=nights[-1])]
        + [quote(80.0, before, hotel_id="good", stay=n) for n in nights]})
    found = {r.competitor_id: (r.quotes, r.diagnosis, r.similar_id) for r in baseline.compset_gap_diagnosis(spark, folder).collect()}
    assert found == {"C-1": (0, "id_mismatch", "c 1"), "gone": (0, "never_quoted", None), "free": (1, "no_valid_quote", None),
                     "late": (1, "quoted_too_late", None), "rare": (1, "too_sparse", None)}
    summary = {r.coverage_reason: r.competitors for r in baseline.compset_reason_summary(spark, folder).collect()}
    assert summary["no_valid_quote_in_window_or_mapping_gap"] == len(found)


def test_jobs_open_only_the_tables_they_read(spark, tmp_path):
    folder = write_tables(spark, {"hotels": [hotel()], "inventories": [inventory()], "rate_amounts": [quote(90.0, ts(NIGHT))], "reservations": [reservation()]})
    for kept, job in [(("hotels", "reservations"), interval.cumulative_pickup), (("hotels", "inventories", "rate_amounts"), baseline.select_own_price),
                      (("hotels", "inventories", "reservations"), baseline.booking_pace_curve)]:
        some = tmp_path / job.__name__
        for name in kept:
            shutil.copytree(f"{folder}/{name}.parquet", some / f"{name}.parquet")
        assert job(spark, str(some)).count() > 0
