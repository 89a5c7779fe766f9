"""Panels refreshed night by night against full rebuilds, and hotel text tables read back."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F
from staylens.plans import interval
from tests.builders import S, days, hotel, inventory, quote, reservation, ts, write_tables
from tests.compare import norm

SINCE = datetime(2025, 9, 10)


def _tables():
    late, other = ts(date(2025, 9, 12)), S + days(1)
    return {
        "hotels": [hotel(competitors=["C-1", "c 1", "C-2"]), hotel("H2", competitors=["C-1"]), hotel("H3")],
        "reservations": [
            reservation("R1", updated=ts(date(2025, 9, 1)), booked=ts(date(2025, 9, 11))), reservation("R1", booked=ts(date(2025, 9, 11)), canceled=late, status="Canceled", updated=late),
            reservation("R2", stay=other, updated=ts(date(2025, 9, 1)), booked=ts(date(2025, 9, 12))), reservation("R3", hotel_id="H2", updated=ts(date(2025, 9, 1))),
            reservation("R4", hotel_id="H2", stay=other, updated=None), reservation("R5", hotel_id="H3", updated=ts(date(2025, 9, 1)))],
        "rate_amounts": [quote(90.0, ts(date(2025, 9, 1)), stay=other), quote(80.0, late, stay=other), quote(70.0, ts(date(2025, 9, 1)), hotel_id="H3")],
        "ota_rates": [quote(100.0, late, hotel_id="C-1"), quote(50.0, ts(date(2025, 9, 1)), hotel_id="c 1", stay=other), quote(60.0, ts(date(2025, 9, 1)), hotel_id="C-1", stay=other)],
        "inventories": [inventory(), inventory(hotel_id="H3")],
    }


def _rows(df):
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def test_hotel_tables_have_their_own_competitor_columns(spark, tmp_path):
    folder, out = write_tables(spark, _tables()), str(tmp_path / "out")
    for _ in range(2):  # a second run replaces the first
        found = interval.interval_panel_export(spark, folder, out)
    panel = interval.IntervalInputs(spark, folder).parts().panel()
    assert found.count() == panel.count() > 0
    keys = {r.hotel_id: set(r.comp_rates) for r in found.collect()}
    assert keys == {"H1": {"comp_rate_c_1", "comp_rate_c_1__2"}, "H2": {"comp_rate_c_1"}, "H3": set()}
    row = found.where((F.col("hotel_id") == "H1") & (F.col("stay_date") == F.lit(S + days(1))) & (F.col("lead_time") == 0)).first()
    assert row.comp_rates == {"comp_rate_c_1": 60.0, "comp_rate_c_1__2": 50.0} and row.own_price == 80.0
    texts = [os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.endswith(".txt") and "hotel_id=H1" in d]
    first = open(max(texts, key=os.path.getmtime)).readline()
    assert first.startswith("hotel_id,stay_date,decision_date,lead_time,") and ",comp_rate_c_1,comp_rate_c_1__2,comp_count_available," in first
