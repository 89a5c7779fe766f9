"""Hand-computed cases for the panel operators, on rows the tests build."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from staylens.functions.settings import competitor_entries
from staylens.functions.text import sanitize_token
from staylens.plans import baseline, interval
from tests.builders import S, days, hotel, inventory, quote, reservation, ts, write_tables


def rows_by_lead(df, value):
    return {r["lead_time"]: r[value] for r in df.collect()}


def test_null_update_stamp_is_the_newest_version(spark):
    folder = write_tables(spark, {"hotels": [hotel()], "reservations": [
        reservation(rooms=1, updated=ts(S - days(5))),
        reservation(rooms=2, updated=None),
        reservation(rooms=3, updated=ts(S - days(1))),
        reservation(rooms=3, updated=ts(S - days(1))),  # an exact repeat collapses
    ]})
    out = baseline.latest_reservation_version(spark, folder).collect()
    assert len(out) == 1 and out[0]["number_of_rooms"] == 2


def test_tie_on_stamp_is_broken_by_later_columns(spark):
    same = ts(S - days(2))
    folder = write_tables(spark, {"reservations": [
        reservation(rooms=1, price=50.0, updated=same),
        reservation(rooms=None, price=80.0, updated=same),
        reservation(rooms=1, price=90.0, updated=same),
    ]})
    out = baseline.latest_reservation_version(spark, folder).collect()
    assert (out[0]["number_of_rooms"], out[0]["price"]) == (1, 90.0)


def four_rows():
    b = ts(S - days(2))
    return [
        reservation("R1", rooms=2, booked=b),
        reservation("R2", rooms=1, booked=b, canceled=b, status="Canceled"),
        reservation("R3", rooms=1, booked=b, status=None),
        reservation("R4", rooms=5, booked=b, price=0.0),
    ]


def test_gross_and_net_labels(spark):
    folder = write_tables(spark, {"hotels": [hotel()], "reservations": four_rows()})
    r = baseline.demand_labels(spark, folder).collect()
    assert len(r) == 1
    assert (r[0]["gross_bookings"], r[0]["gross_rooms_pickup"]) == (3, 4)
    assert (r[0]["net_bookings"], r[0]["net_rooms_pickup"]) == (1, 2)
    assert r[0]["lead_time"] == 2


def test_live_demand_ignores_price_and_null_status(spark):
    folder = write_tables(spark, {"hotels": [hotel()], "reservations": four_rows()})
    r = interval.live_demand_daily(spark, folder).collect()
    assert (r[0]["gross_bookings"], r[0]["rooms_pickup"]) == (2, 7)


def test_inactive_and_oddly_spelled_statuses(spark):
    hotels = [hotel("H1", "ACTIVE"), hotel("H2", " active"), hotel("H3", None), hotel("H4", "Active"),
              hotel("H5", "churned")]
    folder = write_tables(spark, {"hotels": hotels})
    ids = sorted(r[0] for r in baseline.active_hotels(spark, folder).collect())
    assert ids == ["H1", "H4"]
    scope = sorted(r[0] for r in baseline.hotel_scope(spark, folder, ["H4", "H4", "H2"]).collect())
    assert scope == ["H4"]
    assert sorted(r[0] for r in baseline.hotel_scope(spark, folder, ["nope"]).collect()) == ["H1", "H4"]


def test_no_active_hotel_fails(spark):
    folder = write_tables(spark, {"hotels": [hotel("H1", "inactive")]})
    with pytest.raises(ValueError):
        baseline.active_hotels(spark, folder)


def test_interval_prices_take_min_own_and_mean_competitor(spark):
    quotes = [quote(100.0, ts(S - days(10)), ts(S - days(5))), quote(90.0, ts(S - days(5)), None),
              quote(50.0, ts(S - days(1)), ts(S - days(3)))]
    comp = [dict(q, hotel_id="C1") for q in quotes]
    folder = write_tables(spark, {"hotels": [hotel(competitors=["C1"])], "rate_amounts": quotes, "ota_rates": comp})
    own = rows_by_lead(interval.own_price_intervals(spark, folder), "own_price")
    assert own == {7: 100.0, 6: 100.0, 5: 90.0, 4: 90.0, 3: 90.0, 2: 90.0, 1: 90.0, 0: 90.0}
    cp = rows_by_lead(interval.competitor_price_intervals(spark, folder), "comp_price")
    assert cp == {7: 100.0, 6: 100.0, 5: 95.0, 4: 90.0, 3: 90.0, 2: 90.0, 1: 90.0, 0: 90.0}


def test_asof_own_price_uses_latest_daily_best_rate(spark):
    quotes = [quote(120.0, ts(S - days(5), 8)), quote(100.0, ts(S - days(5), 18)), quote(130.0, ts(S - days(2))),
              quote(80.0, ts(S + days(1)))]
    folder = write_tables(spark, {"hotels": [hotel()], "rate_amounts": quotes})
    got = rows_by_lead(baseline.own_price_asof(spark, folder), "own_price")
    assert got == {5: 100.0, 4: 100.0, 3: 100.0, 2: 130.0, 1: 130.0, 0: 130.0}


def test_forward_fill_drop_and_clip(spark):
    stays = [S + days(i) for i in range(4)]
    inv = [inventory(stay=s) for s in stays]
    own = [quote(p, ts(s - days(8)), stay=s) for s, p in zip(stays, [None, 100.0, None, 120.0]) if p]
    folder = write_tables(spark, {"hotels": [hotel(competitors=["C1"])], "inventories": inv, "rate_amounts": own})
    filled = baseline.forward_fill_prices(spark, folder).filter("series = 'own' AND lead_time = 0")
    got = [r["price_filled"] for r in filled.orderBy("stay_date").collect()]
    assert got == [None, 100.0, 100.0, 120.0]
    dropped = baseline.drop_sparse_competitors(spark, folder).collect()
    assert [(r["token"], r["dropped"], r["missing_pct"]) for r in dropped] == [("c1", True, 100.0)]


def test_sparse_limit_keeps_exactly_half(spark):
    stays = [S + days(i) for i in range(8)]
    inv = [inventory(stay=s) for s in stays]
    # C1 quotes only on stays 4..7 (half of the rows missing at every lead); C2 only on 5..7.
    comp = [quote(100.0, ts(s - days(9)), stay=s, hotel_id="C1") for s in stays[4:]]
    comp += [quote(100.0, ts(s - days(9)), stay=s, hotel_id="C2") for s in stays[5:]]
    folder = write_tables(spark, {"hotels": [hotel(competitors=["C1", "C2"])], "inventories": inv, "ota_rates": comp})
    got = {r["token"]: (r["missing_pct"], r["dropped"]) for r in baseline.drop_sparse_competitors(spark, folder).collect()}
    assert got == {"c1": (50.0, False), "c2": (62.5, True)}


def test_percentile_clip_keeps_missing_values(spark):
    df = spark.createDataFrame([(x,) for x in [100.0, 110.0, 120.0, 130.0, 1000.0, None]], "p double")
    b = df.agg(F.percentile("p", F.array(F.lit(0.01), F.lit(0.99))).alias("b")).first()["b"]
    assert [round(x, 6) for x in b] == [100.4, 965.2]


def test_settings_parsing_and_tokens(spark):
    docs = [
        ('{"competitors":[{"hotel_id":"","name":"B"},{"hotel_id":"A"},"x",{"hotel_id":"A"}]}',),
        ('{"competitors":[{"hotel_id":0,"name":false},{"hotel_id":null,"name":"Ghost  Inn!"},{"name":"***"}]}',),
        ('[{"hotel_id":"A"}]',), ('{"competitors": [',), ("   ",), (None,), ("{}",),
    ]
    df = spark.createDataFrame(docs, "s string")
    got = [r[0] for r in df.select(competitor_entries(F.col("s"))).collect()]
    assert got[0] == ["B", "A", "A"] and got[1] == ["Ghost  Inn!", "***"] and all(g == [] for g in got[2:])
    toks = spark.createDataFrame([("Ghost  Inn!",), ("***",), ("C-000-0017",), ("Ünïcode",)], "c string")
    assert [r[0] for r in toks.select(sanitize_token(F.col("c"))).collect()] == ["ghost_inn", "unknown", "c_000_0017", "n_code"]


def test_calendar_features(spark):
    from staylens.functions.calendar import calendar_columns

    df = spark.createDataFrame([(date(2025, 12, 29),)], "d date")
    r = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]).first()
    assert (r["stay_dow"], r["stay_month"]) == (0, 12)
    assert abs(r["sin_woy"] - 0.118273) < 1e-6  # ISO week 1 of 2026: sin(2*pi/53)


def test_competitor_token_collision_takes_smallest_id(spark):
    comp = [quote(110.0, ts(S - days(9)), hotel_id="C-1"), quote(90.0, ts(S - days(9)), hotel_id="c 1")]
    folder = write_tables(spark, {"hotels": [hotel(competitors=["c 1", "C-1"])], "ota_rates": comp})
    got = {r["lead_time"]: r["comp_price_raw"] for r in baseline.competitor_price_asof(spark, folder).collect()}
    assert set(got.values()) == {110.0}  # "C-1" sorts before "c 1"


def test_competitor_pivot_has_a_pair_of_columns_for_each_place(spark):
    comp = [quote(110.0, ts(S - days(9)), hotel_id="C-1"), quote(95.0, ts(S - days(3)), hotel_id="Ghost Inn")]
    hotels = [hotel(competitors=["C-1", "Ghost Inn"]), hotel("H2", competitors=["Ghost Inn"])]
    wide = baseline.competitor_pivot(spark, write_tables(spark, {"hotels": hotels, "ota_rates": comp}))
    assert wide.columns[4:] == ["competitor_1", "comp_price_1", "competitor_2", "comp_price_2"]
    got = {(r["hotel_id"], r["lead_time"]): tuple(r)[4:] for r in wide.collect()}
    assert got["H1", 7] == ("c_1", 110.0, "ghost_inn", None) and got["H1", 3] == ("c_1", 110.0, "ghost_inn", 95.0)
    assert got["H2", 3] == ("ghost_inn", 95.0, None, None) and len(got) == 8 + 4


def test_failing_rows_are_quarantined_and_valid_ones_pass_on(spark, tmp_path):
    from staylens.operators import validation
    from staylens.sources import read_sources

    tables = {"hotels": [hotel()], "reservations": [reservation(), reservation("R2", booked=None), reservation("R2", booked=None)],
              "rate_amounts": [quote(0.0, ts(S)), quote(5.0, ts(S))], "inventories": [inventory(active=False)]}
    src, root = read_sources(spark, write_tables(spark, tables)), str(tmp_path / "checked")
    counts = {(r.table_name, r.reason): r.rows for r in validation.write_checked(src, root).collect()}
    assert counts == {("reservations", "valid"): 1, ("reservations", "no_booked_at"): 2, ("rate_amounts", "non_positive_price"): 1,
                      ("rate_amounts", "valid"): 1, ("inventories", "inactive"): 1}
    valid = validation.valid_sources(src, root)
    assert [r.reservation_id for r in valid.reservations.collect()] == ["R1"] and valid.inventories.count() == 0
    assert valid.rate_amounts.columns == src.rate_amounts.columns and valid.hotels.count() == 1
    assert [(r.table_name, r.reason, r.price) for r in validation.quarantined(spark, root, "rate_amounts").collect()] == [("rate_amounts", "non_positive_price", 0.0)]
