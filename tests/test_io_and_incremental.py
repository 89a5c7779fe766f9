"""Round trips through written model input, committed snapshots, resumable per-hotel writes,
batch merges and streams, each compared with the plain batch result."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from staylens.operators.scope import active_ids
from staylens.operators.upsert import ReservationStateTable
from staylens.plans import baseline
from staylens.sources import read_sources
from staylens.sources.model_input_io import read_model_input_text, write_model_input_text
from tests.compare import norm
from tests.conftest import data_dir


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=lambda t: tuple(str(x) for x in t))


def fresh():
    return tempfile.mkdtemp(prefix="staylens-io-")


def test_model_input_text_round_trip(spark):
    mi = baseline.model_input(spark, data_dir("sf0.001"))
    path = os.path.join(fresh(), "mi")
    write_model_input_text(mi, path)
    back = read_model_input_text(spark, path)
    assert back.schema.simpleString() == mi.schema.simpleString()
    assert rows(back) == rows(mi)


def test_model_input_text_coerces_junk_and_checks_columns(spark):
    folder = fresh()
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        # Invented rows: a good row, then junk, NaN, infinity and a bad date.
        fh.write("hotel_id,stay_date,dba,own_price_selected,target_gross_rooms_pickup,comp_price_raw\n")
        fh.write('H1,2025-09-01,3,101.5,2,"{""a"":1.5}"\n')
        fh.write("H1,not-a-date,x,NaN,Infinity,\n")
    df = read_model_input_text(spark, folder)
    got = df.select("stay_date", "dba", "own_price_selected", "target_gross_rooms_pickup", "target_gross_bookings",
                    "comp_price_raw").orderBy(F.col("dba").asc_nulls_last()).collect()
    assert got[0]["dba"] == 3 and got[0]["comp_price_raw"] == {"a": 1.5} and got[0]["target_gross_bookings"] is None
    assert [got[1][c] for c in ("stay_date", "dba", "own_price_selected", "target_gross_rooms_pickup")] == [None] * 4
    bad = fresh()
    with open(os.path.join(bad, "a.csv"), "w") as fh:
        fh.write("hotel_id,stay_date\nH1,2025-09-01\n")
    with pytest.raises(ValueError):
        read_model_input_text(spark, bad)


def test_upsert_in_any_order_and_replayed_equals_latest_versions(spark):
    res = read_sources(spark, data_dir("sf0.001")).reservations
    parts = res.withColumn("_b", F.pmod(F.xxhash64(*res.columns), F.lit(5)))
    order = [3, 0, 4, 1, 2]
    random.Random(1).shuffle(order)
    table = ReservationStateTable(spark, fresh(), compact_after=3)
    for b in order + [order[0]]:
        table.merge(parts.filter(F.col("_b") == b).drop("_b"))
    assert rows(table.current()) == rows(baseline.latest_reservation_version(spark, data_dir("sf0.001")))


def test_sources_from_text_files_give_the_same_labels(spark):
    from staylens.operators import demand, scope
    from staylens.sources import sources_from_frames

    src = read_sources(spark, data_dir("sf0.001"))
    folder = fresh()
    frames = {}
    for name in ("hotels", "reservations", "rate_amounts", "ota_rates", "inventories"):
        getattr(src, name).write.option("header", "true").option("escape", '"').csv(f"{folder}/{name}")
        frames[name] = spark.read.option("header", "true").option("escape", '"').csv(f"{folder}/{name}")
    csv = sources_from_frames(frames)
    got = demand.demand_labels(csv.reservations, scope.active_ids(csv.hotels))
    assert rows(got) == rows(baseline.demand_labels(spark, data_dir("sf0.001")))


def test_per_hotel_writes_make_one_file_for_each_hotel(spark, tmp_path):
    from staylens.sources.sinks import write_table

    rows = spark.range(200).selectExpr("concat('H', id % 5) AS hotel_id", "id").repartition(16)
    path = write_table(rows, str(tmp_path / "panel"), partition_by=["hotel_id"])
    files = spark.read.parquet(path).selectExpr("hotel_id", "input_file_name() AS f").distinct()
    assert files.count() == 5
    assert spark.read.parquet(path).count() == 200


def test_text_output_keeps_spaces_around_values(spark, tmp_path):
    from staylens.sources.sinks import write_table

    path = write_table(spark.createDataFrame([(" H1 ", 1)], "hotel_id string, n int"), str(tmp_path / "text"), fmt="csv")
    assert spark.read.option("header", "true").csv(path).first()["hotel_id"] == " H1 "
