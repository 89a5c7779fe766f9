"""Small source tables built by the tests themselves (invented rows), written as Parquet."""

from __future__ import annotations

import json
import tempfile
from datetime import date, datetime, timedelta

from staylens.sources.tables import TABLE_SCHEMAS

S = date(2025, 9, 15)  # a stay date inside the default window


def ts(d: date, hour: int = 12) -> datetime:
    return datetime(d.year, d.month, d.day, hour)


def days(n: int) -> timedelta:
    return timedelta(days=n)


def hotel(gid="H1", status="active", competitors=None, settings=None):
    if settings is None:
        settings = json.dumps({"competitors": [{"hotel_id": c} for c in (competitors or [])]})
    return {"global_id": gid, "status": status, "hotel_settings": settings}


_DEFAULT = object()


def reservation(rid="R1", stay=S, booked=_DEFAULT, rooms=1, price=100.0, canceled=None, status="Confirmed",
                updated=_DEFAULT, hotel_id="H1"):
    booked = ts(stay - days(3)) if booked is _DEFAULT else booked
    return {"hotel_id": hotel_id, "reservation_id": rid, "stay_date": stay, "booked_at": booked,
            "number_of_rooms": rooms, "price": price, "canceled_at": canceled, "status_code": status,
            "pms_updated_at": ts(stay - days(3), 13) if updated is _DEFAULT else updated}


def quote(price, created, updated=None, stay=S, hotel_id="H1", qid=None, room_type=1):
    return {"id": qid, "hotel_id": hotel_id, "room_type_id": room_type, "stay_date": stay, "created_at": created,
            "updated_at": updated, "price": price, "room_category": "standard", "channel": "web"}


def inventory(stay=S, qty=10, sold=4, hotel_id="H1", active=True, qid=None, room_type=1):
    return {"id": qid, "hotel_id": hotel_id, "room_type_id": room_type, "stay_date": stay, "is_active": active,
            "total_qty": qty, "definitive_sold": sold, "definitive_availability": None if qty is None else qty - (sold or 0),
            "updated_at": ts(stay)}


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write the given rows (missing tables empty) to a fresh folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="staylens-tables-")
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        for i, r in enumerate(rows):
            if "id" in schema.fieldNames() and r.get("id") is None:
                r["id"] = i + 1
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
