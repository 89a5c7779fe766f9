"""Current-state table of reservation-nights, maintained by merging batches of versions.

A batch only adds its own versions. Readers take, per (hotel_id, reservation_id, stay_date), the
newest one under the same order as ``latest_versions``: a NULL update stamp is newest, ties fall to the
other columns. That order is total, so batches may arrive late or twice, and an older version never
replaces a newer one. From time to time the current versions are stored as a whole, and reading
starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.demand import latest_versions
from staylens.sources.run_table import RunTable
from staylens.sources.tables import TABLE_SCHEMAS


class ReservationStateTable:
    """Merged batches below one folder; the whole state is stored anew after ``compact_after`` batches."""

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 100):
        self.table, self.compact_after = RunTable(spark, root, TABLE_SCHEMAS["reservations"]), compact_after
        self._runs: tuple[int, int] | None = None  # counted here, so a small batch needs no look at the table

    def versions(self) -> DataFrame:
        """All versions since the state was last stored as a whole."""
        return self.table.read().drop("run")

    def current(self) -> DataFrame:
        return latest_versions(self.versions())

    def merge(self, batch: DataFrame) -> None:
        """Add one batch; merging it again leaves the state equal."""
        if self._runs is None:
            self._runs = self.table.runs()
        newest, newest_full = self._runs
        self._runs = (self.table.append(batch, run=newest + 1), newest_full)
        if newest + 1 - newest_full >= self.compact_after:
            self._runs = (self.table.append(self.current(), full=True, run=newest + 2), newest + 2)
