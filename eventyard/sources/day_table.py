"""Catalog tables whose days are replaced in one step while readers go on.

Every version of a day has a folder of its own, and the catalog says which one is
published. Switching a day changes only that entry, so a query sees either version
whole, and one that has already begun finishes on the files it started with.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.sources.warehouse import Warehouse, new_run_id

SWITCHES = T.StructType([T.StructField(c, T.StringType()) for c in ("batch_date", "version", "former")])


class DayTable:
    """The catalog table ``name`` with a partition for each ``batch_date``, written ``yyyy-MM-dd``."""

    def __init__(self, wh: Warehouse, name: str, schema: T.StructType):
        self.wh, self.name, self.schema = wh, name, schema
        self.folder = f"{wh.root}/versions/{name}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (batch_date) LOCATION '{self.folder}/none'")

    def read(self) -> DataFrame:
        """The published version of all days."""
        return self.wh.spark.table(self.name).select(*self.schema.fieldNames())

    def days(self) -> set[str]:
        """Published days; one value per calendar day."""
        return {r[0].split("=", 1)[1] for r in self.wh.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def version(self, day: str) -> str:
        """The version of a published day."""
        about = self.wh.spark.sql(f"DESCRIBE EXTENDED {self.name} PARTITION (batch_date = '{day}')")
        places = about.where("col_name = 'Location'").collect()
        return places[0].data_type.rstrip("/").split("/")[-2]  # the partition's place comes before the table's

    def publish(self, rows: DataFrame) -> list[str]:
        """Replace each day that ``rows`` has by those rows; returns the days.

        All files are complete before the first day is switched. A run that stops
        before that changes nothing, and files of former versions stay.
        """
        version = new_run_id()
        self.wh.write_partitions(self.wh.together(rows.select(*self.schema.fieldNames()), "batch_date"), f"{self.folder}/{version}", "batch_date")
        days = [name.split("=", 1)[1] for name in self.wh.list_dirs(f"{self.folder}/{version}")]
        self._switch({day: version for day in days})
        return days

    def take_back(self, days: Iterable[str]) -> None:
        """Set days back to the version that was published before the present one."""
        log = self.wh.read(f"{self.wh.root}/switches/{self.name}", SWITCHES)
        days = list(days)
        former = {(r.batch_date, r.version): r.former for r in log.where(F.col("batch_date").isin(days) & F.col("former").isNotNull()).collect()}
        target = {day: former.get((day, self.version(day))) for day in days}
        if None in target.values():
            raise ValueError(f"no former version of {sorted(d for d, v in target.items() if v is None)}")
        self._switch(target, note=False)

    def _switch(self, versions: dict[str, str], note: bool = True) -> None:
        known, sql = self.days(), self.wh.spark.sql
        place = {day: f"PARTITION (batch_date = '{day}')" for day in versions}
        if note and versions:  # before the switch, so that a stop in between loses no former version
            rows = [(day, version, self.version(day) if day in known else None) for day, version in versions.items()]
            self.wh.append(self.wh.spark.createDataFrame(rows, SWITCHES).coalesce(1), f"{self.wh.root}/switches/{self.name}")
        new = [f"{place[day]} LOCATION '{self.folder}/{version}/batch_date={day}'" for day, version in versions.items() if day not in known]
        if new:
            sql(f"ALTER TABLE {self.name} ADD {' '.join(new)}")
        for day in known & set(versions):
            sql(f"ALTER TABLE {self.name} {place[day]} SET LOCATION '{self.folder}/{versions[day]}/batch_date={day}'")
