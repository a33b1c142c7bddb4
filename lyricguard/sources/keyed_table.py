"""A table with one row per key that takes batches of changes.

Rows lie in folders by a hash of their key.  A merge reads and rewrites only the
folders that its batch touches.  Each folder has two places: the new content goes
to the one not in use, and a small state file then says which place counts.  A
merge that is stopped leaves the table as it was, and readers of the old content
are not disturbed before the second merge after it.

Every row has the ``version`` of the table in which it came or last changed, so
the effect of a merge can be read off the table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lyricguard.sources.files import read_small_file, write_small_file

VERSION = "version"
#: Folders of a table.  They only decide how much a merge rewrites; a folder may hold any number of files.
BUCKETS = 32
UNUSED = "-"


@dataclass
class KeyedTable:
    """A table at ``path``.

    ``resolve`` takes rows with the columns of ``schema`` and ``version`` and
    returns one row per key, the same whatever the order or grouping of its input
    (for example a minimum).  Of rows that are otherwise equal it must keep the
    lowest version.
    """

    spark: SparkSession
    path: str
    key: str
    schema: T.StructType | str
    resolve: Callable[[DataFrame], DataFrame]
    buckets: int = BUCKETS

    def _state(self) -> dict:
        """The newest readable state; the two files are written in turn."""
        states = [{"version": 0, "places": UNUSED * self.buckets, "batches": {}}]
        for turn in range(2):
            try:
                states.append(json.loads(read_small_file(self.spark, f"{self.path}/state-{turn}.json") or "{}"))
            except json.JSONDecodeError:  # a stopped writer
                continue
        return max(states, key=lambda state: state.get("version", -1))

    @property
    def version(self) -> int:
        """Number of merges so far."""
        return self._state()["version"]

    def _rows(self, state: dict, only: list[int] | None = None) -> DataFrame:
        none = self.spark.createDataFrame([], self.schema).withColumn(VERSION, F.lit(0))
        if not state["places"].strip(UNUSED):
            return none
        rows = self.spark.read.parquet(f"{self.path}/rows")
        # On folder names alone, so other folders are not opened.
        current = F.substring(F.lit(state["places"]), F.col("bucket") + 1, F.lit(1)) == F.col("place").cast("string")
        if only is not None:
            current &= F.col("bucket").isin(only)
        return rows.where(current).select(*none.columns)

    def read(self) -> DataFrame:
        """All rows with their ``version``; none before the first merge."""
        return self._rows(self._state())

    def merge(self, changes: DataFrame, source: str, batch: int) -> int:
        """Merge a batch and return the table's version.

        ``batch`` numbers the batches of ``source`` upwards.  One that was merged
        before is left out, so a job may repeat its last batch after a stop.  One
        writer at a time merges into a table.
        """
        state = self._state()
        if batch <= state["batches"].get(source, -1):
            return state["version"]
        version, places = state["version"] + 1, list(state["places"])
        fresh = self.resolve(changes.withColumn(VERSION, F.lit(version)))
        fresh = fresh.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(len(places))).cast("int")).persist()
        try:
            touched = [row[0] for row in fresh.select("bucket").distinct().collect()]
            if touched:
                stay = self._rows(state, touched)
                rows = self.resolve(stay.unionByName(fresh.drop("bucket")))
                for bucket in touched:
                    places[bucket] = "1" if places[bucket] == "0" else "0"
                bucket = F.pmod(F.xxhash64(self.key), F.lit(len(places))).cast("int")
                place = F.substring(F.lit("".join(places)), F.col("bucket") + 1, F.lit(1))
                writer = rows.withColumn("bucket", bucket).withColumn("place", place).write.partitionBy("place", "bucket")
                writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/rows")
        finally:
            fresh.unpersist()
        state = {"version": version, "places": "".join(places), "batches": state["batches"] | {source: batch}}
        write_small_file(self.spark, f"{self.path}/state-{version % 2}.json", json.dumps(state))
        return version
