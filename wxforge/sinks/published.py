"""A versioned store for the published tables, where several tables switch together.

Each publish writes every new table to its own fresh folder, then appends one commit
record naming the folder of every table. Readers take the latest commit, so a reader
never sees one table replaced without the other, a failed run leaves no commit, and a
lost executor during the data writes only leaves unreferenced folders. Nothing is ever
deleted or overwritten. The first state can point at existing Parquet tables, which are
only read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


LOG_SCHEMA = "version long, run string, table_name string, location string"


class PublishedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    # ------------------------------------------------------------------ reading
    def _entries(self) -> list:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(self.log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        latest = log.agg(F.max(F.struct("version", "run"))).first()[0]
        if latest is None:
            return []
        return log.where((F.col("version") == latest["version"]) & (F.col("run") == latest["run"])).collect()

    def version(self) -> int:
        entries = self._entries()
        return int(entries[0]["version"]) if entries else -1

    def locations(self) -> dict[str, str]:
        return {r["table_name"]: r["location"] for r in self._entries()}

    def read(self, table: str) -> DataFrame:
        loc = self.locations().get(table)
        if loc is None:
            raise KeyError(f"{table} has never been published in {self.root}")
        return self.spark.read.parquet(loc)

    # ------------------------------------------------------------------ writing
    def _commit(self, locations: Mapping[str, str]) -> int:
        """Appends one file to the log. A writer that dies before leaves nothing that counts,
        and of two runs that commit the same version readers take one as a whole."""
        version, run = self.version() + 1, uuid.uuid4().hex
        rows = [(version, run, name, loc) for name, loc in sorted(locations.items())]
        record = self.spark.createDataFrame(rows, LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log)
        return version

    def adopt(self, locations: Mapping[str, str]) -> int:
        """Start the store from existing tables (read in place, never modified)."""
        if self.version() >= 0:
            return self.version()
        return self._commit(locations)

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write every table to a fresh folder, then switch all of them in one commit.
        Tables not named keep their current location."""
        current = self.locations()
        run = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            loc = f"{self.root}/{name}/run-{run}"
            df.write.mode("errorifexists").parquet(loc)
            current[name] = loc
        return self._commit(current)
