"""Catalogue loads that can be audited and repeated.

``CatalogLoads`` appends crawl runs to the four catalogue tables and keeps two more
tables beside them: which games of which run are already in, and a history with the
rows each load added and the key violations it brought. A load that is repeated finds
its games there and adds nothing.

Keys are checked only where rows were added: a violation that an earlier load caused is
not reported again. A load counts once its history is written; what an interrupted load
left behind is never read and is overwritten by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright import schemas
from shelfwright.operators.integrity import foreign_key_violations, primary_key_violations, union_all
from shelfwright.plans.catalog import split_catalog
from shelfwright.session import finished_parts, materialize, write_part

LOADED_BY = ["crawl_id", "url_key"]
HISTORY = "load_no int, table_name string, crawl_id bigint, is_replay boolean, n_added bigint, n_violations bigint"


class CatalogLoads:
    """The catalogue at ``path``: one folder ``<table>/load=<number>`` per table and load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, table: str, load_no: int) -> str:
        return f"{self.path}/{table}/load={load_no}"

    def history(self) -> DataFrame:
        """A row per load and table."""
        parts = finished_parts(self.spark, f"{self.path}/history", "load")
        if not parts:
            return self.spark.createDataFrame([], HISTORY)
        return self.spark.read.schema(HISTORY).parquet(*parts.values())

    def read(self, table: str, loads: list[int] | None = None) -> DataFrame | None:
        """Rows of ``table`` from all loads that added some, or from those given; None if there are none."""
        if loads is None:
            added = self.history().filter((F.col("table_name") == schemas.PARENT_TABLE) & (F.col("n_added") > 0))
            loads = [row.load_no for row in added.select("load_no").collect()]
        return self.spark.read.parquet(*(self._folder(table, n) for n in sorted(loads))) if loads else None

    def load(self, clean: DataFrame, crawl_id: int) -> None:
        """Append the clean rows of one run, with their ``crawl_id`` and ``url_key``, unless already loaded.

        The history has four rows per load, so it is read on the driver to see which loads
        brought rows of this run; only their keys are compared.
        """
        history = self.history().filter(F.col("table_name") == schemas.PARENT_TABLE).collect()
        load_no = max((row.load_no for row in history), default=0) + 1
        replayed = [row for row in history if row.crawl_id == crawl_id]
        rows = clean.filter(F.col("crawl_id") == crawl_id)
        loaded = self.read("loaded", [row.load_no for row in replayed if row.n_added])
        new = rows if loaded is None else rows.join(loaded, LOADED_BY, "left_anti")
        new = materialize(new)
        n_added = new.count()
        violations: dict[str, int] = {}
        if n_added:
            write_part(new.select(*LOADED_BY), self._folder("loaded", load_no))
            before = [row.load_no for row in history if row.n_added]
            added = {
                table: write_part(part, self._folder(table, load_no))
                for table, part in split_catalog(new).items()  # parent table first
            }
            violations = self._count_violations(added, before)
        rows = [
            (load_no, table, crawl_id, bool(replayed), n_added, violations.get(table, 0)) for table in schemas.CATALOG_TABLES
        ]
        write_part(self.spark.createDataFrame(rows, HISTORY).coalesce(1), self._folder("history", load_no))

    def _count_violations(self, added: dict[str, DataFrame], before: list[int]) -> dict[str, int]:
        """Per table, violated key values that an added row has, over old and added rows together.

        Old tables are reduced to the added keys before anything is counted.
        """
        found = []
        for table, key in schemas.PRIMARY_KEYS.items():
            keys = added[table].select(key)
            old = self.read(table, before)
            if old is not None:
                keys = keys.unionByName(old.select(key).join(keys.distinct(), key, "left_semi"))
            found.append(primary_key_violations(keys, key, table))
        parents = added[schemas.PARENT_TABLE]
        old_parents = self.read(schemas.PARENT_TABLE, before)
        if old_parents is not None:
            parents = parents.unionByName(old_parents)
        for table, key in schemas.FOREIGN_KEYS.items():
            found.append(foreign_key_violations(added[table], parents, key, table, schemas.PRIMARY_KEYS[schemas.PARENT_TABLE]))
        counts = union_all(found).groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        return {row.table_name: row.n for row in counts.collect()}


def load_runs(loads: CatalogLoads, by_run: str, runs: list[int]) -> None:
    """Load each run from its folder ``crawl=<id>`` under ``by_run``, in the order given."""
    for crawl_id in runs:
        loads.load(loads.spark.read.parquet(f"{by_run}/crawl={crawl_id}"), crawl_id)
