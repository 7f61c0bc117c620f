"""Full builds of every relation from one folder of raw feeds.

Relations are lazy DataFrames built once per ``Warehouse`` and shared, so a
plan that uses a relation twice (the fact in both marts, say) lets Spark reuse
the same exchange instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import marts, reporting, staging
from shopflow.sources.tables import read_raw, read_table


# Relations in waves: each wave only reads relations of earlier waves.
WAVES = [
    ["orders_staged", "order_items_staged", "products_staged", "users_staged"],
    ["order_items_fact", "products_dim", "users_dim"],
    ["time_between_orders_per_user", "top_users_items_by_tier"],
]


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run independent Spark actions from separate threads so the scheduler can overlap their jobs."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


# Every relation, each listed after the relations it is built from.
RELATIONS = [
    "orders_staged",
    "order_items_staged",
    "products_staged",
    "users_staged",
    "order_items_fact",
    "products_dim",
    "users_dim",
    "time_between_orders_per_user",
    "top_users_items_by_tier",
]


# Relations published as tables, with their layer folder.
PUBLISHED_TABLES = {
    "orders_staged": "staging",
    "order_items_staged": "staging",
    "products_staged": "staging",
    "users_staged": "staging",
    "order_items_fact": "reporting",
}


class Warehouse:
    """The staged, reporting and mart relations of one set of raw feeds."""

    @classmethod
    def from_published(cls, spark: SparkSession, root: str) -> Warehouse:
        """A warehouse whose tables are the ones published under ``root``; views are rebuilt on them."""
        wh = cls(spark)
        for name, layer in PUBLISHED_TABLES.items():
            wh.use(name, spark.read.parquet(f"{root.rstrip('/')}/{layer}/{name}"))
        return wh

    def __init__(self, spark: SparkSession, folder: str | None = None, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._raw = dict(raw or {})
        #: How many partitions the staged tables are dealt out to by key; Spark chooses if None.
        self.partitions: int | None = None

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.folder, name)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        """Any other table of the folder (landing lines, notices, load history)."""
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as relation ``name`` from now on (a published table, say)."""
        self.__dict__[name] = df

    def materialize(self, root: str, names: list[str] = RELATIONS) -> Warehouse:
        """Compute the named relations once each, wave by wave, as Parquet under ``root``.

        Later relations and every check then read the stored rows instead of
        recomputing the plans above them, and a lost executor does not force a
        recompute from the raw feeds.  ``root`` must be a shared folder.
        """
        for wave in WAVES:
            todo = [n for n in wave if n in names]

            def write(name: str) -> None:
                getattr(self, name).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")

            run_concurrently([lambda n=n: write(n) for n in todo])
            for name in todo:
                self.use(name, self.spark.read.parquet(f"{root.rstrip('/')}/{name}"))
        return self

    def persist(self, names: list[str] = RELATIONS) -> Warehouse:
        """Keep the named relations in executor memory (spilling to disk) while several jobs read them.

        Each wave is filled before the next one is defined on top of it, the
        relations of one wave as concurrent jobs; a lost executor only costs
        recomputing its blocks.  Call :meth:`unpersist` when done.
        """
        needed = set(names)
        for wave in WAVES:
            todo = [n for n in wave if n in needed]
            cached = {n: getattr(self, n).persist() for n in todo}
            run_concurrently([df.count for df in cached.values()])
            for name, df in cached.items():
                self.use(name, df)
        return self

    def unpersist(self) -> None:
        for name in RELATIONS:
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    @cached_property
    def orders_staged(self) -> DataFrame:
        return staging.orders_staged(self.raw("raw_orders"), partitions=self.partitions)

    @cached_property
    def order_items_staged(self) -> DataFrame:
        return staging.order_items_staged(self.raw("raw_order_items"), partitions=self.partitions)

    @cached_property
    def products_staged(self) -> DataFrame:
        return staging.products_staged(self.raw("raw_products"), partitions=self.partitions)

    @cached_property
    def users_staged(self) -> DataFrame:
        return staging.users_staged(self.raw("raw_users"), partitions=self.partitions)

    @cached_property
    def order_items_fact(self) -> DataFrame:
        return reporting.order_items_fact(self.order_items_staged, self.orders_staged)

    @cached_property
    def products_dim(self) -> DataFrame:
        return reporting.products_dim(self.products_staged)

    @cached_property
    def users_dim(self) -> DataFrame:
        return reporting.users_dim(self.users_staged, self.orders_staged)

    @cached_property
    def time_between_orders_per_user(self) -> DataFrame:
        return marts.time_between_orders_per_user(self.order_items_fact)

    @cached_property
    def top_users_items_by_tier(self) -> DataFrame:
        return marts.top_users_items_by_tier(self.order_items_fact, self.users_dim)
