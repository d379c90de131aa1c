"""The crawl's input tables, read from one folder or given as DataFrames."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.broadcast import DIMENSION_ROWS, fits
from ..schemas import TABLES
from ..session import fresh_dir


class TableFolder(dict):
    """The tables of a folder, each opened on first use: a job needs only the tables it reads."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark, self._folder = spark, folder.rstrip("/")

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._spark.read.schema(TABLES[name]).parquet(f"{self._folder}/{name}.parquet")
        return self[name]


class Crawl:
    """Inputs of one catalogue job.

    ``Crawl.open(spark, folder)`` reads ``<folder>/<table>.parquet`` with the
    declared schemas; tests build one from in-memory DataFrames. ``run_id``
    names the run being made; when ``None`` it is the run with the latest
    start (greatest id on ties). With ``per_run`` every run is followed on its
    own fetches alone, all runs in one pass: pages and links then meet within a
    run, and link tables carry its ``run_id``.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame], run_id: int | None = None,
                 materialize: bool = True, per_run: bool = False):
        self.spark = spark
        self._frames = frames
        self._run_id = run_id
        self._materialize = materialize
        self.scope = ("run_id",) if per_run else ()
        self._memo: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def stage(self, name: str, build, write: bool = True) -> DataFrame:
        """A derived table computed once per job.

        ``write=False`` only memoises the plan: for tables derived from the
        few settings or run rows, recomputing is cheaper than a write.

        Link tables are small next to the page table but feed several
        branches of a plan. Each is written once as Parquet below the
        session's checkpoint folder and read back: that cuts the lineage, so
        a lost executor never forces the crawl to be re-parsed from the
        pages, and the planner sees the real file size when it decides
        whether a later join may broadcast the table. (An eager RDD
        checkpoint of an unpersisted plan would compute the stage twice.)
        """
        if name not in self._memo:
            df = build()
            if self._materialize and write:
                path = fresh_dir(self.spark, f"stage-{name}")
                df.write.parquet(path)
                df = self.spark.read.schema(df.schema).parquet(path)
            self._memo[name] = df
        return self._memo[name]

    def dimension(self, name: str, build, max_rows: int = DIMENSION_ROWS) -> DataFrame:
        """A small derived table, marked for broadcast once its size is checked.

        The plan is memoised and its row count is checked once per job; a
        table over ``max_rows`` is returned without the broadcast mark.
        """
        key = f"dimension:{name}"
        if key not in self._memo:
            df = build()
            self._small[name] = fits(df, max_rows)
            self._memo[key] = F.broadcast(df) if self._small[name] else df
        return self._memo[key]

    def small(self, df: DataFrame, dimension: str) -> DataFrame:
        """``df``, derived from ``dimension``, marked for broadcast when that dimension was."""
        return F.broadcast(df) if self._small.get(dimension) else df

    @classmethod
    def open(cls, spark: SparkSession, folder: str, run_id: int | None = None) -> "Crawl":
        return cls(spark, TableFolder(spark, folder), run_id)

    def by_run(self, pages: DataFrame | None = None) -> "Crawl":
        """The same inputs with every run kept apart, over ``pages`` or all crawled pages."""
        pages = self.pages if pages is None else pages
        own = {"crawled_pages": pages.where(F.col("run_id").isNotNull())}
        return Crawl(self.spark, ChainMap(own, self._frames), materialize=self._materialize, per_run=True)

    def replacing(self, **frames: DataFrame) -> "Crawl":
        """The same inputs with other tables in place of the named ones; nothing derived is shared."""
        return Crawl(self.spark, ChainMap(frames, self._frames), self._run_id, self._materialize, bool(self.scope))

    def table(self, name: str) -> DataFrame:
        return self._frames[name]

    @property
    def pages(self) -> DataFrame:
        return self.table("crawled_pages")

    @property
    def late_pages(self) -> DataFrame:
        return self.table("late_pages")

    @property
    def settings(self) -> DataFrame:
        return self.table("shop_settings")

    @property
    def tokens(self) -> DataFrame:
        return self.table("currency_tokens")

    @property
    def runs(self) -> DataFrame:
        return self.table("crawl_runs")

    @property
    def stored(self) -> DataFrame:
        return self.table("stored_products")

    @property
    def exports(self) -> DataFrame:
        return self.table("product_exports")

    @property
    def backup_exports(self) -> DataFrame:
        return self.table("backup_exports")

    @property
    def visited(self) -> DataFrame:
        return self.table("visited_urls")

    @property
    def current_run(self) -> DataFrame:
        """One row ``(run_id, started_at)`` for the run being made."""
        return self.stage("current_run", self._current_run, write=False)

    def _current_run(self) -> DataFrame:
        runs = self.runs.where(F.col("run_id").isNotNull())
        if self._run_id is not None:
            return runs.where(F.col("run_id") == F.lit(self._run_id)).select("run_id", "started_at")
        latest = runs.agg(F.max(F.struct("started_at", "run_id")).alias("r"))
        return latest.select(F.col("r.run_id").alias("run_id"), F.col("r.started_at").alias("started_at"))
