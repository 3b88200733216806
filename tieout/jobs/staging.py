"""Stage a run's decoded, conformed extracts as Parquet tables partitioned by folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from tieout.notices import log
from tieout.operators.manifest import FOLDER_KEY
from tieout.plans.deliveries import Deliveries
from tieout.rules import MASTER_KIND
from tieout.session import run_concurrently
from tieout.storage.folders import Folder, ManagedFolder
from tieout.storage.scratch import write_table

STAGING_LABEL = "staging"


class Staging:
    """The staged `master` and `links` tables of one run, in their own directory under `parent_dir`.

    Every run starts in a new, empty directory, so stale data from an interrupted run is never read.
    Such `leftovers` are logged but not deleted, since they may belong to a concurrent run. When
    used as a context manager, the run's own directory is deleted on exit, even if the run failed.
    """

    master: DataFrame
    links: DataFrame

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.spark = spark
        parent = Folder(spark, parent_dir)
        existing_names = [
            name for name in parent.names() if name.startswith(f"{STAGING_LABEL}-")
        ]
        self.leftovers = [(parent / name).path for name in existing_names]
        for leftover in self.leftovers:
            log.warning(
                "Disregarding the staging tables that another run has left: %s",
                leftover,
            )
        self._folder = ManagedFolder(spark, parent_dir, STAGING_LABEL)

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.clean_up()

    @property
    def path(self) -> str:
        return self._folder.path

    def fill(self, deliveries: Deliveries) -> "Staging":
        """Stage the folders that loaded, and report the files and folders that did not."""
        master = deliveries.master
        links = deliveries.links
        self.master, self.links, _ = run_concurrently(
            self.spark,
            partial(self._stage, "master", master),
            partial(self._stage, "links", links),
            deliveries.announce_losses,
        )
        return self

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write an additional table to the run's staging directory."""
        return write_table(df, f"{self.path}/{name}")

    def contents(self) -> DataFrame:
        """Count the staged rows and distinct customers per delivery, folder and kind."""
        master = self.master.select(
            *FOLDER_KEY, lit(MASTER_KIND).alias("kind"), "customer"
        )
        links = self.links.select(
            *FOLDER_KEY, col("link_role").alias("kind"), "customer"
        )
        return (
            master.unionByName(links)
            .groupBy(*FOLDER_KEY, "kind")
            .agg(
                count("*").alias("staged_rows"),
                count_distinct(nullif("customer", lit(""))).alias("customers"),
            )
        )

    def clean_up(self) -> None:
        """Remove the staged tables."""
        self._folder.remove()

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.partitionBy("folder").parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        return staged.select(df.columns).fillna("", ["folder"])
