"""The nightly store refresh: both reports kept as running totals and published together.

Each run lists the landing folder, reads only files it has not counted before, adds their
counts to the totals and ranks again.  Totals, counted files, invalid lines and the cells of
both store tables are one version of the state folder, recorded by a single commit: a run that
stops or fails leaves the last version as it was, and its files are simply new again next time.

New lines are parsed once, into the summary of :mod:`clickrank.sources.summary`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.events import FUNNEL_STEPS
from clickrank.operators.funnel import step_column
from clickrank.operators.reports import area_totals, category_totals, rank_areas, rank_categories
from clickrank.session import checkpoint_dir
from clickrank.sinks import store
from clickrank.sources.lines import scan_lines
from clickrank.sources.summary import event_counts, invalid_lines, summarise_lines

CATEGORIES_SCHEMA = "category_id string, view_count long, cart_count long, purchase_count long"
AREAS_SCHEMA = "area string, product_id string, view_count long"
INVALID_SCHEMA = "file_name string, line_no long, line string, reason string"
LOST_SCHEMA = "area string, product_id string, view_count long, row_key string"


class StoreRefresh:
    """The state folder of the nightly run."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.base = spark, state.rstrip("/")

    def _current(self, name: str, schema: str) -> DataFrame:
        commit = store.current_commit(self.spark, self.base)
        if commit is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.base}/{commit['version']}/{name}")

    def table(self, name: str) -> DataFrame:
        """Published cells of store table ``top10`` or ``top3``."""
        return self._current(name, store.CELLS_SCHEMA)

    def counted_files(self) -> DataFrame:
        return self._current("files", "path string")

    def lost_rows(self) -> DataFrame:
        """Ranked area rows that the published table lacks, because another row has their row key."""
        return self._current("lost", LOST_SCHEMA)

    def invalid_lines(self) -> DataFrame:
        """Invalid lines of all counted files."""
        versions = store.committed_versions(self.spark, self.base)
        if not versions:
            return self.spark.createDataFrame([], INVALID_SCHEMA)
        return self.spark.read.schema(INVALID_SCHEMA).parquet(*[f"{self.base}/{version}/invalid" for version in versions])

    def new_files(self, landing: str) -> list[str]:
        """Paths below ``landing`` that no run has counted; file contents are not read."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path")
        return sorted(row["path"] for row in listed.join(self.counted_files(), "path", "left_anti").collect())

    def run(self, landing: str, categories: int = 10, products: int = 3) -> int:
        """Count the new files below ``landing`` and publish both tables; returns how many files were new."""
        files = self.new_files(landing)
        if not files:
            return 0
        checkpoint_dir(self.spark)
        exactly = [re.sub(r"([{}\[\]*?\\])", r"\\\1", path) for path in files]
        summary = summarise_lines(scan_lines(self.spark, exactly, landing)).checkpoint()
        events = event_counts(summary)
        steps = [step_column(step) for step in FUNNEL_STEPS]
        by_category = (self._current("categories", CATEGORIES_SCHEMA).unionByName(category_totals(events))
                       .groupBy("category_id").agg(*[F.sum(step).alias(step) for step in steps]))
        by_area = (self._current("areas", AREAS_SCHEMA).unionByName(area_totals(events))
                   .groupBy("area", "product_id").agg(F.sum("view_count").alias("view_count")))
        top10 = rank_categories(by_category, categories)
        stored, lost = store.one_row_per_key(rank_areas(by_area, products))
        store.commit_version({
            "files": self.counted_files().union(self.spark.createDataFrame([(path,) for path in files], "path string")),
            "categories": by_category, "areas": by_area, "invalid": invalid_lines(summary),
            store.TOP10_TABLE: store.category_cells(top10), store.TOP3_TABLE: store.area_cells(stored),
            "lost": lost.select("area", "product_id", "view_count", "row_key")}, self.base)
        return len(files)
