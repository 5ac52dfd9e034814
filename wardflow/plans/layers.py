"""The medallion layers of one folder of source tables, built lazily.

``Layers(spark, tables_dir)`` gives each layer as a DataFrame plan. Nothing
is computed until an action runs; Catalyst prunes every scan to the columns a
query needs and pushes filters down to it.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import anomaly, baseline, breaches, cleaning, ingest, occupancy
from wardflow.session import ensure_utc
from wardflow.settings import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from wardflow.sources.tables import landing_events, load_wards, read_table


class Layers:
    """Lazily built layers over one folder of source tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 settings: Settings = DEFAULT_SETTINGS):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.s = settings

    def materialize(self, *names: str) -> "Layers":
        """Checkpoint the named layers (e.g. "silver", "hourly") to the shared
        checkpoint folder, so a query that reads them several times computes
        them once and later stages start from the written rows."""
        from wardflow.session import shared_dir
        shared_dir(self.spark)
        for name in names:
            df = getattr(self, name).checkpoint(eager=True)
            self.__dict__[name] = df
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def wards(self) -> DataFrame:
        return load_wards(self.spark, self.tables_dir)

    @cached_property
    def raw(self) -> DataFrame:
        return landing_events(self.spark, self.tables_dir)

    @cached_property
    def _bronze_split(self) -> tuple[DataFrame, DataFrame]:
        return ingest.ingest_bronze(self.raw, self.as_of)

    @cached_property
    def bronze(self) -> DataFrame:
        return self._bronze_split[0]

    @cached_property
    def dead_letter(self) -> DataFrame:
        return self._bronze_split[1]

    @cached_property
    def _silver_split(self) -> tuple[DataFrame, DataFrame]:
        return cleaning.clean_events(self.bronze, self.wards, self.as_of, self.s)

    @cached_property
    def silver(self) -> DataFrame:
        return self._silver_split[0]

    @cached_property
    def rejected(self) -> DataFrame:
        return self._silver_split[1]

    @cached_property
    def hourly(self) -> DataFrame:
        return occupancy.hourly_occupancy(self.silver, self.wards)

    @cached_property
    def current(self) -> DataFrame:
        return occupancy.current_occupancy(self.silver, self.wards)

    @cached_property
    def daily(self) -> DataFrame:
        return baseline.daily_summary(self.hourly, self.s)

    @cached_property
    def rolling(self) -> DataFrame:
        return baseline.rolling_baseline(self.hourly, s=self.s)

    @cached_property
    def baseline(self) -> DataFrame:
        return baseline.baseline_profile(self.rolling)

    @cached_property
    def zscores(self) -> DataFrame:
        return anomaly.admission_zscores(self.hourly, s=self.s)

    @cached_property
    def dense(self) -> DataFrame:
        return occupancy.dense_hourly(self.hourly)

    @cached_property
    def episodes(self) -> DataFrame:
        return breaches.breach_episodes_from_dense(self.dense, self.s)

    @cached_property
    def current_table(self) -> DataFrame:
        """The serving current-occupancy table (every ward, trend included)."""
        from wardflow.operators.serving import current_table
        return current_table(occupancy.latest_occupancy(self.hourly), self.wards, baseline.current_trend(self.rolling),
                             self.as_of)
