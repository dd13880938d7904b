"""The fleet's dimension tables: cars, car models and car colors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from odoflow.session import map_concurrently
from odoflow.sources.scratch import create_scratch_folder
from odoflow.sources.tables import read_table, replace_table, resolve_table_path


class Dimensions(NamedTuple):
    """Dimension DataFrames. Field names match the table names."""

    cars: DataFrame
    car_models: DataFrame
    car_colors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Dimensions:
        """Load the dimension tables from `folder`, failing fast if any is missing."""
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    def store(self, folder: str) -> Dimensions:
        """Overwrite the dimension tables in `folder` and read them back."""
        spark = self.cars.sparkSession
        paths = (resolve_table_path(spark, folder, name) for name in self._fields)
        return Dimensions(*map_concurrently(spark, replace_table, self, paths))

    def snapshot(self) -> Dimensions:
        """Return an isolated copy that is unaffected when the source tables are overwritten."""
        return _Snapshot(
            *self.store(create_scratch_folder(self.cars.sparkSession, "dimensions"))
        )


class _Snapshot(Dimensions):
    def snapshot(self) -> Dimensions:
        return self
