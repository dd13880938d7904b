"""Jobs that load the models, colors and cars dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.draws import random_integer
from odoflow.sources.scratch import create_scratch_folder
from odoflow.sources.tables import (
    enforce_schema,
    read_table,
    replace_table,
    resolve_table_path,
)

# Seed data for a new installation.
SEED_CATALOGUES = {
    "car_models": [
        (1, "Mazda", "3"),
        (2, "Mazda", "6"),
        (3, "Toyota", "Corolla"),
        (4, "Hyundai", "i20"),
        (5, "Kia", "Sportage"),
        (6, "Kia", "Rio"),
        (7, "Kia", "Picanto"),
    ],
    "car_colors": [
        (1, "Black"),
        (2, "Red"),
        (3, "Gray"),
        (4, "White"),
        (5, "Green"),
        (6, "Blue"),
        (7, "Pink"),
    ],
}

# The first id of a generated fleet, and the inclusive bounds of its random attributes.
FIRST_CAR_ID = 1_000_000
CAR_ATTRIBUTE_RANGES = {
    "driver_id": (100_000_000, 999_999_999),
    "model_id": (1, 7),
    "color_id": (1, 7),
}

PREVIEW_ROWS = 20


def build_seed_catalogue(spark: SparkSession, table: str) -> DataFrame:
    """Return the `car_models` or `car_colors` seed data, which covers a generated fleet's ids."""
    return spark.createDataFrame(SEED_CATALOGUES[table], schemas.TABLES[table])


def generate_cars(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate cars with sequential ids and random attributes, deterministic for a given seed."""
    cars = spark.range(FIRST_CAR_ID, FIRST_CAR_ID + count).select(
        F.col("id").alias("car_id")
    )
    return cars.withColumns(
        {
            name: random_integer(name, bounds, seed, "car_id")
            for name, bounds in CAR_ATTRIBUTE_RANGES.items()
        }
    )


def write_dimension(
    df: DataFrame, folder: str, table: str, preview: bool = False
) -> DataFrame:
    """Overwrite a dimension table in `folder` and read it back.

    Rows are validated against the declared schema first, so invalid input leaves the existing
    table unchanged. Raises `SchemaViolationError` or `WriteError`.
    """
    validated = enforce_schema(df, schemas.TABLES[table])
    if preview:
        validated.show(PREVIEW_ROWS, truncate=False)
    return replace_table(validated, resolve_table_path(df.sparkSession, folder, table))


def models_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the model catalogue, write it as the models dimension and read it back."""
    models = read_table(spark, data_dir, "car_models")
    return write_dimension(
        models, create_scratch_folder(spark, "dimensions"), "car_models"
    )


def colors_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the color catalogue, write it as the colors dimension and read it back."""
    colors = read_table(spark, data_dir, "car_colors")
    return write_dimension(
        colors, create_scratch_folder(spark, "dimensions"), "car_colors"
    )


def cars_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic cars dimension the same size as the real fleet and read it back."""
    cars = generate_cars(spark, read_table(spark, data_dir, "cars").count())
    return write_dimension(cars, create_scratch_folder(spark, "dimensions"), "cars")
