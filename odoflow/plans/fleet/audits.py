"""Data quality checks to run on the dimensions before joining events to them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.operators.enrich import with_dimension_names
from odoflow.sources.dimensions import Dimensions
from odoflow.sources.tables import read_table


def append_car_changes(cars: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the cars with all non-retirement changes, without deduplicating."""
    upserts = changes.filter(~F.col("retired"))
    return cars.select(schemas.CARS.names).unionByName(
        upserts.select(schemas.CARS.names)
    )


def find_duplicate_car_keys(cars: DataFrame, readings: DataFrame) -> DataFrame:
    """Find duplicate car ids and count the extra rows that join fan-out would produce."""
    duplicates = (
        cars.groupBy(*schemas.CARS.names)
        .count()
        .groupBy("car_id")
        .agg(F.sum("count").alias("dimension_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("dimension_rows") > 1)
    )
    reading_counts = readings.groupBy("car_id").agg(F.count("*").alias("n_readings"))
    return (
        duplicates.join(reading_counts, "car_id", "left")
        .fillna(0, "n_readings")
        .withColumn("surplus_rows", F.col("n_readings") * (F.col("dimension_rows") - 1))
    )


def _build_findings(
    df: DataFrame, table: str, key: str, checks: dict[str, Column]
) -> DataFrame:
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_id"),
        F.explode(failed_checks).alias("problem"),
    ).dropna(subset="problem")


def _audit_catalogue(catalogue: DataFrame, table: str, cars: DataFrame) -> DataFrame:
    key, *name_columns = schemas.TABLES[table].names
    usage_counts = cars.groupBy(key).count()
    name_count = F.count("*").over(
        Window.partitionBy(*(F.lower(F.trim(name)) for name in name_columns))
    )
    checks = {"unused": F.col("count").isNull(), "same_name": F.col("namesakes") > 1}
    entries = catalogue.withColumn("namesakes", name_count).join(
        usage_counts, key, "left"
    )
    return _build_findings(entries, table, key, checks)


def audit_dimensions(dimensions: Dimensions) -> DataFrame:
    """Return one row per finding: missing references and unused or duplicate catalogue entries."""
    cars = dimensions.cars
    car_checks = {
        "no_driver": F.col("driver_id").isNull(),
        "unknown_model": F.col("model_name").isNull(),
        "unknown_color": F.col("color_name").isNull(),
    }
    enriched_cars = with_dimension_names(cars, dimensions, "left")
    return (
        _build_findings(enriched_cars, "cars", "car_id", car_checks)
        .unionByName(_audit_catalogue(dimensions.car_models, "car_models", cars))
        .unionByName(_audit_catalogue(dimensions.car_colors, "car_colors", cars))
    )


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out that appending fleet changes instead of merging them would cause."""
    cars = read_table(spark, data_dir, "cars")
    appended_cars = append_car_changes(cars, read_table(spark, data_dir, "car_changes"))
    return find_duplicate_car_keys(
        appended_cars, read_table(spark, data_dir, "sensor_readings")
    )


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing references, unused entries and duplicate names in the three dimensions."""
    return audit_dimensions(Dimensions.load(spark, data_dir))
