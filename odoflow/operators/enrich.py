"""Enrich batch or streaming sensor events with car, model, color and expected gear."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow import schemas
from odoflow.functions.rules import expected_gear
from odoflow.operators.lookup import lookup_join
from odoflow.sources.dimensions import Dimensions

# Car ids to salt if the cars table is too large to broadcast. None lets `lookup_join` decide.
HotCars = Sequence[int] | None


def with_expected_gear(events: DataFrame) -> DataFrame:
    """Add `expected_gear`, which the gear rule compares with the actual gear."""
    return events.withColumn("expected_gear", expected_gear())


def select_model_names(car_models: DataFrame) -> DataFrame:
    """Select each model's id, brand and name, aliased to the event column names."""
    return car_models.select(
        "model_id",
        F.col("car_brand").alias("brand_name"),
        F.col("car_model").alias("model_name"),
    )


def with_model_id(
    df: DataFrame, cars: DataFrame, hot_cars: HotCars = None
) -> DataFrame:
    """Add each car's nullable `model_id`, dropping rows with no matching car."""
    return lookup_join(
        df, cars.select("car_id", "model_id"), "car_id", hot_keys=hot_cars
    )


def with_dimension_names(
    df: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add brand, model and color names by joining on `model_id` and `color_id`."""
    with_models = lookup_join(
        df, select_model_names(dimensions.car_models), "model_id", how=how
    )
    return lookup_join(with_models, dimensions.car_colors, "color_id", how=how)


def join_car_dimensions(
    df: DataFrame,
    dimensions: Dimensions,
    keep_unmatched: bool = False,
    hot_cars: HotCars = None,
) -> DataFrame:
    """Add the driver, model and color for each `car_id`, along with the dimension names.

    Rows with an unknown car, model or color are dropped. With `keep_unmatched`, they are kept
    with any attributes that matched, and `unmatched_reason` identifies the first failed lookup.
    """
    how = "left" if keep_unmatched else "inner"
    cars = dimensions.cars.select(*schemas.CARS.names, F.lit(True).alias("_is_known"))
    with_cars = lookup_join(df, cars, "car_id", how=how, hot_keys=hot_cars)
    enriched = with_dimension_names(with_cars, dimensions, how)

    columns = [*df.columns, *schemas.CAR_STATE_COLUMNS, *schemas.CAR_NAME_COLUMNS]
    if not keep_unmatched:
        return enriched.select(*columns)
    reason = (
        F.when(F.col("car_id").isNull(), "no_car_id")
        .when(F.col("_is_known").isNull(), "unknown_car")
        .when(F.col("model_name").isNull(), "unknown_model")
        .when(F.col("color_name").isNull(), "unknown_color")
    )
    return enriched.select(*columns, reason.alias("unmatched_reason"))


def enrich(
    events: DataFrame,
    dimensions: Dimensions,
    keep_unmatched: bool = False,
    hot_cars: HotCars = None,
) -> DataFrame:
    """Enrich each event with car attributes and the expected gear for its speed."""
    return with_expected_gear(
        join_car_dimensions(events, dimensions, keep_unmatched, hot_cars)
    )
