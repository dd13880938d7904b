"""Group cars into pools: connected components of cars linked by shared drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.operators.components import connected_components
from odoflow.operators.lookup import lookup_join
from odoflow.plans.fleet.audits import append_car_changes
from odoflow.sources.scratch import materialize
from odoflow.sources.tables import read_table


def find_car_pools(assignments: DataFrame) -> DataFrame:
    """Return each car's pool id (minimum car id) and pool size from (`car_id`, `driver_id`) rows.

    Each car is linked to its driver's minimum car id, so a driver with n cars adds only n edges.
    """
    assignments = assignments.select("car_id", "driver_id")
    drivers = (
        assignments.dropna()
        .groupBy("driver_id")
        .agg(F.min("car_id").alias("least_car"))
    )
    edges = (
        lookup_join(assignments, drivers, "driver_id")
        .select("car_id", "least_car")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "car_id")

    # Attribute each driver to one car so that a sum gives the pool's distinct driver count.
    cars = (
        assignments.select("car_id", F.lit(0).alias("n_drivers"))
        .union(drivers.select("least_car", F.lit(1)))
        .groupBy("car_id")
        .agg(F.sum("n_drivers").alias("n_drivers"))
    )
    members = lookup_join(cars, components, "car_id", how="left", hot_keys=())
    component = F.coalesce("component", "car_id")
    members = materialize(members.withColumn("component", component), "pool-members")
    pools = members.groupBy("component").agg(
        F.min("car_id").alias("pool_id"),
        F.count("*").alias("pool_cars"),
        F.sum("n_drivers").alias("pool_drivers"),
    )
    joined = lookup_join(members, materialize(pools, "pools"), "component")
    return joined.select("car_id", "pool_id", "pool_cars", "pool_drivers")


def driver_car_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each car to a pool, linking cars that have ever had the same driver."""
    cars = read_table(spark, data_dir, "cars")
    return find_car_pools(
        append_car_changes(cars, read_table(spark, data_dir, "car_changes"))
    )
