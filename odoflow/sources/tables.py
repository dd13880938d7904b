"""Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odoflow import schemas
from odoflow.sources import files


class SchemaViolationError(ValueError):
    """Rows do not conform to their table's declared schema."""


class WriteError(OSError):
    """A table or topic could not be written."""


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path under `folder`: `NAME.parquet` if it exists, otherwise `NAME`."""
    path = f"{str(folder).rstrip('/')}/{name}"
    return f"{path}.parquet" if files.exists(spark, f"{path}.parquet") else path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a fleet table with its declared schema. Fails fast if the table is missing."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        resolve_table_path(spark, folder, name)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if the path does not exist yet."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, based on its input files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, rejecting lossy casts and nullability violations."""
    missing_columns = [name for name in schema.names if name not in rows.columns]
    if missing_columns:
        raise SchemaViolationError(f"missing columns: {', '.join(missing_columns)}")

    cast_columns, checks = [], []
    for field in schema:
        source_column = F.col(field.name)
        cast_column = source_column.try_cast(field.dataType)
        is_invalid = ~cast_column.try_cast(rows.schema[field.name].dataType).eqNullSafe(
            source_column
        )
        if not field.nullable:
            is_invalid |= source_column.isNull()
        cast_columns.append(cast_column.alias(field.name))
        checks.append(F.count_if(is_invalid).alias(field.name))

    errors = [
        f"{name} ({n} rows)"
        for name, n in rows.agg(*checks).first().asDict().items()
        if n
    ]
    if errors:
        raise SchemaViolationError(f"null or mistyped values in {', '.join(errors)}")
    return rows.select(*cast_columns)


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table at `path` and read it back."""
    if files.has_input_under(rows, path):
        raise WriteError(f"{path} would be cleared before the rows are read from it")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    try:
        writer.parquet(path, partitionBy=list(partition_by))
    except Exception as error:
        raise WriteError(f"could not write the table at {path}") from error
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
