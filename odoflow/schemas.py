"""Explicit schemas for the fleet's tables and message payloads. Schema inference is not used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _required_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, dtype, nullable=False) for name, dtype in types.items()]


def _nullable_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in types.items()]


_EVENT_FIELDS = _nullable_fields(
    event_id=StringType(),
    event_time=TimestampType(),
    car_id=LongType(),
    speed=IntegerType(),
    rpm=IntegerType(),
    gear=IntegerType(),
)
_CAR_STATE_FIELDS = _nullable_fields(
    driver_id=LongType(), model_id=LongType(), color_id=LongType()
)
_CAR_NAME_FIELDS = _nullable_fields(
    brand_name=StringType(), model_name=StringType(), color_name=StringType()
)

CAR_STATE_COLUMNS = tuple(field.name for field in _CAR_STATE_FIELDS)
CAR_NAME_COLUMNS = tuple(field.name for field in _CAR_NAME_FIELDS)

# Payload schemas for the sensor, enriched and alert topics.
SENSOR_EVENT = StructType(_EVENT_FIELDS)
ENRICHED_EVENT = StructType(
    _EVENT_FIELDS
    + _CAR_STATE_FIELDS
    + _CAR_NAME_FIELDS
    + _nullable_fields(expected_gear=DoubleType())
)
ALERT_EVENT = StructType(
    _EVENT_FIELDS + _CAR_NAME_FIELDS + _nullable_fields(expected_gear=FloatType())
)

# Message envelope shared by all topics: message ID, arrival time and payload.
MESSAGE = StructType(
    _required_fields(message_id=LongType(), received_at=TimestampType())
    + _nullable_fields(value=StringType())
)

CAR_MODELS = StructType(
    _required_fields(
        model_id=LongType(), car_brand=StringType(), car_model=StringType()
    )
)
CAR_COLORS = StructType(_required_fields(color_id=LongType(), color_name=StringType()))
CARS = StructType(_required_fields(car_id=LongType()) + _CAR_STATE_FIELDS)
CAR_CHANGES = StructType(
    _required_fields(
        change_id=LongType(),
        car_id=LongType(),
        changed_at=TimestampType(),
        retired=BooleanType(),
    )
    + _CAR_STATE_FIELDS
)
SENSOR_READINGS = StructType(
    _EVENT_FIELDS + _required_fields(received_at=TimestampType())
)

TABLES = {
    "car_models": CAR_MODELS,
    "car_colors": CAR_COLORS,
    "cars": CARS,
    "car_changes": CAR_CHANGES,
    "sensor_readings": SENSOR_READINGS,
    "sensor_messages": MESSAGE,
    "enriched_messages": MESSAGE,
    "alert_messages": MESSAGE,
    "enriched_log": MESSAGE,
    "alert_log": MESSAGE,
}
