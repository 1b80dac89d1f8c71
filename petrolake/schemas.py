"""Declared schemas of the eleven operational source tables.

Every reader in the library applies these schemas instead of inferring types,
so a mistyped or missing column is caught before anything is written.
Ids are BIGINT, measures DECIMAL(p,2), instants TIMESTAMP_NTZ (wall-clock
time with no zone, so day boundaries never depend on the session time zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()


def _dec(p: int) -> T.DecimalType:
    return T.DecimalType(p, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


WELLS = _schema(
    ("well_id", _ID, False),
    ("name", T.StringType(), False),
    ("field_name", T.StringType(), True),
    ("region", T.StringType(), True),
    ("start_date", T.DateType(), True),
    ("operator", T.StringType(), True),
    ("status", T.StringType(), True),
)

PRODUCTION = _schema(
    ("prod_id", _ID, False),
    ("well_id", _ID, True),
    ("date", T.DateType(), False),
    ("oil_ton", _dec(10), True),
    ("gas_m3", _dec(12), True),
    ("water_m3", _dec(12), True),
    ("energy_kwh", _dec(12), True),
    ("downtime_hours", _dec(5), True),
    ("temperature", _dec(5), True),
    ("pressure", _dec(5), True),
)

WELL_TELEMETRY = _schema(
    ("record_id", _ID, False),
    ("well_id", _ID, True),
    ("timestamp", _TS, True),
    ("pump_speed_rpm", _dec(8), True),
    ("pump_current", _dec(8), True),
    ("pressure_in", _dec(8), True),
    ("pressure_out", _dec(8), True),
    ("temperature", _dec(5), True),
    ("vibration", _dec(5), True),
    ("oil_flow_rate", _dec(8), True),
)

WELL_TARGETS = _schema(
    ("well_id", _ID, True),
    ("date", T.DateType(), True),
    ("daily_oil_ton", _dec(10), True),
)

PUMPS = _schema(
    ("pump_id", _ID, False),
    ("well_id", _ID, True),
    ("type", T.StringType(), True),
    ("install_date", T.DateType(), True),
    ("manufacturer", T.StringType(), True),
    ("model", T.StringType(), True),
)

PUMP_SENSORS = _schema(
    ("record_id", _ID, False),
    ("pump_id", _ID, True),
    ("timestamp", _TS, True),
    ("temperature", _dec(5), True),
    ("vibration", _dec(5), True),
    ("current", _dec(8), True),
    ("rpm", _dec(8), True),
    ("pressure", _dec(8), True),
)

PUMP_FAILURES = _schema(
    ("failure_id", _ID, False),
    ("pump_id", _ID, True),
    ("failure_date", _TS, True),
    ("failure_type", T.StringType(), True),
    ("downtime_hours", _dec(5), True),
)

DELIVERIES = _schema(
    ("delivery_id", _ID, False),
    ("date", T.DateType(), True),
    ("source", T.StringType(), True),
    ("destination", T.StringType(), True),
    ("product_type", T.StringType(), True),
    ("volume_ton", _dec(10), True),
    ("cost_usd", _dec(10), True),
    ("delay_hours", _dec(6), True),
    ("distance_km", _dec(8), True),
    ("weather_conditions", T.StringType(), True),
    ("driver_id", _ID, True),
    ("vehicle_id", _ID, True),
)

DRIVERS = _schema(
    ("driver_id", _ID, False),
    ("name", T.StringType(), True),
    ("experience_years", T.IntegerType(), True),
    ("region", T.StringType(), True),
)

VEHICLES = _schema(
    ("vehicle_id", _ID, False),
    ("plate_number", T.StringType(), True),
    ("capacity_ton", _dec(8), True),
    ("fuel_type", T.StringType(), True),
)

OIL_STATIONS = _schema(
    ("station_id", _ID, False),
    ("station_name", T.StringType(), True),
    ("latitude", T.DoubleType(), True),
    ("longitude", T.DoubleType(), True),
    ("oil_flow_per_day", T.DoubleType(), True),
)

# The source tables in export order, with their declared schemas.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "wells": WELLS,
    "production": PRODUCTION,
    "well_telemetry": WELL_TELEMETRY,
    "well_targets": WELL_TARGETS,
    "pumps": PUMPS,
    "pump_sensors": PUMP_SENSORS,
    "pump_failures": PUMP_FAILURES,
    "deliveries": DELIVERIES,
    "drivers": DRIVERS,
    "vehicles": VEHICLES,
    "oil_stations": OIL_STATIONS,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Primary key column of every keyed table (well_targets has none).
PRIMARY_KEYS: dict[str, str] = {
    "wells": "well_id",
    "production": "prod_id",
    "well_telemetry": "record_id",
    "pumps": "pump_id",
    "pump_sensors": "record_id",
    "pump_failures": "failure_id",
    "deliveries": "delivery_id",
    "drivers": "driver_id",
    "vehicles": "vehicle_id",
    "oil_stations": "station_id",
}

# Declared NOT NULL columns beyond the primary keys.
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("wells", "name"),
    ("production", "date"),
)

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("production", "well_id", "wells", "well_id"),
    ("well_telemetry", "well_id", "wells", "well_id"),
    ("well_targets", "well_id", "wells", "well_id"),
    ("pumps", "well_id", "wells", "well_id"),
    ("pump_sensors", "pump_id", "pumps", "pump_id"),
    ("pump_failures", "pump_id", "pumps", "pump_id"),
)

# Pump sensor features used by the anomaly models, in model order.
SENSOR_FEATURES: tuple[str, ...] = ("temperature", "vibration", "current", "rpm", "pressure")

# Flow-rate regression features and label.
FLOW_FEATURES: tuple[str, ...] = ("avg_pressure", "avg_temperature", "power_kw", "pump_hours")
FLOW_LABEL = "daily_oil_ton"
