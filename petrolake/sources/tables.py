"""Typed reads of the operational source tables.

A source is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files). Reads apply
the declared schema, so the scan needs no inference and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from petrolake.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table is missing, or a column is missing or has another type."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def check_table_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Compare the stored schema of a table with its declaration.

    Only Parquet footers are read. Raises ``SchemaMismatch`` when the table
    is missing, or a declared column is missing or stored with another type.
    """
    path = table_path(source_dir, name)
    try:
        stored = spark.read.parquet(path).schema
    except Exception as exc:  # missing path or unreadable footer
        raise SchemaMismatch(f"table {name}: cannot read {path}: {exc}") from exc
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in SOURCE_SCHEMAS[name].fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is "
                f"{stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_checked_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Check every table's schema first, then read them all.

    Checking all tables before any read means a bad table fails the job
    before anything has been written.
    """
    names = list(names)
    for name in names:
        check_table_schema(spark, source_dir, name)
    return read_tables(spark, source_dir, names)


def load_typed(spark: SparkSession, rows, name: str) -> DataFrame:
    """Rows (tuples or dicts) as a DataFrame with the table's declared schema."""
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast an existing frame (e.g. text columns from a CSV export) to the
    declared schema: strings become dates, timestamps and decimals, and
    values that do not parse become NULL."""
    from pyspark.sql import functions as F

    return df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields]
    )


def register_sources(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Register source tables as temporary views so SQL text can query them."""
    names = list(names or SOURCE_SCHEMAS)
    for name in names:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
    return names


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source table straight from the operational database.

    With a numeric ``partition_column`` and its bounds the read is split
    into ``partitions`` parallel range queries instead of one connection;
    the result is cast to the declared schema (timestamps without zone).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return cast_to_schema(reader.load(), name)
