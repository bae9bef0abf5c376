"""Read input tables with their declared schemas. Each table is a Parquet file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from lodgerank import schema
from lodgerank.operators.stacking import stack_logs

LABELLED = "train_impressions"
UNLABELLED = "test_impressions"
ARCHIVE = "archive_impressions"
REQUESTS = "request_impressions"
DELIVERED_LINES = "log_lines"
RANKER = "ranker_nodes"
CLASSIFIER = "classifier_nodes"

SCHEMAS: dict[str, StructType] = {
    LABELLED: schema.LABELLED_LOG_SCHEMA,
    UNLABELLED: schema.UNLABELLED_LOG_SCHEMA,
    ARCHIVE: schema.LABELLED_LOG_SCHEMA,
    REQUESTS: schema.UNLABELLED_LOG_SCHEMA,
    DELIVERED_LINES: schema.DELIVERED_LINES_SCHEMA,
    RANKER: schema.TREE_NODES_SCHEMA,
    CLASSIFIER: schema.TREE_NODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled log, which includes positions, clicks and bookings."""
    return read_table(spark, data_dir, LABELLED)


def read_unlabelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled log of impressions to rank."""
    return read_table(spark, data_dir, UNLABELLED)


def read_stacked_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the labelled and unlabelled logs, distinguished by ``is_test``."""
    return stack_logs(
        read_labelled_log(spark, data_dir), read_unlabelled_log(spark, data_dir)
    )


def stored_schema_differences(
    spark: SparkSession, data_dir: str, name: str
) -> list[str]:
    """List the differences between the table's stored and declared schemas."""
    return schema.schema_differences(
        spark.read.parquet(table_path(data_dir, name)).schema, SCHEMAS[name]
    )


def read_and_cast_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Missing columns and failed casts become null."""
    source_df = spark.read.parquet(table_path(data_dir, name))
    source_types = {field.name: field.dataType for field in source_df.schema}

    def get_castable_column(field: StructField) -> Column:
        source_type = source_types.get(field.name)
        both_numeric = all(
            isinstance(data_type, NumericType | BooleanType)
            for data_type in (source_type, field.dataType)
        )
        if source_type == field.dataType or both_numeric:
            return F.col(field.name)
        return F.col(field.name).cast("string") if source_type else F.lit(None)

    return source_df.select(
        *(
            get_castable_column(field).try_cast(field.dataType).alias(field.name)
            for field in SCHEMAS[name]
        )
    )
