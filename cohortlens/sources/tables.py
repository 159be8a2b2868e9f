"""Typed readers for the loyalty programme's raw tables.

Every reader applies an explicit schema, so a file with an extra or retyped
column fails loudly instead of silently changing downstream types, and Spark
never has to infer types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENT_COLUMNS = [
    "user_id", "event_time", "gender", "event_type", "transaction_category",
    "miles_amount", "platform", "utm_source", "country",
]

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("gender", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("transaction_category", T.StringType()),
    T.StructField("miles_amount", T.DoubleType()),
    T.StructField("platform", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

USER_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_event_date", T.DateType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("acquisition_platform", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("last_event_date", T.DateType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("user_tier", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCEPTED_VALUES_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("allowed_value", T.StringType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw events (either delivery) with the documented column types."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def read_numbered_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Raw events of several deliveries, told apart by ``delivery_no``."""
    schema = T.StructType([T.StructField("delivery_no", T.LongType()), *RAW_EVENT_SCHEMA.fields])
    return spark.read.schema(schema).parquet(path)


def read_user_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_SNAPSHOT_SCHEMA).parquet(path)


def read_accepted_values(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCEPTED_VALUES_SCHEMA).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(path)


def stream_raw_events(spark: SparkSession, path_glob: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Raw events as an unbounded stream of delivery files.

    ``path_glob`` names a landing folder or a glob of delivery files; each new
    file becomes part of a micro-batch, which ends at about ``batch_bytes``, so that
    a backlog is worked off in several.
    """
    return (spark.readStream.schema(RAW_EVENT_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
            .parquet(path_glob))


def delivery_glob(data_dir: str, *names: str) -> str:
    """A glob naming the delivery files ``<name>.parquet`` of a folder, for use
    as a streaming file source (which needs a folder or a glob, not a file)."""
    return f"{data_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"


# Timestamps in CSV files: ISO date and time to the microsecond with offset.
TIMESTAMP_CSV_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marker of a NULL field in CSV files, so that empty strings stay empty.
CSV_NULL = "\\N"


def read_events(spark: SparkSession, location: str, fmt: str = "parquet",
                multiline: bool = False) -> DataFrame:
    """Raw events from Parquet or from CSV files with a header line.

    ``multiline`` accepts line breaks inside quoted CSV fields, at the price of
    one task for each file; without it large files are split.

    CSV is read with the explicit raw schema in FAILFAST mode, so a value that
    does not fit its column stops the load instead of turning into NULL.
    """
    if fmt == "parquet":
        return read_raw_events(spark, location)
    if fmt == "csv":
        return (spark.read.schema(RAW_EVENT_SCHEMA).option("header", True)
                .option("mode", "FAILFAST").option("multiLine", multiline)
                .option("escape", '"').option("timestampFormat", TIMESTAMP_CSV_FORMAT)
                .option("nullValue", CSV_NULL)
                .csv(location))
    raise ValueError(f"unsupported format: {fmt}")
