"""Declared schemas of the stored tables, and the calls table's shape.

Readers always pass these schemas, so nothing is inferred and a column that
changes type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrace.functions import columns as C
from calltrace.sources.logs import LOG_FILE_SCHEMA, LOG_LINE_SCHEMA, TRACE_FILE_SCHEMA

# One call: vehicle, function, start, duration in seconds, collection day.
CALL_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("function_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("function_duration", T.DecimalType(18, 5)),
        T.StructField("log_date", T.DateType()),
    ]
)
CALL_COLUMNS = [f.name for f in CALL_SCHEMA.fields]

# Delimited exports of calls: file path, its field separator and its text.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("delimiter", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# Column types of the warehouse table (names, widths and scale).
TABLE_DDL = (
    "vehicle_id VARCHAR(30), function_name VARCHAR(40), start_time TIMESTAMP_NTZ, "
    "function_duration DECIMAL(18,5), log_date DATE"
)

SCHEMAS = {
    "log_events": LOG_LINE_SCHEMA,
    "log_files": LOG_FILE_SCHEMA,
    "processed_calls": CALL_SCHEMA,
    "call_table": CALL_SCHEMA,
    "call_exports": EXPORT_SCHEMA,
    "trace_files": TRACE_FILE_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``<root>/<name>.parquet`` read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def fits_table(vehicle: Column | str = "vehicle_id", function: Column | str = "function_name") -> Column:
    """True when the names fit the table's widths (NULL names fit)."""
    v = F.col(vehicle) if isinstance(vehicle, str) else vehicle
    f = F.col(function) if isinstance(function, str) else function
    too_long = (F.coalesce(C.char_length(v), F.lit(0)) > C.MAX_VEHICLE_CHARS) | (
        F.coalesce(C.char_length(f), F.lit(0)) > C.MAX_FUNCTION_CHARS
    )
    return ~too_long


def conform(calls: DataFrame) -> DataFrame:
    """Map five call columns by position onto the table's names and types, flagging misfits.

    Values are never cut to length: a row with ``fits`` false must be set
    aside, because the table's VARCHAR widths reject it on insert.
    """
    named = calls.toDF(*CALL_COLUMNS)
    typed = named.select(
        F.col("vehicle_id").cast("string"),
        F.col("function_name").cast("string"),
        F.col("start_time").cast("timestamp_ntz"),
        F.col("function_duration").cast("decimal(18,5)"),
        F.col("log_date").cast("date"),
    )
    return typed.withColumn("fits", fits_table())
