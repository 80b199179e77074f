"""Readers for raw vehicle logs.

Raw lines arrive either as CSV files in day folders (``raw_logs/yyyyMMdd/``) or
as a table with one row per CSV data line.  Every reader declares its schema,
infers nothing, and marks invalid lines with a ``reject_reason`` instead of
failing, so that later jobs can set them aside and count them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltrace.functions import columns as C

# One raw CSV data line, with the folder and file it came from.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_day", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Whole uploaded files: path under raw_logs/yyyyMMdd/ and the full text.
LOG_FILE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("content", T.StringType())]
)

# Whole files of loggers that record threads, with the time at which their upload ended.
TRACE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

EVENT_COLUMNS = [
    "file_name",
    "line_no",
    "log_date",
    "vehicle_id",
    "function_name",
    "event",
    "ts_us",
    "reject_reason",
]

# Header names of the four columns the pairing needs, compared lower-cased.
RAW_COLUMN_NAMES = ["vehicle_id", "function", "event", "timestamp"]


def reject_reason(vehicle: Column, function: Column, event: Column, ts_us: Column) -> Column:
    """First rule a typed line breaks, or NULL for a valid line."""
    return (
        F.when(vehicle.isNull(), F.lit("missing_vehicle"))
        .when(function.isNull(), F.lit("missing_function"))
        .when(~(C.is_start(event) | C.is_end(event)), F.lit("unknown_event"))
        .when(ts_us.isNull(), F.lit("bad_timestamp"))
        .when(
            (C.char_length(vehicle) > C.MAX_VEHICLE_CHARS)
            | (C.char_length(function) > C.MAX_FUNCTION_CHARS),
            F.lit("too_long"),
        )
    )


def read_log_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw log lines stored as Parquet, read with the declared line schema."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(*([path] if isinstance(path, str) else path))


def type_log_lines(lines: DataFrame) -> DataFrame:
    """Raw text lines -> typed events with a reject reason; one row per line.

    Identifiers and the event are kept exactly as logged (no trimming, case
    kept); the time becomes epoch microseconds.
    """
    ts_us = _once(C.epoch_text_to_micros("timestamp"))  # else a filter on the reason would parse each time again
    typed = lines.select(
        "file_name",
        "line_no",
        C.day_from_key("log_day").alias("log_date"),
        "vehicle_id",
        F.col("function").alias("function_name"),
        "event",
        ts_us.alias("ts_us"),
    )
    return typed.withColumn(
        "reject_reason",
        reject_reason(F.col("vehicle_id"), F.col("function_name"), F.col("event"), F.col("ts_us")),
    )


def read_log_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed, validated events from stored raw lines."""
    return type_log_lines(read_log_lines(spark, path))


def valid_events(events: DataFrame) -> DataFrame:
    """Events that pairing may use."""
    return events.where(F.col("reject_reason").isNull())


def rejected_events(events: DataFrame) -> DataFrame:
    """Events set aside, with their reason."""
    return events.where(F.col("reject_reason").isNotNull())


# ---------------------------------------------------------------------------
# Whole CSV files
# ---------------------------------------------------------------------------

# A comma outside double quotes: followed by an even number of quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _once(value: Column) -> Column:
    """The value as the only row of a generator, so that Spark evaluates it once however often it is used."""
    return F.explode(F.array(value))


def _unquote(field: Column) -> Column:
    """CSV field text: surrounding double quotes removed, doubled quotes undone."""
    quoted = field.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _csv_fields(line: Column) -> Column:
    quoted = F.transform(F.split(line, _FIELD_SPLIT), _unquote)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ","))


def split_log_files(files: DataFrame) -> DataFrame:
    """Whole files -> one row per line after the header, with the header's fields.

    Lines end in LF or CRLF, the last line end is optional and a leading
    byte-order mark is ignored.  ``line_no`` counts lines after the header from
    1, blank lines included.  Each file is split by the task that reads it; no
    file's lines pass through the driver.  Other columns of ``files`` stay.
    """
    about = [c for c in files.columns if c != "content"]
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    lines = F.split(text, "\n")
    stripped = F.transform(lines, lambda s: F.regexp_replace(s, "\r$", ""))
    per_file = files.select(
        *about,
        F.transform(_csv_fields(F.element_at(stripped, 1)), lambda h: F.lower(F.trim(h))).alias(
            "header"
        ),
        F.slice(stripped, 2, F.greatest(F.size(stripped) - 1, F.lit(0))).alias("body"),
    )
    exploded = per_file.select(*about, "header", F.posexplode("body").alias("pos", "line"))
    return exploded.select(
        *about,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "header",
        "line",
    ).where(~F.col("line").rlike(r"^\s*$"))


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, name)
    value = F.when(idx > 0, F.try_element_at(fields, idx.cast("int")))
    return F.when(value != "", value)


def parse_log_files(files: DataFrame, optional: Iterable[str] = ()) -> DataFrame:
    """Whole raw CSV files -> typed events with a reject reason per line.

    Header names map to the four raw columns ignoring case and surrounding
    white space; other columns are ignored.  A line whose field count differs
    from the header's is rejected as 'bad_line'; a file lacking one of the four
    names rejects all its lines as 'missing_column'.  Other lines are typed and
    validated as stored raw lines are.  Output key: (path, line_no).

    ``optional`` names further header fields, in lower case, to copy as they
    are; they are NULL where a file lacks them.  Other columns of ``files`` stay.
    """
    return parse_csv_lines(split_log_files(files), optional)


def parse_csv_lines(lines: DataFrame, optional: Iterable[str] = ()) -> DataFrame:
    """The same for single lines (path, line_no, header, line), each with the fields of its file's header."""
    about = [c for c in lines.columns if c not in ("path", "line_no", "header", "line")]
    split = lines.select("path", "line_no", "header", *about, _once(_csv_fields(F.col("line"))).alias("fields"))
    has_all = F.lit(True)
    for name in RAW_COLUMN_NAMES:
        has_all = has_all & F.array_contains(F.col("header"), name)
    bad_shape = F.size("fields") != F.size("header")
    structural = F.when(~has_all, F.lit("missing_column")).when(bad_shape, F.lit("bad_line"))

    def field(name: str) -> Column:
        return F.when(F.col("structural").isNull(), _field(F.col("fields"), F.col("header"), name))

    checked = split.select("path", "line_no", "header", "fields", *about, _once(structural).alias("structural"))
    texts = F.struct(*[field(name).alias(name) for name in (*RAW_COLUMN_NAMES, *optional)])
    named = checked.select("path", "line_no", "structural", *about, _once(texts).alias("raw"))
    ts_us = C.epoch_text_to_micros("raw.timestamp")
    typed = named.select("path", "line_no", "structural", *about, "raw", _once(ts_us).alias("ts_us"))
    broken = F.when(
        F.col("structural").isNull(), reject_reason(F.col("raw.vehicle_id"), F.col("raw.function"), F.col("raw.event"), F.col("ts_us"))
    )
    return typed.select(
        "path",
        "line_no",
        C.day_from_path("path").alias("log_date"),
        "raw.vehicle_id",
        F.col("raw.function").alias("function_name"),
        "raw.event",
        "ts_us",
        F.coalesce("structural", broken).alias("reject_reason"),
        *[F.col("raw")[name].alias(name) for name in optional],
        *about,
    )


def scan_csv_files(files: DataFrame) -> DataFrame:
    """Whole CSV files -> typed rows, columns taken by header name, no validation.

    ``line_no`` is the line's 1-based position in the file, header included.
    Extra columns are ignored and a missing field is NULL.
    """
    lines = split_log_files(files).withColumn("fields", _csv_fields(F.col("line")))
    header = F.transform(F.col("header"), lambda h: F.lower(h))
    return lines.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        (F.col("line_no") + 1).cast("int").alias("line_no"),
        C.day_from_path("path").alias("log_date"),
        _field(F.col("fields"), header, "vehicle_id").alias("vehicle_id"),
        _field(F.col("fields"), header, "function").alias("function_name"),
        _field(F.col("fields"), header, "event").alias("event"),
        C.epoch_text_to_micros(_field(F.col("fields"), header, "timestamp")).alias("ts_us"),
    )


def read_log_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Stored whole files (path, content) read with the declared schema."""
    return spark.read.schema(LOG_FILE_SCHEMA).parquet(*([path] if isinstance(path, str) else path))


def day_file_filter(day: str) -> Column:
    """Predicate selecting files under the folder raw_logs/<yyyyMMdd>/ of a date 'yyyy-MM-dd'."""
    key = day.replace("-", "")
    return F.col("path").startswith(f"raw_logs/{key}/")


def scan_day_files(files: DataFrame, day: str) -> DataFrame:
    """Files of one collection day folder, typed and validated; an absent folder is an error.

    The day comes from the folder, never from the times.  The filter is on the
    path, so it reaches the Parquet scan as a pushed ``StringStartsWith``.
    """
    chosen = files.where(day_file_filter(day))
    if chosen.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no raw_logs folder for day {day}")
    return parse_log_files(chosen)


# ---------------------------------------------------------------------------
# Real CSV folders
# ---------------------------------------------------------------------------


def _day_folders(root: str, days: Iterable[str] | None) -> str:
    """Pattern of the folders of the days, or of every day; a folder is listed at once, not file by file."""
    keys = "[0-9]" * 8 if days is None else "{" + ",".join(day.replace("-", "") for day in days) + "}"
    return f"{root.rstrip('/')}/{keys}"


def infer_csv_types(lines: DataFrame, folder: str) -> DataFrame:
    """Lines with their file's header as columns whose types the CSV reader infers from all values.

    Columns are matched by header name first and stored in the new folder
    ``folder`` in one order, so files with other column orders don't mix values.
    Inference changes ids: '007' becomes the number 7 if all ids are numbers.
    """
    split = lines.select("path", "header", _once(_csv_fields(F.col("line"))).alias("fields"))
    named = split.select("path", *[_field(F.col("fields"), F.col("header"), name).alias(name) for name in RAW_COLUMN_NAMES])
    named.write.option("header", True).option("escape", '"').csv(folder)
    read = lines.sparkSession.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(folder)
    return read.withColumn("log_date", C.day_from_path("path"))


def read_day_folders(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Whole CSV files (path, content) under ``root/<yyyyMMdd>/`` for days 'yyyy-MM-dd', or for every day.

    ``path`` is the day folder and the file's name, so a date elsewhere in
    ``root`` is never taken for the collection day.  Days without a folder give
    no rows.  A file is read only where its content is used.
    """
    try:
        files = spark.read.format("binaryFile").load(_day_folders(root, days))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_FILE_SCHEMA)
    return files.select(
        F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("path"), F.col("content").cast("string").alias("content")
    )


def stage_csv_lines(spark: SparkSession, root: str, folder: str, days: Iterable[str] | None = None) -> DataFrame:
    """Lines of the CSV files under ``root/<yyyyMMdd>/`` as (path, line_no, header, line), read in splits.

    Unlike ``read_day_folders``, several tasks can read one large file.  Each
    then knows only the order of its own lines.  So the lines are first stored
    in the new folder ``folder``, as they are; the raw files are read once.
    Counts per split then number the lines, and the first line of each file is
    its header.  Numbers, blank lines, line ends and byte-order marks follow
    ``split_log_files``.
    """
    try:
        text = spark.read.text(_day_folders(root, days), lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path STRING, line_no INT, header ARRAY<STRING>, line STRING")
    location = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)  # an encoded URL
    text.select(
        F.url_decode(F.replace(location, F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.rtrim("value", F.lit("\r")).alias("line"),
    ).write.parquet(folder)
    lines = spark.read.parquet(folder)

    splits = lines.groupBy("path", "split").agg(F.min("place").alias("start"), F.count("*").alias("size"), F.min_by("line", "place").alias("top"))
    in_file = Window.partitionBy("path").orderBy("split")
    before = F.coalesce(F.sum("size").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    header = _csv_fields(F.regexp_replace(F.first("top").over(in_file), "^\ufeff", ""))
    placed = splits.select("path", "split", (before - F.col("start")).alias("shift"), F.transform(header, lambda h: F.lower(F.trim(h))).alias("header"))
    numbered = lines.join(placed, ["path", "split"]).withColumn("line_no", (F.col("place") + F.col("shift")).cast("int"))
    return numbered.where("line_no > 0").where(~F.col("line").rlike(r"^\s*$")).select("path", "line_no", "header", "line")


def read_csv_folders(
    spark: SparkSession, paths: Iterable[str], sep: str = ",", infer_schema: bool = False
) -> DataFrame:
    """Read CSV day folders with a header, as the daily transform does.

    With ``infer_schema`` the reader guesses column types over the whole input
    (an extra pass, and ids such as '007' become numbers); otherwise every column
    is read as text.  ``log_date`` comes from the day folder of each file, and
    ``file_name`` from the file itself.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.option("inferSchema", infer_schema)
    df = reader.csv(list(paths))
    return df.withColumn("file_name", F.col("_metadata.file_path")).withColumn(
        "log_date", C.day_from_path(F.col("_metadata.file_path"))
    )
