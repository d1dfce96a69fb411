"""File and catalog sources and sinks.

Readers return lazy DataFrames so that filters and projections written later
reach the scan.  Writers take an explicit save mode; the default mode fails
when the target exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import split_literal, strip_space
from quarry.session import configure, scratch_path

# Microsecond timestamps survive a JSON or CSV round trip only with a
# six-digit fraction; Spark's default text format keeps milliseconds.
MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WRITABLE_FORMATS = ("json", "csv", "parquet", "orc")


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              sampling_ratio: float = 1.0) -> DataFrame:
    """Read line-delimited JSON; the nested schema is declared or inferred.

    Inference reads the input once more before the query runs; on large
    inputs declare the schema, or infer it from a sample with
    ``sampling_ratio`` below 1.
    """
    configure(spark)
    reader = spark.read.option("timestampFormat", MICROS_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: T.StructType | None = None, sampling_ratio: float = 1.0,
             multi_line: bool = False) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given.

    With ``multi_line`` quoted fields may span lines, and each file is read by a single task.  As with JSON, inference costs an extra
    pass; ``sampling_ratio`` below 1 infers from a sample.
    """
    configure(spark)
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("multiLine", multi_line).option("timestampFormat", MICROS_TIMESTAMP_FORMAT))
    if schema is None:
        reader = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def split_fields(lines: DataFrame, sep: str, names: Sequence[str],
                 line_col: str = "line") -> DataFrame:
    """Split text lines on a literal separator into named string fields.

    Empty fields, trailing ones included, are empty strings; a field missing
    because the line is short is NULL; fields past the last name are ignored.
    """
    parts = split_literal(F.col(line_col), sep)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(names)])


def scan_delimited(spark: SparkSession, path: str, sep: str, names: Sequence[str]) -> DataFrame:
    """Read headerless delimited text (no quoting) into named string fields."""
    return split_fields(spark.read.text(path).withColumnRenamed("value", "line"), sep, names)


def clean_keys(lines: DataFrame, line_col: str = "line", key: str = "login") -> DataFrame:
    """One row per distinct non-blank key, edges stripped of white space."""
    stripped = strip_space(F.col(line_col))
    return lines.select(stripped.alias(key)).where(F.col(key) != "").distinct()


def scan_key_list(spark: SparkSession, path: str, key: str = "login") -> DataFrame:
    """Read a text file with one key per line into a clean set of keys."""
    return clean_keys(spark.read.text(path).withColumnRenamed("value", "line"), key=key)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Save in a format chosen at run time; by default fail if the path exists."""
    if fmt not in WRITABLE_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {WRITABLE_FORMATS}")
    writer = df.write.format(fmt).mode(mode)
    if fmt in ("json", "csv"):
        writer = writer.option("timestampFormat", MICROS_TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.save(path)


def read_format(spark: SparkSession, path: str, fmt: str,
                schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read back what :func:`write_format` wrote.

    CSV values may hold line ends; if none does, turn ``multi_line`` off so that large files can be split.
    """
    reader = spark.read.format(fmt)
    if fmt in ("json", "csv"):
        reader = reader.option("timestampFormat", MICROS_TIMESTAMP_FORMAT)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", multi_line)
    if schema is not None and fmt in ("json", "csv"):
        reader = reader.schema(schema)
    return reader.load(path)


def delimited_lines(df: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Join all columns as text with a separator; NULL becomes an empty field."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias(line_col))


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Overwrite ``path`` with plain text lines of separator-joined fields.

    Written as text, not CSV, so a field holding a comma is never quoted.
    """
    delimited_lines(df, sep).write.mode("overwrite").text(path)


def write_table(df: DataFrame, name: str) -> None:
    """Save as a catalog table, replacing a table of the same name.

    Every save goes to a new folder under the shared one, so it never meets files that an earlier
    session or another version of the table left behind.
    """
    location = scratch_path(df.sparkSession, f"table-{name}")
    df.write.mode("overwrite").option("path", location).saveAsTable(name)


def sql_query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views and run SQL text over them."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_compacted(df: DataFrame, path: str, n_files: int, shuffle: bool = True,
                    fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write with a chosen number of output files.

    ``shuffle=True`` spreads rows evenly over exactly ``n_files`` partitions
    (one file each); ``shuffle=False`` only merges partitions, which is cheaper
    but can give fewer files when the input has fewer partitions.
    """
    if n_files < 1:
        raise ValueError("n_files must be positive")
    shaped = df.repartition(n_files) if shuffle else df.coalesce(n_files)
    shaped.write.format(fmt).mode(mode).save(path)


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """Small in-memory rows as a DataFrame, to combine with table data."""
    return spark.createDataFrame(rows, schema)
