"""Typed ingest of delimited text.

``type_fields`` turns string fields into typed columns leniently: a value
that does not parse becomes NULL, except in required columns, where it fails
the job.  ``require_all`` fails the job on any NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parse import strict_timestamp, whole_number
from quarry.session import configure
from quarry.sources.files import split_fields

_INTEGRAL = {T.IntegerType: "int", T.LongType: "bigint", T.ShortType: "smallint",
             T.ByteType: "tinyint"}


def _typed(col: Column, data_type: T.DataType) -> Column:
    for cls, name in _INTEGRAL.items():
        if isinstance(data_type, cls):
            return whole_number(col, name)
    if isinstance(data_type, T.TimestampType):
        return strict_timestamp(col)
    if isinstance(data_type, T.StringType):
        return col
    return col.try_cast(data_type)


def _with_all(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """All rows; any NULL in the named columns fails the job, whichever columns are used later.

    The check is a filter, which a query keeps even if it only counts rows.
    """
    if not required:
        return df
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.where(F.when(missing.isNotNull(), F.raise_error(F.concat(
        F.lit("required field missing or invalid: "), missing)).cast("boolean")).otherwise(F.lit(True)))


def type_fields(fields: DataFrame, schema: T.StructType,
                required: Sequence[str] = ()) -> DataFrame:
    """Cast string fields to ``schema`` leniently; ``required`` fields must parse."""
    cols = []
    for field in schema.fields:
        cols.append(_typed(F.col(field.name), field.dataType).alias(field.name))
    return _with_all(fields.select(*cols), required)


def ingest_lenient(spark: SparkSession, path: str, sep: str, schema: T.StructType,
                   required: Sequence[str] = ()) -> DataFrame:
    """Read headerless delimited text and type it with :func:`type_fields`."""
    configure(spark)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return type_fields(split_fields(lines, sep, schema.fieldNames()), schema, required)


def require_all(df: DataFrame) -> DataFrame:
    """Pass every row through unchanged, failing the job on any NULL value."""
    return _with_all(df, df.columns)


def ingest_strict(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Read delimited text where every field is required and must parse.

    FAILFAST rejects values that do not parse; file sources ignore
    ``nullable=False``, so empty fields are caught by :func:`require_all`.
    """
    configure(spark)
    df = (spark.read.schema(schema).option("sep", sep).option("quote", "")
          .option("mode", "FAILFAST").option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]")
          .csv(path))
    return require_all(df)
