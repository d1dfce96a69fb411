"""Missing-value handling and markup clean-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import unescape_angle_brackets


def drop_nulls_any(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column (empty strings are kept)."""
    return df.na.drop(how="any")


def drop_nulls_in(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL in the given columns."""
    return df.na.drop(how="any", subset=list(cols))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a per-column default."""
    return df.na.fill(dict(defaults))


def replace_values(df: DataFrame, cols: Sequence[str], old, new) -> DataFrame:
    """Replace one value by another in the given columns only; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(old), F.lit(new).cast(df.schema[c].dataType))
                           .otherwise(F.col(c)) for c in cols})


def unescape_markup(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn '&lt;' / '&gt;' back into angle brackets in the given text columns."""
    return df.withColumns({c: unescape_angle_brackets(c) for c in cols})
