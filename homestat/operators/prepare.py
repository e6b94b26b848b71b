"""Typing, projection and residential selection of extract rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions.parse import is_residential, parse_number, parse_timestamp


def residential_filter(df: DataFrame, column: str = "PropertyType", value: str = "Residential") -> DataFrame:
    """Rows whose stripped ``column`` equals ``value`` exactly; the stored text is unchanged."""
    return df.where(is_residential(column, value))


def _number(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.NumericType):
        c = F.col(name).cast("double")
        return F.when(~F.isnan(c), c)
    return parse_number(name)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse each present column to double in place; unparseable text and NaN become null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: _number(df, c) for c in present})


def coerce_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse each present column to a zone-less timestamp in place; junk becomes null."""
    present = [c for c in columns if c in df.columns]
    out = {}
    for c in present:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.TimestampNTZType):
            continue
        out[c] = parse_timestamp(c)
    return df.withColumns(out) if out else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def select_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str], only_present: bool = False) -> DataFrame:
    """Select columns in the given order, renaming ``{old: new}``; optionally skip absent ones."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else [(c, c) for c in mapping]
    if only_present:
        pairs = [(a, b) for a, b in pairs if a in df.columns]
    return df.select(*[F.col(a).alias(b) for a, b in pairs])


def fill_unknown(df: DataFrame, columns: Iterable[str], value: str = "Unknown") -> DataFrame:
    """Replace nulls in the present ``columns`` with ``value``; other values are unchanged text."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in present})
