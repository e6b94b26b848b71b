"""Scans of the monthly extract feeds.

Two entry points share one contract: rows of the chosen files, aligned by column
name, with missing-value tokens turned into nulls and all other text kept exactly.

* ``scan_records`` reads a staged record table (one row per extract row, with a
  ``source_file`` column); the chosen names become a pushed-down ``IN`` filter.
* ``scan_extract_csv`` reads the raw CSV files of a drop folder. Files are grouped
  by header so each group is one CSV scan, and the groups are combined with
  ``unionByName`` — a single multi-file CSV scan would align columns by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.schema import MISSING_TOKENS


def null_missing_tokens(df: DataFrame, keep: Iterable[str] = ("source_file",)) -> DataFrame:
    """Turn exact missing-value tokens into nulls in every string column but ``keep``."""
    keep = set(keep)
    # One SQL text per column: building the list from Column objects takes longer than small scans.
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return df.selectExpr(
        *[
            f"CASE WHEN `{field.name}` NOT IN ({tokens}) THEN `{field.name}` END AS `{field.name}`"
            if field.name not in keep and isinstance(field.dataType, T.StringType)
            else f"`{field.name}`"
            for field in df.schema.fields
        ]
    )


def scan_records(records: DataFrame, file_names: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a staged record table whose ``source_file`` is one of ``file_names``.

    Repeated rows stay. ``columns`` fixes the output order (``source_file`` first);
    a listed column the table lacks is added as null.
    """
    if not file_names:
        raise ValueError("no extract file chosen")
    rows = records.where(F.col("source_file").isin(list(file_names)))
    if columns is not None:
        present = set(rows.columns)
        rows = rows.select(
            "source_file",
            *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns],
        )
    return null_missing_tokens(rows)


def scan_extract_csv(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, Sequence[str]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read raw extract CSV files of ``folder`` aligned by column name.

    ``headers`` maps each chosen file name to its header (the folder listing
    records it). Each distinct header is one scan with an all-string schema;
    ``multiLine`` keeps quoted line breaks inside remarks, and white space is kept.
    """
    if not headers:
        raise ValueError("no extract file chosen")
    groups: dict[tuple[str, ...], list[str]] = {}
    for name, header in headers.items():
        groups.setdefault(tuple(header), []).append(f"{folder.rstrip('/')}/{name}")
    parts = []
    for header, paths in sorted(groups.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        part = (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(sorted(paths))
            .withColumn("source_file", F.col("_metadata.file_name"))
        )
        parts.append(part)
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    if columns is not None:
        present = set(combined.columns)
        extra = [c for c in combined.columns if c not in set(columns) and c != "source_file"]
        combined = combined.select(
            "source_file",
            *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns],
            *extra,
        )
    return null_missing_tokens(combined)


def headers_of(extract_files: DataFrame, file_names: Sequence[str]) -> dict[str, list[str]]:
    """Header of each chosen file, from the folder listing (one small row per file)."""
    rows = (
        extract_files.where(F.col("file_name").isin(list(file_names)))
        .select("file_name", "column_names")
        .collect()
    )
    return {r.file_name: list(r.column_names or []) for r in rows}
