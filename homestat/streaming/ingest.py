"""Structured Streaming ingest of sold extract rows into the enriched table.

Extract files land in a folder (one landing file per extract file, with its
``source_file``). A file stream picks up new files; each micro-batch is merged by
``foreachBatch`` into a target table partitioned by extract month:

* rows are kept only for the window's exact sold names (plain or ``_filled``),
  residential, with the close date parsed and the month's rate attached;
* rows are written to partitions keyed by month, source file and batch with dynamic
  partition overwrite, so a replayed batch rewrites its own content alone, and a file
  that arrives in several batches keeps all its parts;
* a small state table lists the files of each batch, in a partition of its own that is
  written after the batch's rows. A ``_filled`` reissue outranks the plain file of its
  month whenever it arrives. Readers keep only the winning file of each month (a
  broadcast semi-join on the partition columns, so others are pruned, not read).

A target belongs to one checkpoint, whose batch numbers its partitions carry.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homestat.operators.prepare import coerce_dates, residential_filter
from homestat.operators.rates import attach_monthly_rate
from homestat.schema import SOLD_COLUMNS
from homestat.sources.extracts import null_missing_tokens
from homestat.sources.manifest import FILLED_SUFFIX, SOLD_PREFIX, month_window

log = logging.getLogger(__name__)

SOLD_OUTPUT_COLUMNS = [c for c in SOLD_COLUMNS if c not in ("lonfilled", "latfilled")]
STATE_SCHEMA = "month string, source_file string, file_rank int"


def window_sold_names(extract_files: DataFrame, as_of=None, rule: str = "enrich") -> dict[str, tuple[str, int]]:
    """``{file name: (month, rank)}`` of the sold names a window accepts (rank 2 = reissue)."""
    months = [r.month for r in month_window(extract_files, as_of).where(F.col("rule") == rule).collect()]
    names = {}
    for m in months:
        names[f"{SOLD_PREFIX}{m}.csv"] = (m, 1)
        names[f"{SOLD_PREFIX}{m}{FILLED_SUFFIX}.csv"] = (m, 2)
    return names


def _state_path(target_dir: str) -> str:
    return os.path.join(target_dir.rstrip("/") + "_state")


def read_state(spark: SparkSession, target_dir: str) -> DataFrame:
    """The winning file of each month so far; none before the first batch."""
    try:
        seen = spark.read.schema(STATE_SCHEMA).parquet(_state_path(target_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATE_SCHEMA)
    best = seen.groupBy("month").agg(F.max(F.struct("file_rank", "source_file")).alias("best"))
    return best.select("month", "best.source_file", "best.file_rank")


def enrich_batch(batch: DataFrame, names: dict[str, tuple[str, int]], monthly_rates: DataFrame) -> DataFrame:
    """Chosen-name, residential, rate-enriched rows of a batch with their month and file rank."""
    lookup = batch.sparkSession.createDataFrame(
        [(n, m, r) for n, (m, r) in names.items()], "source_file string, __month string, __rank int"
    )
    present = set(batch.columns)
    rows = batch.select(
        "source_file", *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in SOLD_COLUMNS]
    )
    rows = residential_filter(null_missing_tokens(rows))
    rows = rows.join(F.broadcast(lookup), "source_file")
    rows = coerce_dates(rows.select("source_file", "__month", "__rank", *SOLD_OUTPUT_COLUMNS), ["CloseDate"])
    return attach_monthly_rate(rows, monthly_rates, "CloseDate")


def _write_batch(rows: DataFrame, batch_id: int, keys: list[str], path: str) -> None:
    """Write rows to partitions of this batch; those of other batches stay untouched."""
    rows = rows.withColumn("__batch", F.lit(batch_id))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys, "__batch").parquet(path)


def merge_batch(
    batch: DataFrame, target_dir: str, names: dict[str, tuple[str, int]], monthly_rates: DataFrame, batch_id: int
) -> list[str]:
    """Merge one micro-batch; returns the months whose content may have changed."""
    spark = batch.sparkSession
    arrived = [r.source_file for r in batch.select("source_file").distinct().collect() if r.source_file in names]
    if not arrived:
        return []
    rows = enrich_batch(batch.where(F.col("source_file").isin(arrived)), names, monthly_rates)
    missing = Observation("missing_rates")
    rows = rows.drop("__rank").observe(missing, F.count_if(F.col("rate_30yr_fixed").isNull()).alias("rows"))
    _write_batch(rows, batch_id, ["__month", "source_file"], target_dir)
    state = spark.createDataFrame([(names[f][0], f, names[f][1]) for f in sorted(arrived)], STATE_SCHEMA)
    _write_batch(state.coalesce(1), batch_id, [], _state_path(target_dir))
    months = sorted({names[f][0] for f in arrived})
    if missing.get["rows"]:
        log.warning("%d ingested sold rows of months %s have no monthly rate", missing.get["rows"], months)
    return months


def start_sold_ingest(
    spark: SparkSession,
    landing_dir: str,
    landing_schema,
    extract_files: DataFrame,
    monthly_rates: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    as_of=None,
    on_merged=None,
) -> StreamingQuery:
    """Start the ingest stream over ``landing_dir``; processes what is available, then stops.

    ``on_merged(spark, changed_months)`` runs after each merge that changed the table,
    for derived tables that follow the enriched one.
    """
    names = window_sold_names(extract_files, as_of)
    rates = monthly_rates

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = merge_batch(batch, target_dir, names, rates, batch_id)
        if changed and on_merged is not None:
            on_merged(batch.sparkSession, changed)

    stream = spark.readStream.schema(landing_schema).parquet(landing_dir)
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_rows(spark: SparkSession, target_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rows of ``table_dir`` (default the target) from each month's winning file only."""
    state = read_state(spark, target_dir).select(F.col("month").alias("__month"), "source_file")
    table = spark.read.parquet(table_dir or target_dir)
    return table.join(F.broadcast(state), ["__month", "source_file"], "left_semi")


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested enriched sold table, columns as the batch enrichment."""
    return current_rows(spark, target_dir).select(*SOLD_OUTPUT_COLUMNS, "year_month", "rate_30yr_fixed")
