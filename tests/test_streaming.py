"""The merge of arriving files, batch by batch, on small made-up rows."""

import pytest

from homestat.schema import SOLD_COLUMNS
from homestat.streaming.ingest import merge_batch, read_ingested

PLAIN, FILLED, LATER = "CRMLSSold202501.csv", "CRMLSSold202501_filled.csv", "CRMLSSold202502.csv"
NAMES = {PLAIN: ("202501", 1), FILLED: ("202501", 2), LATER: ("202502", 1)}


@pytest.fixture
def merge(spark, tmp_path):
    rates = spark.createDataFrame([("2025-01", 6.5)], "year_month string, rate_30yr_fixed double")

    def run(batch_id, name, keys):
        schema = ", ".join(f"{c} string" for c in dict.fromkeys(["source_file", *SOLD_COLUMNS]))
        row = {"source_file": name, "PropertyType": "Residential", "CloseDate": "2025-01-05"}
        rows = spark.createDataFrame([row | {"ListingKey": k} for k in keys], schema)
        merge_batch(rows, str(tmp_path / "sold"), NAMES, rates, batch_id)
        return sorted(r[0] for r in read_ingested(spark, str(tmp_path / "sold")).select("ListingKey").collect())

    return run


def test_file_in_two_batches_keeps_both_parts(merge):
    merge(0, PLAIN, ["1", "2"])
    assert merge(1, PLAIN, ["3"]) == ["1", "2", "3"]


def test_replayed_batch_changes_nothing(merge):
    merge(0, PLAIN, ["1"])
    merge(1, LATER, ["5"])
    assert merge(1, LATER, ["5"]) == ["1", "5"]


def test_reissue_wins_before_and_after_the_plain_file(merge):
    merge(0, PLAIN, ["1"])
    assert merge(1, FILLED, ["1", "2"]) == ["1", "2"]
    assert merge(2, PLAIN, ["9"]) == ["1", "2"]
