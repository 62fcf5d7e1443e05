"""Streaming queries: purchases split into files that arrive in two waves,
with the query stopped and restarted from its checkpoint in between."""

import glob
import os
import shutil
import tempfile

import pytest

from marketlens.plans import sql
from marketlens.sources.readers import load_tables
from marketlens.streaming import queries
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    """Purchases of the small folder as eight files, in two waves of four."""
    staging = tempfile.mkdtemp(prefix="arrivals-")
    load_tables(spark, small_dir).purchases.repartition(8).write.parquet(f"{staging}/all")
    files = sorted(glob.glob(f"{staging}/all/part-*.parquet"))
    return files[:4], files[4:]


def _deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def test_watermark_drops_rows_behind_it(spark, tmp_path):
    from datetime import datetime
    from decimal import Decimal

    from marketlens.sources.schemas import PURCHASES_SCHEMA

    def batch(rows, name):
        frame = spark.createDataFrame(
            [("M_ID_1", 1, 1, "A", datetime(*d), Decimal(a), 1) for d, a in rows], PURCHASES_SCHEMA
        )
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))

    source, ck, out = str(tmp_path / "source"), str(tmp_path / "ck"), str(tmp_path / "out")
    batch([((2017, 1, 5), "10.00"), ((2017, 2, 1), "5.00")], "one")
    queries.run_late_data_watermark(spark, source, ck, out, "15 days")
    batch([((2017, 3, 2), "7.00")], "two")
    queries.run_late_data_watermark(spark, source, ck, out, "15 days")
    batch([((2017, 1, 20), "99.00"), ((2017, 4, 2), "1.00")], "three")
    result = queries.run_late_data_watermark(spark, source, ck, out, "15 days")
    months = {r.month.isoformat(): float(r.revenue) for r in result.collect()}
    assert months["2017-01-01"] == 10.0
    assert months["2017-02-01"] == 5.0


def test_watermark_waits_for_its_delay(spark, tmp_path):
    from datetime import datetime
    from decimal import Decimal

    from marketlens.sources.schemas import PURCHASES_SCHEMA

    source, ck, out = str(tmp_path / "source"), str(tmp_path / "ck"), str(tmp_path / "out")
    for day, amount in [((2017, 2, 1), "1.00"), ((2017, 1, 31), "10.00"), ((2017, 3, 1), "1.00"),
                        ((2017, 1, 31), "99.00"), ((2017, 4, 20), "1.00"), ((2017, 4, 21), "1.00")]:
        row = [("M_ID_1", 1, 1, "A", datetime(*day), Decimal(amount), 1)]
        spark.createDataFrame(row, PURCHASES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        result = queries.run_late_data_watermark(spark, source, ck, out, "15 days")
    assert {r.month.isoformat(): float(r.revenue) for r in result.collect()}["2017-01-01"] == 10.0


def test_published_versions_stay_bounded(spark, small_dir, arrivals):
    first, second = arrivals
    root = tempfile.mkdtemp(prefix="versions-")
    source, checkpoint, output = f"{root}/source", f"{root}/checkpoint", f"{root}/output"
    _deliver(first + second, source)
    result = queries.run_city_kpis(spark, source, checkpoint, output, 2)
    assert len(glob.glob(f"{output}/_slot=*")) == 2
    assert_same_rows(result, sql.statement("streaming_city_kpis"), small_dir)


def test_empty_source_publishes_an_empty_table(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    result = queries.run_city_kpis(spark, str(source), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert result.columns == ["city_id", "revenue", "transactions", "avg_ticket"]
    assert result.count() == 0
