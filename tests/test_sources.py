"""Reading purchases and the merchant CSV export."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.sources import SchemaError, import_purchases, read_merchants_csv, read_purchases, write_merchants_csv
from tests.frames import merchants, purchase, purchases


def test_missing_column_fails_before_reading(spark, tmp_path):
    purchases(spark, [purchase()]).drop("installments").write.parquet(str(tmp_path / "p"))
    with pytest.raises(SchemaError, match="installments"):
        read_purchases(spark, str(tmp_path / "p"))


def test_unusable_type_fails(spark, tmp_path):
    frame = purchases(spark, [purchase()]).withColumn("purchase_amount", F.array(F.lit(1)))
    frame.write.parquet(str(tmp_path / "p"))
    with pytest.raises(SchemaError, match="purchase_amount"):
        read_purchases(spark, str(tmp_path / "p"))


def test_extra_columns_ignored_and_bad_dates_become_null(spark, tmp_path):
    schema = (
        "merchant_id string, city_id int, state_id int, category string, purchase_date string, "
        "purchase_amount decimal(18,2), installments int, extra int"
    )
    rows = [("M1", 1, 1, "A", "junk", None, 1, 9), ("M2", 1, 1, "A", "2017-05-01 08:30:00", None, 1, 9)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "p"))
    got = read_purchases(spark, str(tmp_path / "p"))
    assert "extra" not in got.columns
    assert dict(got.dtypes)["purchase_date"] == "timestamp_ntz"
    dates = {r.merchant_id: r.purchase_date for r in got.collect()}
    assert dates == {"M1": None, "M2": dt.datetime(2017, 5, 1, 8, 30)}


def test_ids_stay_text_exactly(spark, tmp_path):
    # Made-up merchant rows with awkward spellings for the test.
    rows = [
        ("007", "Zero, Zero & Seven"),
        (" M_ID_pad ", '  say "hi"  '),
        ("m_id_lower", ""),
        ("M_ID_ü", None),
        ("M_ID_dup", "Same"),
        ("M_ID_dup", "Same"),
    ]
    path = str(tmp_path / "csv")
    write_merchants_csv(merchants(spark, rows), path)
    back = read_merchants_csv(spark, path)
    assert dict(back.dtypes) == {"merchant_id": "string", "merchant_name": "string"}
    expected = sorted([(i, n if n else None) for i, n in rows], key=str)
    assert sorted([tuple(r) for r in back.collect()], key=str) == expected


def test_merchant_columns_are_declared_not_taken_from_the_file(spark, tmp_path):
    # Made-up exports for the test.
    for name, text in {"good": "merchant_id,merchant_name\n007,Bond\n", "other": "merchant_id,city\n007,London\n", "wide": "x,merchant_id,merchant_name\n1,007,Bond\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("declared", "reading a list with declared columns")
    good = read_merchants_csv(spark, str(tmp_path / "good.csv"))
    assert not tracker.getJobIdsForGroup("declared")  # inferring columns would have read the file
    spark.sparkContext.setJobGroup("", "")
    assert [tuple(r) for r in good.collect()] == [("007", "Bond")]
    with pytest.raises(Exception, match="(?i)header"):
        read_merchants_csv(spark, str(tmp_path / "other.csv")).collect()
    wide = read_merchants_csv(spark, str(tmp_path / "wide.csv"), columns=("x", "merchant_id", "merchant_name"))
    assert [tuple(r) for r in wide.collect()] == [("007", "Bond")]


MAPPING = {
    "plan": "installments", "shop": "merchant_id", "town": "city_id", "region": "state_id", "group": "category",
    "sold_at": "purchase_date", "amount": "purchase_amount",
}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_export_of_another_system_becomes_a_purchases_table(spark, tmp_path, zone):
    # Made-up sales for the test; the shops' summer time is in force on the first date only.
    times = ["2017-12-31T23:30:00Z", "2017-07-01T01:00:00Z", None]
    export = spark.createDataFrame([(t,) for t in times], "sold_at string").selectExpr(
        "12 AS plan", "' m_1 ' AS shop", "'note' AS extra", "CAST(sold_at AS timestamp) AS sold_at", "7 AS town",
        "-1 AS region", "CAST(NULL AS string) AS `group`", "CAST('1.20' AS decimal(18,2)) AS amount",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = import_purchases(export, MAPPING, str(tmp_path / "p"), "America/Sao_Paulo").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.purchase_date for r in found} == {dt.datetime(2017, 12, 31, 21, 30), dt.datetime(2017, 6, 30, 22, 0), None}
    assert {(r.merchant_id, r.city_id, r.state_id, r.category, str(r.purchase_amount), r.installments) for r in found} == {
        (" m_1 ", 7, -1, None, "1.20", 12)
    }


def test_missing_mapped_column_fails_before_anything_is_written(spark, tmp_path):
    export = purchases(spark, [purchase()]).toDF(*[c for c in ("shop", "town", "region", "group", "sold_at", "amount", "plan")])
    for frame, mapping in ((export.drop("amount"), MAPPING), (export, {k: v for k, v in MAPPING.items() if k != "amount"})):
        with pytest.raises(SchemaError, match="amount"):
            import_purchases(frame, mapping, str(tmp_path / "p"))
    assert not (tmp_path / "p").exists()
