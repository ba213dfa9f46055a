"""CSV exports: lossless round trip and CSV-fed pipeline runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from subscriber_analytics import schemas
from subscriber_analytics.operators.missing_values import missing_value_report, present
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources.csv_files import read_csv_table, write_csv_export
from subscriber_analytics.sources.exports import read_export

from .compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def csv_folder(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    for table in (schemas.CUSTOMERS, schemas.BILLING, schemas.SESSIONS):
        raw = read_export(spark, sf001, table, with_order=False)
        # One file per table keeps the delivery order of the Parquet export.
        write_csv_export(raw.coalesce(1), f"{folder}/{table}.csv")
    return folder


def test_csv_fed_run_equals_parquet_run(spark, sf001, csv_folder):
    assert_same(spark_rows(jobs.full_run_cleaned(spark, csv_folder)), spark_rows(jobs.full_run_cleaned(spark, sf001)))
    # A blank currency is a missing value in a CSV export, so it lands as NGN.
    from_csv = jobs.ingest_billing(spark, csv_folder)
    raw = read_export(spark, sf001, schemas.BILLING, with_order=False)
    blank_ids = raw.where(F.trim(F.col("currency")) == "").select("transaction_id")
    from_parquet = jobs.ingest_billing(spark, sf001).join(blank_ids, "transaction_id", "left_anti")
    assert_same(spark_rows(from_csv.join(blank_ids, "transaction_id", "left_anti")), spark_rows(from_parquet))
    blanks = from_csv.join(blank_ids, "transaction_id", "left_semi").select("currency").distinct().collect()
    assert {r[0] for r in blanks} <= {"NGN", ""}


def test_files_without_line_breaks_are_split(spark, csv_folder):
    def read():
        return read_export(spark, csv_folder, schemas.BILLING)

    whole = read().orderBy("delivery_seq").drop("delivery_seq").collect()
    settings = {"subscriber_analytics.csv.lineBreaks": "false", "spark.sql.files.maxPartitionBytes": "100k"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert read().rdd.getNumPartitions() > 4
        assert read().orderBy("delivery_seq").drop("delivery_seq").collect() == whole
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_csv_null_tokens_and_float_keys(spark):
    # Made-up rows in the style of a spreadsheet export: NA for gaps, keys as floats.
    text = (
        "transaction_id,customer_id,amount,currency,transaction_date\n"
        '1,7.0,10.50,NA,2024-01-01 00:00:00\n'
        '2,,NULL,"",2024-01-02 00:00:00.123456\n'
        '3,8,3,  ngn ,2024-01-03T00:00:00\n'
    )
    folder = tempfile.mkdtemp(prefix="run-csvtext-")
    with open(f"{folder}/billing.csv", "w") as f:
        f.write(text)
    rows = read_csv_table(spark, f"{folder}/billing.csv", schemas.BILLING_SCHEMA).drop("delivery_seq").collect()
    assert [tuple(r) for r in rows][0][:4] == (1, 7, rows[0][2], None)
    assert float(rows[0]["amount"]) == 10.5
    assert rows[1]["customer_id"] is None and rows[1]["amount"] is None and rows[1]["currency"] is None
    assert rows[2]["currency"] == "  ngn "
    keep_blank = read_csv_table(spark, f"{folder}/billing.csv", schemas.BILLING_SCHEMA, null_tokens=["NA", "NULL"])
    assert [r["currency"] for r in keep_blank.collect()] == [None, "", "  ngn "]


def test_fractional_key_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="run-csvtext-")
    with open(f"{folder}/c.csv", "w") as f:
        f.write("customer_id,name,email,country,created_at\n7.5,a,b,c,2024-01-01 00:00:00\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_csv_table(spark, f"{folder}/c.csv", schemas.CUSTOMERS_SCHEMA).collect()
    lenient = read_csv_table(spark, f"{folder}/c.csv", schemas.CUSTOMERS_SCHEMA, lenient=True)
    assert lenient.select(F.col("customer_id")).first()[0] is None


def test_every_missing_value_marker(spark, tmp_path):
    # Made-up names: the markers of the exporting tool, then texts that only look like them.
    markers = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", ""]
    texts = [" NA", "na", "none", "Null", "#n/a"]
    lines = [f'{k},"{name}",,,2024-01-01 00:00:00' for k, name in enumerate(markers + texts)]
    (tmp_path / "c.csv").write_text("\n".join(["customer_id,name,email,country,created_at", *lines]))
    rows = sorted(read_csv_table(spark, f"{tmp_path}/c.csv", schemas.CUSTOMERS_SCHEMA).select("customer_id", "name").collect())
    assert [r["name"] for r in rows] == [None] * len(markers) + texts


def test_report_compares_presence_alone_and_reads_compressed_files(spark, tmp_path):
    # Made-up accounts; "NA" is a country that the file's reader takes for a missing value.
    rows = [(1, "Ada", "a@x.example", "NA", None), (2, None, "b@x.example", "Ghana", None)]
    exported = spark.createDataFrame(rows, schemas.CUSTOMERS_SCHEMA)
    write_csv_export(exported, f"{tmp_path}/c.csv", "gzip")
    assert list((tmp_path / "c.csv").glob("*.csv.gz"))
    read = read_csv_table(spark, f"{tmp_path}/c.csv", schemas.CUSTOMERS_SCHEMA).drop("delivery_seq")
    small = [present(df, schemas.CUSTOMERS) for df in (read, exported)]
    assert {t for c, t in small[0].dtypes if c != "customer_id"} == {"boolean"}
    report = missing_value_report(schemas.CUSTOMERS, read, *small)
    assert {r["column_name"]: tuple(r)[2:] for r in report.collect()} == {
        "customer_id": (2, 0, 0, 2), "name": (2, 0, 1, 1), "email": (2, 0, 0, 2), "country": (2, 1, 1, 1), "created_at": (2, 0, 2, 0)
    }
