"""Round trips through the CSV source and the CSV sink."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salecast.sources import files, schemas
from salecast.sources.tables import RetailTables
from support import data_dir


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_sales_csv_round_trip(spark, scratch):
    sales = RetailTables(spark, data_dir("sf0.001")).sales
    files.write_csv(sales, f"{scratch}/sales")
    back = files.read_sales_csv(spark, f"{scratch}/sales")
    assert back.schema == schemas.SALES
    assert _multiset(back) == _multiset(sales)


def test_forecast_pairs_csv_round_trip(spark, scratch):
    pairs = RetailTables(spark, data_dir("sf0.001")).forecast_pairs
    files.write_csv(pairs, f"{scratch}/pairs", single_file=True)
    assert _multiset(files.read_forecast_pairs_csv(spark, f"{scratch}/pairs")) == _multiset(pairs)


def test_indexed_csv_with_quoted_tags(spark, scratch):
    path = f"{scratch}/holidays.csv"
    with open(path, "w") as out:
        out.write(',date,h_name,h_type\n0,2013-01-01,New Year,National holiday\n'
                  '1,2013-01-07,Christmas,"National holiday, Orthodox"\n')
    rows = files.read_holidays_csv(spark, path).collect()
    assert [r.h_type for r in rows] == ["National holiday", "National holiday, Orthodox"]
    assert files.read_holidays_csv(spark, path, drop_index=True).columns == [
        "date", "h_name", "h_type"]


def test_csv_keeps_every_text_as_it_is(spark, scratch):
    texts = ["", None, " ", "  both ends ", 'say "hi"', '"', '""', "a,b", "two\nlines", "cr\r\nlf", "\ttab",
             "back\\slash", '\\"', "null", "é x", "\n", "#start"]
    schema = "text string, n double, at timestamp"
    rows = [(t, 0.1 + 0.2 if i % 2 else None, None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, schema).withColumn("at", F.expr("timestamp'2015-01-02 03:04:05.000006'"))
    files.write_csv(table, f"{scratch}/texts")
    back = files.read_csv(spark, f"{scratch}/texts", table.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_csv_with_a_value_of_the_wrong_type_is_refused(spark, scratch):
    files.write_csv(spark.createDataFrame([("x",)], "n string"), f"{scratch}/wrong")
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_csv(spark, f"{scratch}/wrong", StructType([StructField("n", LongType())])).collect()


def test_report_counts_each_column_on_its_own(spark):
    rows = [(1, "a"), (1, None), (None, "a"), (2, "bc"), (2, "")]
    report = files.column_report({"t": spark.createDataFrame(rows, "n long, text string"),
                                  "none": spark.createDataFrame([], "text string")})
    assert [tuple(r) for r in report.collect()] == [
        ("t", "n", 5, 1, 2, None), ("t", "text", 5, 1, 3, 4), ("none", "text", 0, 0, 0, 0)]
    # An Expand would copy whole rows for every column and hold them in memory.
    assert "Expand" not in report._jdf.queryExecution().toString()
