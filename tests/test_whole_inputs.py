"""Jobs see all of their inputs: added columns, late header rows and later years."""

from pyspark.sql import functions as F

from gridframe.plans.emissions import assumption_series
from gridframe.plans.register import register_search_job
from gridframe.plans.reports import export_reports
from gridframe.plans.runs import input_fingerprints
from gridframe.sources.sheets import detect_header


def test_added_columns_count(spark, root, scratch_dir):
    source = f"{root}/sf0.001"
    register = spark.read.parquet(f"{source}/plant_register.parquet")
    register.withColumn("note", F.when(F.col("plant_id") % 50 == 0, "Needle")).withColumn("heat_rate", F.lit(1e30)).write.parquet(
        f"{scratch_dir}/plant_register.parquet")
    found = register_search_job(spark, scratch_dir, "needle")
    assert found.count() == register.where("plant_id % 50 = 0").count() > 0
    register.withColumn("note", F.lit(None).cast("string")).write.parquet(f"{scratch_dir}/more/plant_register.parquet")
    before, after = (input_fingerprints(spark, d, ["plant_register"]).first() for d in (source, f"{scratch_dir}/more"))
    assert before != after
    prices = spark.read.parquet(f"{source}/zone_prices.parquet").withColumn("note", F.lit("kept"))
    prices.write.parquet(f"{scratch_dir}/zone_prices.parquet")
    rows = export_reports(spark, scratch_dir, f"{scratch_dir}/out", ["zone_prices"], [2030]).first()["rows"]
    back = spark.read.option("header", True).csv(f"{scratch_dir}/out/zone_prices")
    assert back.where("note = 'kept'").count() == rows == prices.where("report_year = 2030").count()


def test_late_header_and_later_years(spark):
    cells = spark.createDataFrame([("f", "s", 40, 0, "Level"), ("f", "s", 41, 0, "x")], "file string, sheet string, row int, col int, value string")
    assert detect_header(cells, "^Level$").first().header_row == 40
    long = spark.createDataFrame([("FixedCost", "All", "All", "WT", 2061, 7.0)],
                                 "attribute string, level string, level_name string, type_key string, year int, value double")
    assert {r.year: r.value for r in assumption_series(long).collect()}[2061] == 7.0
