"""Missing hours don't depend on the clock changes of the session's time zone."""

from gridframe.plans.checks import load_quality_report_job


def test_missing_hours(spark, root):
    def report():
        rows = load_quality_report_job(spark, f"{root}/sf0.001").select("channel_id", "year", "missing_hours").collect()
        return sorted(map(tuple, rows), key=str)

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        plain = report()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert report() == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
