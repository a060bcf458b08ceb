"""Hourly zone load kept current while readings stream in.

Readings arrive as Parquet files in load order.  Each micro-batch:

1. matches its readings to zones;
2. merges them into the channel-hour table (per channel and hour the greatest
   ``(loaded_at, reading_id)`` wins) in one shuffle, rewriting only the
   months the batch touches;
3. recomputes the zone-hour sums of those months from the merged
   channel-hours and rewrites those months of the output table.

Both writes are idempotent: merging by maximum twice gives the same rows and
the sums are recomputed, never incremented.  A micro-batch replayed after a
crash therefore cannot double count, and the stream's checkpoint (source
offsets and commits) makes a restart resume where it stopped.  No watermark
is used, so a reading is never dropped however late it arrives.  The work per
batch is bounded by the months it touches, not by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridframe.plans.load import latest_readings, with_reason
from gridframe.sources.tables import SCHEMAS

MERGED_COLUMNS = ["channel_id", "ts", "loaded_at", "reading_id", "demand_mw", "area",
                  "zone", "zone_id", "usable"]
MONTH = ["cast(year(ts) AS int) AS year", "cast(month(ts) AS int) AS month"]
OUTPUT_COLUMNS = ["zone", "zone_id", "ts", "demand_mw", "channels"]


def _exists(spark: SparkSession, path: str, committed: bool = True) -> bool:
    """Whether ``path`` holds a table.  A plain write leaves ``_SUCCESS`` on
    commit; a dynamic partition overwrite does not (its marker goes to a
    staging folder), so partitioned tables are tested by their folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path
    fs = jpath(path).getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath(path + "/_SUCCESS" if committed else path))


def _overwrite_months(df: DataFrame, path: str) -> None:
    (df.sortWithinPartitions("year", "month").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))


def staged_batch(staging: str, batch_id: int) -> str:
    return f"{staging}/batch={batch_id}"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, zones: DataFrame, out_dir: str, staging: str | None = None) -> None:
    """Merge one micro-batch into the channel-hour and zone-hour tables.

    The merged channel-hours are first kept in ``staging``, so that a replay after a crash goes on from there."""
    hours_path = f"{out_dir}/channel_hours"
    out_path = f"{out_dir}/zone_hours"
    stage = staged_batch(staging or f"{out_dir}/_staging", batch_id)
    if not _exists(spark, f"{stage}/channel_hours"):
        tagged = with_reason(batch, zones)
        known = F.col("channel_id").isNotNull() & F.col("ts").isNotNull() & F.col("reading_id").isNotNull()
        usable = F.col("reason").isNull() & known
        marked = tagged.withColumns({
            "zone": F.when(usable, F.col("zone")), "zone_id": F.when(usable, F.col("zone_id")), "usable": usable,
        }).select(*MERGED_COLUMNS)
        if _exists(spark, hours_path, committed=False):
            # Collected, so that the scan opens the folders of these months alone; a join would read the whole history.
            months = [12 * r.year + r.month for r in batch.selectExpr(*MONTH).distinct().collect() if r.year is not None]
            old = spark.read.parquet(hours_path).where((12 * F.col("year") + F.col("month")).isin(months))
            marked = old.select(*MERGED_COLUMNS).unionByName(marked)
        merged = latest_readings(marked).selectExpr("*", *MONTH)
        merged.write.mode("overwrite").parquet(f"{stage}/channel_hours")
    staged = spark.read.parquet(f"{stage}/channel_hours")
    # Only months with rows are overwritten.  A month's unusable readings add up to one row without a zone,
    # so that a month whose last usable reading was revised away loses its old hours.
    usable = [F.when(F.col("usable"), F.col(c)).alias(c) for c in ("zone", "zone_id", "ts", "demand_mw")]
    sums = staged.select("year", "month", *usable).groupBy("zone", "zone_id", "ts", "year", "month").agg(
        F.sum("demand_mw").alias("demand_mw"), F.count("ts").cast("int").alias("channels"))
    _overwrite_months(staged, hours_path)
    _overwrite_months(sums, out_path)


def start_hourly_load_stream(
    spark: SparkSession, source_dir: str, zones: DataFrame, out_dir: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet files in ``source_dir``.

    Batches are numbered from 0 in each checkpoint, so they are staged beside it: a new checkpoint over the
    same output never meets the batches of an earlier one."""
    zones, staging = zones.cache(), f"{checkpoint}/staging"
    written: list[str] = []

    def work(batch: DataFrame, batch_id: int) -> None:
        # The batch before is committed by now, so what this run staged for it isn't needed again.
        while written:
            path = spark._jvm.org.apache.hadoop.fs.Path(written.pop())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        stage = staged_batch(staging, batch_id)
        if not _exists(spark, stage, committed=False):
            written.append(stage)
        process_batch(spark, batch, batch_id, zones, out_dir, staging)

    stream = (
        spark.readStream.schema(SCHEMAS["load_readings"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The zone-hour table the stream maintains."""
    return spark.read.parquet(f"{out_dir}/zone_hours").where("zone is not null").select(*OUTPUT_COLUMNS)
