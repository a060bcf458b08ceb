"""Reshaping: year columns to rows, carry-forward across years, row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.sources.tables import year_columns


def unpivot_years(
    df: DataFrame, ids: Sequence[str], years: Sequence[str] | None = None, value: str = "value"
) -> DataFrame:
    """Wide ``y<year>`` columns to (ids..., year int, value) rows, nulls kept.

    Works row by row (``inline`` of an array of structs), so it needs no
    shuffle and keeps the input's partitioning.
    """
    years = list(years) if years is not None else year_columns(df)
    pairs = F.array(
        *[
            F.struct(F.lit(int(y[1:])).alias("year"), F.col(y).cast("double").alias(value))
            for y in years
        ]
    )
    return df.select(*ids, F.inline(pairs))


def carry_forward_years(
    df: DataFrame, ids: Sequence[str], years: Sequence[str] | None = None, value: str = "value"
) -> DataFrame:
    """Wide years to rows, each null year taking the nearest earlier value of
    the same row; leading nulls give no row.

    The fill runs inside each row with a higher-order ``aggregate`` over the
    year array, so no window or shuffle is needed whatever the table size.
    """
    years = list(years) if years is not None else year_columns(df)
    vals = F.array(*[F.col(y).cast("double") for y in years])
    filled = F.aggregate(
        vals,
        F.array().cast(T.ArrayType(T.DoubleType())),
        lambda acc, x: F.concat(
            acc, F.array(F.coalesce(x, F.try_element_at(acc, F.lit(-1))))
        ),
    )
    year_arr = F.array(*[F.lit(int(y[1:])) for y in years])
    zipped = F.arrays_zip(year_arr.alias("year"), filled.alias(value))
    out = df.select(*ids, F.inline(zipped))
    return out.where(F.col(value).isNotNull())


def with_row_number(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add a 0-based position in scan order, computed without a global sort.

    Each row gets a partition-local index from ``monotonically_increasing_id``;
    a small table of per-partition row counts (one row per partition) is
    summed into offsets and joined back, so the work stays distributed.
    The input is read twice, so it must give the same partitions each time:
    a checkpointed or file-read DataFrame does; a sort does not, so use
    ``number_rows`` for that, and ``file_positions`` for positions in files.
    """
    tagged = df.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    from pyspark.sql import Window

    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset", "_first")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_pid", "_mid", "_offset", "_first")
    )


def number_rows(df: DataFrame, order: Sequence, name: str = "row_no") -> DataFrame:
    """Add a 0-based position in ``order`` (which should be a total order).

    The sorted rows are checkpointed to the session's checkpoint folder first:
    numbering reads the input twice (per-partition counts, then positions),
    and a re-run sort may split rows across partitions differently.  The
    checkpoint fixes the partitions, so both reads agree and a lost executor
    recomputes from the saved rows.  The sort is range-partitioned, so no task
    holds all rows."""
    from gridframe import session

    session.checkpoint_dir(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    return with_row_number(fixed, name)


def file_positions(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add each row's 0-based position in its source, for a direct Parquet
    read: the row's index inside its file (``_metadata.row_index``) plus the
    rows of the files before it in path order.  Exact however the files are
    split into tasks, and the same on every re-read."""
    from pyspark.sql import Window

    m = df.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i"))
    files = m.groupBy("_f").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select("_f", F.coalesce(
        F.sum("_n").over(Window.orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    return m.join(F.broadcast(offsets), "_f").withColumn(name, (F.col("_o") + F.col("_i")).cast("long")) \
        .drop("_f", "_i", "_o")
