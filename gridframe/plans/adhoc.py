"""Ad hoc SQL over named tables: each DataFrame becomes a temporary view of
the session, and the statement runs on Spark with named parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str,
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``text`` (``:name``
    parameters bound from ``args``, never spliced into the text)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))
