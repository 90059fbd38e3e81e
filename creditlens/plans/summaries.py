"""Stored daily summaries of delivered principals, from which any range of days is answered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import is_finite
from creditlens.sources.tables import job_output_dir, read_records

#: Size of a quantile sketch.  The rank of an answer is off by about 0.2 percent of the values,
#: also after sketches are merged.
SKETCH_SIZE = 2000


def _day() -> Column:
    """UTC day on which a record was received."""
    return F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))


def daily_summaries(records: DataFrame) -> DataFrame:
    """For each UTC day of delivery with a principal: ``day``, their number ``n`` and a quantile ``sketch``.

    Records that are the same in every column count once; missing and infinite principals don't count.
    """
    return (records.distinct().where(is_finite("total_loan")).groupBy(_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("total_loan", SKETCH_SIZE).alias("sketch")))


def store_new_days(records: DataFrame, path: str) -> DataFrame:
    """Add the days that ``path`` lacks, and return all summaries stored there.

    Each day lies in a folder of its own.  Days that are stored stay as they are and their
    records are not read again, so call this once a day's deliveries are complete.
    """
    spark = records.sparkSession
    schema = "day date, n long, sketch binary"
    # An empty first part makes the folder, so that a first run reads it like any later one.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("day").parquet(path)
    stored = spark.read.schema(schema).parquet(path).select("day").distinct()
    new = records.join(F.broadcast(stored), _day() == F.col("day"), "left_anti")
    daily_summaries(new).repartition("day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(schema).parquet(path)


def rolling_quantiles(summaries: DataFrame, days: int, ranks: Sequence[float]) -> DataFrame:
    """Quantiles over so many days up to each stored one: ``day``, ``p``, ``n`` and ``value``."""
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    windows = (summaries.select(reached.alias("day"), "n", "sketch").join(summaries.select("day"), "day", "left_semi")
               .groupBy("day").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")))
    asked = F.array(*map(F.lit, ranks))
    answers = F.arrays_zip(asked.alias("p"), F.kll_sketch_get_quantile_double("sketch", asked).alias("value"))
    return windows.select("day", "n", F.explode(answers).alias("a")).select("day", "a.p", "n", "a.value")


def rolling_amount_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of principals over the last 30 days of deliveries.

    The daily summaries are kept in ``<out>/summaries``; a later run with the same ``out_dir``
    only reads the days that came since.
    """
    out = job_output_dir(spark, "rolling_amount_quantiles", out_dir)
    return rolling_quantiles(store_new_days(read_records(spark, data_dir), f"{out}/summaries"), 30, (0.1, 0.5, 0.9))
