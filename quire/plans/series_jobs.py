"""Economic series jobs: revision handling, calendars, features, seasonal
adjustment and month encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import INTERVALS, interval_number, interval_start
from quire.operators import timeseries as ts
from quire.session import new_output_dir, write_and_read
from quire.sources.tables import read_table


def series_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar of the latest revision of every series."""
    return ts.complete_calendar(ts.latest_revision(read_table(spark, data_dir, "series_obs")))


def series_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table per (series, period), written and returned read back."""
    feats = ts.series_features(series_calendar(spark, data_dir))
    return write_and_read(feats, new_output_dir(spark, "series_features"))


def lagged_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged year and quarter growth of every series, as drivers for
    forecasting models; written and returned read back."""
    feats = ts.lagged_growth(series_calendar(spark, data_dir))
    return write_and_read(feats, new_output_dir(spark, "lagged_growth"))


def seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series adjusted by the ratio to a centred 12-month moving average."""
    return ts.seasonal_adjust(series_calendar(spark, data_dir))


def month_index_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation periods as months since January 1970, and back."""
    periods = series_calendar(spark, data_dir).select("period").distinct()
    return periods.select("period", interval_number("period", "M").alias("month_index")).withColumn(
        "back", interval_start("month_index", "M")
    )


def shifted_dates(parts: DataFrame, shift: int = 1) -> DataFrame:
    """Dates built from (year, month, day), numbered by day, month and year,
    and the first day of the interval ``shift`` intervals on."""
    dates = parts.select(F.make_date("year", "month", "day").alias("date"))
    rows = F.array(*[F.struct(
        F.lit(i).alias("interval"),
        interval_number("date", i).alias("number"),
        (interval_number("date", i) + shift).alias("shifted"),
        interval_start(interval_number("date", i) + shift, i).alias("shifted_date"),
    ) for i in INTERVALS])
    return dates.select("date", F.inline(rows))


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every series for the year after its last period, and of its
    last year from the years before; written with the mean relative error of
    each series in that last year."""
    out = new_output_dir(spark, "series_forecast")
    forecast = write_and_read(ts.seasonal_forecast(series_calendar(spark, data_dir)), f"{out}/forecast")
    ts.forecast_error(forecast).write.mode("errorifexists").parquet(f"{out}/error")
    return forecast


def series_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all observations into the keyed table, then merge them again;
    the second merge leaves the table unchanged."""
    obs = read_table(spark, data_dir, "series_obs")
    root = new_output_dir(spark, "series_table")
    first = write_and_read(ts.merge_revisions(None, obs), f"{root}/v1")
    second = write_and_read(ts.merge_revisions(first, obs), f"{root}/v2")
    return second.drop("vintages")
