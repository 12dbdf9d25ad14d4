"""Time-series features for revised economic series: period parsing, latest
revision, gap-free calendars, lag/growth/log features, seasonal adjustment by
ratio to a centred moving average, month encodings and keyed upserts.

Windows are partitioned by series, so each task holds one series' calendar
(bounded by its number of periods), never a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.dates import interval_number
from quire.sources.tables import first_by


def parse_period(period) -> Column:
    """First day of the period: 'YYYY Qn' (any case, any spacing) gives month
    3n; 'YYYY-MM' and 'YYYY-MM-01' give that month."""
    p = F.upper(F.regexp_replace(F.trim(F.col(period) if isinstance(period, str) else period), "\\s+", " "))
    q = F.regexp_extract(p, "^(\\d{4}) ?Q([1-4])$", 0) != ""
    year_q = F.regexp_extract(p, "^(\\d{4}) ?Q([1-4])$", 1).cast("int")
    quarter = F.regexp_extract(p, "^(\\d{4}) ?Q([1-4])$", 2).cast("int")
    m = F.regexp_extract(p, "^(\\d{4})-(\\d{2})(-01)?$", 0) != ""
    year_m = F.regexp_extract(p, "^(\\d{4})-(\\d{2})(-01)?$", 1).cast("int")
    month = F.regexp_extract(p, "^(\\d{4})-(\\d{2})(-01)?$", 2).cast("int")
    return (
        F.when(q, F.make_date(year_q, quarter * 3, F.lit(1)))
        .when(m & (month >= 1) & (month <= 12), F.make_date(year_m, month, F.lit(1)))
    )


def latest_revision(obs: DataFrame) -> DataFrame:
    """One row per (series_id, period_date): the latest vintage, ties to the
    larger value with nulls lowest."""
    o = obs.withColumn("period_date", parse_period("period")).where(F.col("period_date").isNotNull())
    value_rank = F.coalesce(
        F.when(F.isnan("value"), F.lit(float("inf"))).otherwise(F.col("value")), F.lit(float("-inf"))
    )
    return first_by(o, ["series_id", "period_date"], [-F.unix_micros("vintage_ts"), -value_rank])


def complete_calendar(latest: DataFrame) -> DataFrame:
    """Every period from each series' first to last at its frequency (3 or 1
    months), missing periods with null value; NaN and negatives become null.
    Also carries ``raw`` (the stored value)."""
    bounds = latest.groupBy("series_id").agg(
        F.min("period_date").alias("_lo"), F.max("period_date").alias("_hi"), F.first("freq").alias("freq"),
        F.first("measure").alias("measure"),
    )
    cal = bounds.select(
        "series_id", "freq", "measure",
        F.explode(F.expr("sequence(_lo, _hi, make_ym_interval(0, CASE WHEN upper(freq) = 'Q' THEN 3 ELSE 1 END))"))
        .alias("period"),
    )
    vals = latest.select("series_id", F.col("period_date").alias("period"), F.col("value").alias("raw"))
    out = cal.join(vals, ["series_id", "period"], "left")
    clean = F.when(F.col("raw").isNull() | F.isnan("raw") | (F.col("raw") < 0), F.lit(None)).otherwise(F.col("raw"))
    return out.withColumn("value", clean.cast("double"))


def _ln(x: Column) -> Column:
    return F.when(x > 0, F.log(x))


def series_features(calendar: DataFrame) -> DataFrame:
    """Lags 1..5 and growth, difference and log features per series."""
    w = Window.partitionBy("series_id").orderBy("period")
    x = F.col("value")
    df = calendar
    for k in range(1, 6):
        df = df.withColumn(f"lag{k}", F.lag("value", k).over(w))
    yoyrat = F.try_divide(x, F.col("lag4"))
    qoqrat = F.try_divide(x, F.col("lag1"))
    return df.select(
        "series_id", "period", "value", *[f"lag{k}" for k in range(1, 6)],
        yoyrat.alias("yoyrat"),
        (yoyrat - 1).alias("yoypct"),
        (x - F.col("lag4")).alias("yoydif"),
        qoqrat.alias("qoqrat"),
        (x - F.col("lag1")).alias("qoqdif"),
        _ln(x).alias("log"),
        F.when(x >= 0, F.sqrt(x)).alias("sqrt"),
        _ln(yoyrat).alias("yoyld"),
    )


def lagged_growth(calendar: DataFrame) -> DataFrame:
    """Growth of earlier quarters, known when a period is forecast.

    A quarter is one row of a quarterly series and three of a monthly one.
    Whatever is undefined (a missing value, a division by 0, the logarithm of
    0) is null.
    """
    w = Window.partitionBy("series_id").orderBy("period")
    quarterly = F.upper("freq") == "Q"
    lags = calendar.select("series_id", "period", "value", *[
        F.when(quarterly, F.lag("value", k).over(w)).otherwise(F.lag("value", 3 * k).over(w)).alias(f"q{k}")
        for k in (1, 2, 3, 5)
    ])

    def ratio(a: str, b: str) -> Column:
        r = F.try_divide(F.col(a), F.col(b))
        return F.when(~F.isnan(r) & (F.abs(r) < float("inf")), r)

    return lags.select(
        "series_id", "period", "value",
        (ratio("q1", "q5") - 1).alias("yoypctlag1"),
        (F.col("q1") - F.col("q5")).alias("yoydiflag1"),
        ratio("q1", "q2").alias("qoqratlag1"),
        (ratio("q1", "q2") - 1).alias("qoqpctlag1"),
        (ratio("q2", "q3") - 1).alias("qoqpctlag2"),
        _ln(ratio("value", "q1")).alias("qoqld"),
        _ln(ratio("q1", "q2")).alias("qoqldlag1"),
    )


def seasonal_adjust(calendar: DataFrame) -> DataFrame:
    """Ratio-to-moving-average adjustment of monthly series.

    trend = mean of the two 12-month means over offsets -6..5 and -5..6
    (both windows full); seasonal index per calendar month normalised to
    mean 1 per series; series with a negative stored value are rejected.
    """
    monthly = calendar.where(F.upper("freq") == "M")
    bad = monthly.where(F.col("raw") < 0).select("series_id").distinct()
    m = monthly.join(bad, "series_id", "left_anti")
    w = Window.partitionBy("series_id").orderBy("period")
    w1, w2 = w.rowsBetween(-6, 5), w.rowsBetween(-5, 6)
    full = (F.count("value").over(w1) == 12) & (F.count("value").over(w2) == 12)
    m = m.withColumn("trend", F.when(full, (F.avg("value").over(w1) + F.avg("value").over(w2)) / 2))
    m = m.withColumn("ratio", F.try_divide(F.col("value"), F.col("trend"))).withColumn("_month", F.month("period"))
    by_month = m.groupBy("series_id", "_month").agg(F.avg("ratio").alias("_s"))
    norm = by_month.groupBy("series_id").agg(F.avg("_s").alias("_norm"))
    idx = by_month.join(norm, "series_id").select(
        "series_id", "_month", F.try_divide(F.col("_s"), F.col("_norm")).alias("seasonal")
    )
    out = m.join(idx, ["series_id", "_month"], "left")
    seasadj = F.try_divide(F.col("value"), F.col("seasonal"))
    return out.select(
        "series_id", "period", "value", "trend", "seasonal",
        seasadj.alias("seasadj"), F.try_divide(seasadj, F.col("trend")).alias("irregular"),
    )


def seasonal_forecast(calendar: DataFrame) -> DataFrame:
    """(series_id, run, period, forecast, actual): run 'test' forecasts each
    series' last year from the periods before it, run 'next' the year after it.

    The logarithm of a series is taken as a straight line with an offset for
    each calendar month, fitted by least squares.  That needs only sums: the
    slope is the covariance with time over its variance, both within months.
    With under two years of values there is no forecast.
    """
    year = F.when(F.upper("freq") == "Q", 4).otherwise(12)
    back = F.row_number().over(Window.partitionBy("series_id").orderBy(F.col("period").desc()))
    rows = calendar.select("series_id", "period", "value", year.alias("year"), back.alias("back"))
    last = rows.where("back = 1").select("series_id", "period", "year", F.explode(F.sequence(F.lit(1), F.col("year"))).alias("k"))
    wanted = rows.where("back <= year").select("series_id", F.lit("test").alias("run"), "period", F.col("value").alias("actual")).unionByName(
        last.select("series_id", F.lit("next").alias("run"), F.add_months("period", (F.col("k") * 12 / F.col("year")).cast("int")).alias("period"),
                    F.lit(None).cast("double").alias("actual"))
    )
    time = (interval_number("period", "M") / 12).alias("t")
    known = rows.where("value is not null").withColumn(
        "run", F.explode(F.when(F.col("back") > F.col("year"), F.array(F.lit("test"), F.lit("next"))).otherwise(F.array(F.lit("next"))))
    ).select("series_id", "run", "year", F.month("period").alias("month"), time,
             F.when(F.col("value") < float("inf"), _ln(F.col("value"))).alias("y"))
    logs = F.col("y").isNotNull()
    by_month = known.groupBy("series_id", "run", "month").agg(
        F.first("year").alias("year"), F.count("*").alias("values"), F.count("y").alias("n"), F.avg("y").alias("y"),
        F.avg(F.when(logs, F.col("t"))).alias("t"), F.covar_pop("t", "y").alias("cov"), F.var_pop(F.when(logs, F.col("t"))).alias("var"),
    )
    n = F.col("n")
    line = by_month.groupBy("series_id", "run").agg(
        (F.sum("values") >= 2 * F.first("year")).alias("enough"),
        F.coalesce(F.try_divide(F.sum(n * F.col("cov")), F.sum(n * F.col("var"))), F.lit(0.0)).alias("slope"),
        F.try_divide(F.sum(n * F.col("y")), F.sum(n)).alias("all_y"), F.try_divide(F.sum(n * F.col("t")), F.sum(n)).alias("all_t"),
    )
    offsets = by_month.where("n > 0").select("series_id", "run", "month", "y", "t")
    log = F.coalesce("y", "all_y") + F.col("slope") * (interval_number("period", "M") / 12 - F.coalesce("t", "all_t"))
    # A series of zeros has no logarithms; it stays at zero.
    forecast = F.when(F.col("enough"), F.coalesce(F.exp(F.when(log > 700, 700.0).otherwise(log)), F.lit(0.0)))
    return (
        wanted.withColumn("month", F.month("period")).join(line, ["series_id", "run"], "left").join(offsets, ["series_id", "run", "month"], "left")
        .select("series_id", "run", "period", forecast.alias("forecast"), "actual")
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean relative error of each series' forecasts where the actual value is positive."""
    error = F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")
    return forecast.where("actual > 0 and forecast is not null").groupBy("series_id").agg(F.avg(error).alias("error"), F.count("*").alias("periods"))


def merge_revisions(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert observations into a table keyed by (series_id, period_date).

    A later vintage replaces the stored row; an equal vintage keeps the
    larger value (nulls lowest).  The distinct vintages seen per key are
    kept, so merging the same rows again, or in any split, changes nothing.
    """
    b = batch.withColumn("period_date", parse_period("period")).where(F.col("period_date").isNotNull()).select(
        "series_id", "period_date", "measure", "freq", "value", "vintage_ts",
        F.array(F.col("vintage_ts")).alias("vintages"),
    )
    rows = b if target is None else target.select(*b.columns).unionByName(b)
    pick = F.max(F.struct(
        F.col("vintage_ts").alias("v"),
        F.when(F.col("value").isNull(), 0).otherwise(1).alias("has"),
        F.col("value").alias("val"),
        F.col("measure").alias("measure"),
        F.col("freq").alias("freq"),
    ))
    merged = rows.groupBy("series_id", "period_date").agg(
        pick.alias("p"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("vintages")))).alias("vintages")
    )
    return merged.select(
        "series_id", "period_date", F.col("p.measure").alias("measure"), F.col("p.freq").alias("freq"),
        F.col("p.val").alias("value"), F.col("p.v").alias("vintage_ts"), "vintages",
        (F.size("vintages") - 1).cast("long").alias("revisions"),
    )
