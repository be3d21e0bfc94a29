"""One forecasting model for all stores and products, trained on their past years."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonwise.operators.series import DEFAULT_CAP, series_rows
from seasonwise.sources.storage import keep_result

# What the model knows of a week besides its week of year: see :func:`_with_features`.
FEATURES = ("same_week", "series_level", "season", "product_level", "store_level")


def weekly_actuals(sales: DataFrame, value: str = "qty", cap: float | None = DEFAULT_CAP) -> DataFrame:
    """Mean capped volume of every store, product and week 01 to 52 with a known quantity, with its ``year``."""
    rows = series_rows(sales.where(F.col(value).isNotNull()), value=value, cap=cap).where(F.col("week") >= "01")
    means = rows.groupBy("regionid", "product", "yearweek").agg(F.avg("volume").alias("actual"))
    return means.select("*", F.substring("yearweek", 1, 4).cast("int").alias("year"), F.substring("yearweek", 5, 2).alias("week"))


def _size(volume: Column | str) -> Column:
    """Volumes are compared by their ratio; returns count as nothing sold."""
    return F.log1p(F.greatest(volume, F.lit(0.0)))


def _with_features(weeks: DataFrame, actuals: DataFrame) -> DataFrame:
    """``weeks`` with what ``actuals`` tell of the year before each one; every feature has a value.

    Volumes enter as ``ln(1 + volume)``.  The level of a store-product is the median of its year, so that weeks
    without stock and typing errors do not count; the levels of a product and of a store are means over their
    store-products.  ``same_week`` and ``season`` say how far the store-product and the product lay above their levels in
    that week.  An unknown level is replaced by the next wider one, at last by the mean over all ``actuals``.
    """
    past = actuals.select("regionid", "product", "week", (F.col("year") + 1).alias("year"), _size("actual").alias("size"))
    overall = past.agg(F.avg("size")).first()[0] or 0.0
    # At most one entry for each week of the year; every table below has one row per key and year.
    series = past.groupBy("year", "regionid", "product").agg(
        F.percentile("size", F.lit(0.5)).alias("_series"), F.map_from_entries(F.collect_list(F.struct("week", "size"))).alias("_weeks")
    )
    series = keep_result(series, "yearly-series")
    products = series.groupBy("year", "product").agg(F.avg("_series").alias("_product"))
    stores = series.groupBy("year", "regionid").agg(F.avg("_series").alias("_store"))
    seasons = (
        series.select("year", "product", "_series", F.explode("_weeks").alias("week", "size"))
        .where(F.col("size") > 0)
        .groupBy("year", "product", "week")
        .agg(F.avg(F.col("size") - F.col("_series")).alias("_season"))
    )
    # The year's weeks stay behind here: carried on, every row would hold all of them.
    same_week = (F.try_element_at("_weeks", F.col("week")) - F.col("_series")).alias("_same_week")
    known = (
        weeks.join(series, ["year", "regionid", "product"], "left")
        .select(*weeks.columns, "_series", same_week)
        .join(seasons, ["year", "product", "week"], "left")
        .join(products, ["year", "product"], "left")
        .join(stores, ["year", "regionid"], "left")
    )
    store = F.coalesce("_store", "_product", F.lit(overall))
    product = F.coalesce("_product", store)
    return known.select(
        *weeks.columns,
        F.col("week").cast("double").alias("week_number"),
        F.coalesce("_same_week", "_season", F.lit(0.0)).alias("same_week"),
        F.coalesce("_series", product).alias("series_level"),
        F.coalesce("_season", F.lit(0.0)).alias("season"),
        product.alias("product_level"),
        store.alias("store_level"),
    )


def train_forecast_model(sales: DataFrame, year: int, path: str) -> None:
    """Train one model on all weeks before ``year`` and save it to the new folder ``path``.

    The model is a linear regression of ``ln(1 + volume)`` on the week of year and on the year before
    (:data:`FEATURES`).  Its loss grows only linearly for weeks far off, so weeks without stock do not pull it down.
    Each step of the fit is one distributed pass that returns a sum per feature.  Fails if there are no sales before ``year``.
    """
    past = keep_result(weekly_actuals(sales.where(F.col("yearweek") < f"{year:04d}")), "weekly-actuals")
    if past.isEmpty():
        raise ValueError(f"no sales before {year} to learn from")
    examples = keep_result(_with_features(past, past).withColumn("label", _size("actual")), "forecast-examples")
    stages = [
        OneHotEncoder(inputCol="week_number", outputCol="week_of_year", handleInvalid="keep"),
        VectorAssembler(inputCols=["week_of_year", *FEATURES], outputCol="features"),
        # A small penalty keeps the fit defined where features say the same, as they do for a single series.
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", regParam=1e-4),
    ]
    Pipeline(stages=stages).fit(examples).write().save(path)


def learned_forecast(sales: DataFrame, year: int, path: str) -> DataFrame:
    """Forecasts by the model saved in ``path`` for every store, product and week of ``year`` with a known quantity.

    Quantities of ``year`` itself are not used.  Stores and products without a past get the forecast of the widest
    level that is known.  Returns ``regionid``, ``product``, ``yearweek`` and ``forecast``.
    """
    actuals = weekly_actuals(sales.where(F.col("yearweek") < f"{year + 1:04d}"))
    weeks = actuals.where(F.col("year") == year).select("regionid", "product", "yearweek", "year", "week")
    known = _with_features(weeks, actuals.where(F.col("year") == year - 1))
    found = PipelineModel.load(path).transform(known)
    # The model has learned from capped volumes, so nothing above the cap is expected.
    volume = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(DEFAULT_CAP))
    return found.select("regionid", "product", "yearweek", volume.alias("forecast"))
