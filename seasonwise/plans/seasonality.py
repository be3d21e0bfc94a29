"""Seasonality jobs over the weekly sell-out table of a data folder.

Each function takes a Spark session and the folder holding the tables and
returns the result DataFrame without running it.  Rows whose ``yearweek`` is not six
digits are left out; with ``strict=True`` a job fails on them before it starts.
The SQL constants state the same results for DuckDB over the raw tables and serve
as test references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonwise.operators import (
    anomalies,
    consistent,
    enrich,
    forecast,
    learned,
    performance,
    quality,
    seasonality,
    series,
    similarity,
)
from seasonwise.plans._sql import lenient_sql
from seasonwise.sources import read_table, work_dir

# Clean weekly series rows shared by the reference queries below: non-null
# product, six-digit yearweek with week <= 52, volume capped at 700000.
_CLEAN_SERIES_SQL = """
clean AS (
  SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week,
         TRY_CAST(yearweek AS INTEGER) AS t,
         CASE WHEN CAST(qty AS DOUBLE) > 700000 THEN 700000.0 ELSE CAST(qty AS DOUBLE) END AS volume
  FROM sellout_weekly
  WHERE product IS NOT NULL AND regionid IS NOT NULL
    AND regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
)"""

SERIES_POSITION_SQL = f"""
WITH {_CLEAN_SERIES_SQL}
SELECT regionid, product, yearweek, volume,
       CAST(row_number() OVER (PARTITION BY regionid, product ORDER BY t, volume NULLS FIRST) - 1 AS BIGINT) AS pos
FROM clean
"""

_PADDED_SQL = f"""
WITH {_CLEAN_SERIES_SQL},
smooth AS (
  SELECT *,
         CAST(row_number() OVER w - 1 AS BIGINT) AS pos,
         avg(volume) OVER (w ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM clean
  WINDOW w AS (PARTITION BY regionid, product ORDER BY t, volume NULLS FIRST)
),
ratios AS (
  SELECT *, CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio
  FROM smooth WHERE n >= 17
)"""

MOVING_AVERAGE_PADDED_SQL = f"""{_PADDED_SQL}
SELECT regionid, product, yearweek, pos, volume, ma FROM ratios
"""

SEASONAL_RATIO_SQL = f"""{_PADDED_SQL}
SELECT regionid, product, yearweek, week, volume, ma, ratio FROM ratios
"""

SEASONALITY_INDEX_SQL = f"""{_PADDED_SQL}
SELECT regionid, product, week,
       avg(volume) AS avg_volume, avg(ma) AS avg_ma, avg(ratio) AS avg_ratio
FROM ratios GROUP BY regionid, product, week
"""

SEASONALITY_NAMED_SQL = f"""{_PADDED_SQL},
idx AS (
  SELECT regionid, product, week,
         avg(volume) AS avg_volume, avg(ma) AS avg_ma, avg(ratio) AS avg_ratio
  FROM ratios GROUP BY regionid, product, week
)
SELECT i.regionid, i.product, i.week, p.productname, r.regionname,
       i.avg_volume, i.avg_ma, i.avg_ratio
FROM idx i
LEFT JOIN product_mst p ON i.product = p.productid
LEFT JOIN region_mst r ON i.regionid = r.regionid
"""

MOVING_AVERAGE_ODD_SQL = f"""
WITH {_CLEAN_SERIES_SQL},
smooth AS (
  SELECT regionid, product,
         CAST(row_number() OVER w - 1 AS BIGINT) AS pos,
         avg(volume) OVER (w ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM clean
  WINDOW w AS (PARTITION BY regionid, product ORDER BY t, volume NULLS FIRST)
)
SELECT regionid, product, pos, ma FROM smooth
WHERE n >= 17 AND pos >= 8 AND pos <= n - 9
"""

MOVING_AVERAGE_EVEN_SQL = f"""
WITH {_CLEAN_SERIES_SQL},
smooth AS (
  SELECT regionid, product,
         CAST(row_number() OVER w - 1 AS BIGINT) AS pos,
         avg(volume) OVER (w ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING) AS a,
         avg(volume) OVER (w ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING) AS b,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM clean
  WINDOW w AS (PARTITION BY regionid, product ORDER BY t, volume NULLS FIRST)
)
SELECT regionid, product, pos,
       CASE WHEN a IS NULL THEN b WHEN b IS NULL THEN a ELSE (a + b) / 2 END AS ma
FROM smooth
WHERE n >= 53 AND pos >= 26 AND pos <= n - 27
"""

SHORT_SERIES_REPORT_SQL = f"""
WITH {_CLEAN_SERIES_SQL}
SELECT regionid, product, count(*) AS n_rows,
       min(yearweek) AS first_yearweek, max(yearweek) AS last_yearweek
FROM clean GROUP BY regionid, product HAVING count(*) < 17
"""

WEEKLY_PROFILE_SQL = """
SELECT regionid, product, substr(yearweek, 5, 2) AS week,
       avg(CAST(qty AS DOUBLE)) AS avg_volume, count(*) AS n_rows
FROM sellout_weekly
WHERE product IS NOT NULL AND regionid IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
GROUP BY regionid, product, substr(yearweek, 5, 2)
"""

SEASONALITY_BY_GROUP_SQL = """
WITH totals AS (
  SELECT regionid, productgroup, yearweek, TRY_CAST(yearweek AS INTEGER) AS t,
         CAST(sum(qty) AS DOUBLE) AS total
  FROM sellout_weekly
  WHERE productgroup IS NOT NULL AND regionid IS NOT NULL
    AND regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
  GROUP BY regionid, productgroup, yearweek
),
capped AS (
  SELECT regionid, productgroup, yearweek, t, substr(yearweek, 5, 2) AS week,
         CASE WHEN total > 700000 THEN 700000.0 ELSE total END AS volume
  FROM totals
),
smooth AS (
  SELECT *,
         avg(volume) OVER (PARTITION BY regionid, productgroup ORDER BY t, volume NULLS FIRST
                           ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY regionid, productgroup) AS n
  FROM capped
)
SELECT regionid, productgroup, week,
       avg(volume) AS avg_volume, avg(ma) AS avg_ma,
       avg(CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END) AS avg_ratio
FROM smooth WHERE n >= 17
GROUP BY regionid, productgroup, week
"""


def _sales(spark: SparkSession, data_dir: str, strict: bool = False, table: str = "sellout_weekly") -> DataFrame:
    sales = read_table(spark, data_dir, table)
    return quality.require_periods(sales) if strict else sales


def seasonality_index(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Seasonality index of every store and product, per week of year."""
    return seasonality.seasonality_index(_sales(spark, data_dir, strict))


def seasonal_ratio(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each clean weekly row with its 17-row centred moving average and ratio."""
    return seasonality.seasonal_ratio(_sales(spark, data_dir, strict))


def seasonality_named(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Seasonality index with product and store names added for reporting."""
    index = seasonality.seasonality_index(_sales(spark, data_dir, strict))
    products = read_table(spark, data_dir, "product_mst")
    regions = read_table(spark, data_dir, "region_mst")
    small_products, small_regions = enrich.broadcast_decisions(
        enrich.dimension_side(products, ["productid"], ["productname"]),
        enrich.dimension_side(regions, ["regionid"], ["regionname"]),
    )
    named = enrich.dimension_join(
        index, products, ["product"], ["productid"], ["productname"], broadcast=small_products
    )
    named = enrich.dimension_join(
        named, regions, ["regionid"], ["regionid"], ["regionname"], broadcast=small_regions
    )
    return named.select(
        "regionid", "product", "week", "productname", "regionname", "avg_volume", "avg_ma", "avg_ratio"
    )


def seasonality_by_group(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Seasonality index of weekly totals per store and product group."""
    return seasonality.seasonality_by_group(_sales(spark, data_dir, strict))


def weekly_profile(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Mean weekly quantity per store, product and week of year, across years."""
    return seasonality.weekly_profile(_sales(spark, data_dir, strict))


def series_position(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each store-product's clean weekly rows numbered from 0 in week order."""
    sales = _sales(spark, data_dir, strict)
    positions = series.series_position(series.series_rows(sales), hot_keys=series.find_hot_keys(sales))
    return positions.select("regionid", "product", "yearweek", "volume", "pos")


def moving_average_odd(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """17-row centred moving average at positions with a full window."""
    sales = _sales(spark, data_dir, strict)
    return series.moving_average_full(series.series_rows(sales), 17, hot_keys=series.find_hot_keys(sales))


def moving_average_even(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Centred 2 x 52 moving average at positions with a full window."""
    sales = _sales(spark, data_dir, strict)
    return series.moving_average_full(series.series_rows(sales), 52, hot_keys=series.find_hot_keys(sales))


def moving_average_padded(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """17-row centred moving average at every position, shortened at the ends."""
    sales = _sales(spark, data_dir, strict)
    smoothed = series.moving_average_padded(series.series_rows(sales), 17, hot_keys=series.find_hot_keys(sales))
    return smoothed.select("regionid", "product", "yearweek", "pos", "volume", "ma")


def group_series(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each store-product's weekly rows gathered into one ordered list of (yearweek, volume)."""
    rows = series.series_rows(_sales(spark, data_dir, strict), max_week=None, cap=None)
    return series.group_series(rows)


def short_series_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Store-product series too short for the 17-row moving average."""
    rows = series.series_rows(_sales(spark, data_dir, strict), cap=None)
    return series.short_series(rows, min_rows=17)


GROUP_SERIES_SQL = """
SELECT regionid, product,
       list(struct_pack(yearweek := yearweek, volume := CAST(qty AS DOUBLE))
            ORDER BY CAST(yearweek AS INTEGER), CAST(qty AS DOUBLE) NULLS FIRST) AS series
FROM sellout_weekly
WHERE product IS NOT NULL AND regionid IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
GROUP BY regionid, product
"""


WIDE_SEASONALITY_INDEX_SQL = f"""
WITH parsed AS (
  SELECT regionid, product, yearweek, {lenient_sql("qty")} AS q
  FROM (SELECT DISTINCT * REPLACE (
          CASE WHEN regexp_full_match(qty, '\\s*[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]*)?\\s*')
               THEN replace(qty, ',', '') ELSE qty END AS qty) FROM sellout_wide)
),
totals AS (
  SELECT regionid, product, yearweek, TRY_CAST(yearweek AS INTEGER) AS t,
         sum(CASE WHEN isnan(q) OR isinf(q) THEN NULL ELSE q END) AS total
  FROM parsed
  WHERE product IS NOT NULL AND regionid IS NOT NULL
    AND regexp_full_match(yearweek, '[0-9]{{6}}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
  GROUP BY regionid, product, yearweek
),
smooth AS (
  SELECT *, substr(yearweek, 5, 2) AS week,
         avg(volume) OVER (PARTITION BY regionid, product ORDER BY t, volume NULLS FIRST
                           ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM (SELECT *, CASE WHEN total > 700000 THEN 700000.0 ELSE total END AS volume FROM totals)
)
SELECT regionid, product, week, avg(volume) AS avg_volume, avg(ma) AS avg_ma,
       avg(CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END) AS avg_ratio
FROM smooth WHERE n >= 17
GROUP BY regionid, product, week
"""


def wide_seasonality_index(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Seasonality index per store and product from the wide export's weekly totals."""
    return seasonality.wide_seasonality_index(_sales(spark, data_dir, strict, "sellout_wide"))


DEMAND_FORECAST_SQL = f"""{_PADDED_SQL},
seasons AS (
  SELECT regionid, product, week, avg(ratio) AS season FROM ratios GROUP BY regionid, product, week
),
ends AS (
  SELECT regionid, product, ma, t // 100 * 52 + t % 100 AS ended FROM ratios WHERE pos = n - 1
),
ahead AS (
  SELECT regionid, product, ma, ended + k AS number FROM ends, range(52) AS weeks(k)
),
named AS (
  SELECT regionid, product, ma, printf('%04d%02d', number // 52, number % 52 + 1) AS yearweek FROM ahead
)
SELECT a.regionid, a.product, a.yearweek, a.ma * coalesce(s.season, 1.0) AS forecast
FROM named a LEFT JOIN seasons s
  ON s.regionid = a.regionid AND s.product = a.product AND s.week = substr(a.yearweek, 5, 2)
"""


def demand_forecast(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The next 52 weeks of every store and product: latest average times the seasonality of the week."""
    return forecast.demand_forecast(_sales(spark, data_dir, strict))


FORECAST_ACCURACY_SQL = f"""
WITH {_CLEAN_SERIES_SQL},
smooth AS (
  SELECT *, avg(volume) OVER (w ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         row_number() OVER w AS place, count(*) OVER (PARTITION BY regionid, product) AS n
  FROM clean WHERE t < 202000
  WINDOW w AS (PARTITION BY regionid, product ORDER BY t, volume NULLS FIRST)
),
seasons AS (
  SELECT regionid, product, week, avg(CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END) AS season
  FROM smooth GROUP BY regionid, product, week
),
actuals AS (
  SELECT regionid, product, week, avg(volume) AS actual FROM clean
  WHERE t BETWEEN 202000 AND 202099 GROUP BY regionid, product, week HAVING count(volume) > 0
),
compared AS (
  SELECT a.regionid, a.product, a.actual, e.ma * coalesce(s.season, 1.0) AS forecast
  FROM actuals a JOIN smooth e ON e.regionid = a.regionid AND e.product = a.product AND e.place = e.n AND e.n >= 17
  LEFT JOIN seasons s ON s.regionid = a.regionid AND s.product = a.product AND s.week = a.week
)
SELECT regionid, product, count(*) AS weeks,
       sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS error,
       sum(forecast - actual) / nullif(sum(abs(actual)), 0) AS bias
FROM compared GROUP BY regionid, product
"""


def forecast_accuracy(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Error and bias of the seasonal forecast for 2020, made from earlier years only."""
    return forecast.forecast_accuracy(_sales(spark, data_dir, strict))


SALES_ANOMALIES_SQL = """
WITH clean AS (
  SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week, CAST(qty AS DOUBLE) AS volume
  FROM sellout_weekly
  WHERE product IS NOT NULL AND qty IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
),
smooth AS (
  SELECT *, median(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek, volume
                                 ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS mid,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM clean
),
seasons AS (
  SELECT product, week, median(volume / mid) AS season FROM smooth WHERE n >= 17 AND mid > 0 GROUP BY product, week
),
judged AS (
  SELECT s.*, mid * coalesce(season, 1.0) AS expected, abs(volume - mid * coalesce(season, 1.0)) AS gap
  FROM smooth s LEFT JOIN seasons USING (product, week) WHERE n >= 17
)
SELECT regionid, product, yearweek, volume, expected
FROM (SELECT *, median(gap) OVER (PARTITION BY regionid, product) AS usual FROM judged)
WHERE gap > 1 AND gap > 7.4 * usual
"""


def sales_anomalies(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Weekly quantities far from both their neighbouring weeks and the product's season."""
    return anomalies.sales_anomalies(_sales(spark, data_dir, strict))


PROMOTION_EFFECT_SQL = """
WITH totals AS (
  SELECT productgroup, yearweek, CAST(sum(least(qty, 700000)) FILTER (qty IS NOT NULL) AS DOUBLE) AS volume
  FROM sellout_weekly
  WHERE productgroup IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 52
  GROUP BY productgroup, yearweek
),
smooth AS (
  SELECT *, avg(volume) OVER (PARTITION BY productgroup ORDER BY yearweek ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY productgroup) AS n
  FROM totals
),
plans AS (
  SELECT productgroup, yearweek,
         CASE WHEN bool_or(promotion_ratio > 0) THEN 'promoted' WHEN count(promotion_ratio) = 0 THEN 'unknown' ELSE 'no' END AS state
  FROM promo_week GROUP BY productgroup, yearweek
),
ratios AS (
  SELECT s.productgroup, substr(s.yearweek, 5, 2) AS week, coalesce(p.state, 'no') AS state,
         CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio
  FROM smooth s LEFT JOIN plans p ON p.productgroup = s.productgroup AND p.yearweek = s.yearweek
  WHERE n >= 17
),
based AS (
  SELECT *, avg(ratio) FILTER (state = 'no') OVER (PARTITION BY productgroup, week) AS baseline FROM ratios
)
SELECT productgroup,
       count(ratio) FILTER (state = 'promoted' AND baseline > 0) AS promo_weeks,
       avg(ratio / baseline) FILTER (state = 'promoted' AND baseline > 0) AS uplift
FROM based GROUP BY productgroup
"""


def promotion_effect(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """How many times its usual seasonal level each product group sells in promoted weeks."""
    return performance.promotion_effect(_sales(spark, data_dir, strict), read_table(spark, data_dir, "promo_week"))


def similar_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product the five others with the most similar yearly sales pattern."""
    return similarity.similar_seasons(read_table(spark, data_dir, "sellout_weekly"))


def consistent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for store-products, stores, products and the total that add up for every week of the year."""
    return consistent.consistent_forecast(read_table(spark, data_dir, "sellout_weekly"))


def learned_forecast(spark: SparkSession, data_dir: str, year: int = 2020, strict: bool = False) -> DataFrame:
    """Forecasts for the weeks of ``year`` by one model for all stores and products, trained on earlier years and saved."""
    sales = _sales(spark, data_dir, strict)
    model = work_dir(spark, "forecast-model")
    learned.train_forecast_model(sales, year, model)
    return learned.learned_forecast(sales, year, model)
