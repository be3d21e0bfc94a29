"""Reports over the weekly tables: revenue, targets, restatements, gaps and malformed weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonwise.operators import history, levels, master_data, overlap, performance, quality
from seasonwise.sources import read_table

NET_REVENUE_SQL = """
WITH current AS (
  SELECT regionid, product, yearweek, qty FROM sellout_weekly
  WHERE product IS NOT NULL AND regexp_full_match(yearweek, '[0-9]{6}')
    AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) <= 53
  QUALIFY row_number() OVER (PARTITION BY regionid, product, yearweek ORDER BY loaded_at DESC, qty DESC NULLS LAST) = 1
),
prices AS (SELECT DISTINCT * FROM price_list WHERE regexp_full_match(yearweek, '[0-9]{6}')),
priced AS (
  SELECT s.regionid, s.yearweek, s.qty, p.price - p.price * p.discount_rate AS unit_price
  FROM current s ASOF LEFT JOIN prices p ON s.product = p.productid AND s.yearweek >= p.yearweek
)
SELECT regionid, yearweek,
       coalesce(CAST(sum(CAST(CAST(qty AS DOUBLE) * unit_price AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS revenue,
       coalesce(sum(qty), 0) AS units,
       coalesce(sum(qty) FILTER (unit_price IS NULL), 0) AS unpriced_units
FROM priced GROUP BY regionid, yearweek
"""

_NUMBER = """CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
                           '[+-]?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '') AS DOUBLE) END"""

TARGET_ATTAINMENT_SQL = f"""
WITH parsed AS (
  SELECT DISTINCT idx, year, regionid, ap1id, accountid, salesid,
         {_NUMBER.format(c="qty")} AS q, {_NUMBER.format(c="target")} AS t
  FROM sellout_wide
)
SELECT year, regionid, ap1id, accountid, salesid, sum(q) AS qty, sum(t) AS target,
       sum(q) FILTER (t IS NOT NULL) / nullif(sum(t) FILTER (q IS NOT NULL), 0) AS attainment
FROM parsed
GROUP BY GROUPING SETS ((year), (year, regionid), (year, regionid, ap1id),
                        (year, regionid, ap1id, accountid), (year, regionid, ap1id, accountid, salesid))
"""

SELLOUT_HISTORY_SQL = """
WITH loads AS (
  SELECT regionid, product, yearweek, loaded_at, max(qty) AS qty FROM sellout_weekly
  WHERE product IS NOT NULL AND yearweek IS NOT NULL
  GROUP BY regionid, product, yearweek, loaded_at
),
versions AS (
  SELECT * FROM loads
  WINDOW w AS (PARTITION BY regionid, product, yearweek ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR qty IS DISTINCT FROM lag(qty) OVER w
)
SELECT regionid, product, yearweek, qty, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY regionid, product, yearweek ORDER BY loaded_at) AS valid_to
FROM versions
"""

REPORTING_GAPS_SQL = """
WITH reported AS (
  SELECT DISTINCT regionid, product, CAST(yearweek AS INTEGER) // 100 * 52 + CAST(yearweek AS INTEGER) % 100 - 1 AS number
  FROM sellout_weekly
  WHERE product IS NOT NULL
    AND CASE WHEN regexp_full_match(yearweek, '[0-9]{6}') THEN CAST(substr(yearweek, 5, 2) AS INTEGER) BETWEEN 1 AND 52 END
),
every AS (
  SELECT regionid, product, unnest(range(min(number), max(number) + 1)) AS number FROM reported GROUP BY regionid, product
),
missing AS (
  SELECT *, number - row_number() OVER (PARTITION BY regionid, product ORDER BY number) AS run
  FROM every ANTI JOIN reported USING (regionid, product, number)
)
SELECT regionid, product, printf('%04d%02d', min(number) // 52, min(number) % 52 + 1) AS first_missing,
       printf('%04d%02d', max(number) // 52, max(number) % 52 + 1) AS last_missing, count(*) AS n_weeks
FROM missing GROUP BY regionid, product, run
"""

MALFORMED_WEEKS_SQL = """
SELECT regionid, product, count(*) AS bad_rows, min(loaded_at) AS first_loaded_at
FROM sellout_weekly WHERE NOT coalesce(regexp_full_match(yearweek, '[0-9]{6}'), false)
GROUP BY regionid, product
"""

# The Monday of an ISO week; null for text that is no ISO week.
_MONDAY = """CASE WHEN regexp_full_match(yearweek, '[0-9]{{6}}') AND substr(yearweek, 5, 2) BETWEEN '01' AND '53'
                  AND substr(yearweek, 1, 4) > '0000'
             THEN CASE WHEN {monday} < date_trunc('week', make_date({year} + 1, 1, 4)) THEN {monday} END END""".format(
    year="CAST(substr(yearweek, 1, 4) AS INTEGER)",
    monday="(date_trunc('week', make_date(CAST(substr(yearweek, 1, 4) AS INTEGER), 1, 4))"
    " + to_days(7 * CAST(substr(yearweek, 5, 2) AS INTEGER) - 7))",
)

PRICE_PROMOTION_OVERLAP_SQL = f"""
WITH prices AS (
  SELECT *, lead(monday) OVER (PARTITION BY productid ORDER BY monday) AS next_monday
  FROM (SELECT DISTINCT productid, {_MONDAY} AS monday, price, discount_rate FROM price_list)
  WHERE monday IS NOT NULL
),
promoted AS (
  SELECT DISTINCT productgroup, {_MONDAY} AS monday FROM promo_week WHERE promotion_ratio > 0
),
-- Every promoted week with the price then in force; neighbouring weeks of one price and run belong together.
weeks AS (
  SELECT m.productid, m.productgroup, p.monday AS since, p.price, p.discount_rate, w.monday
  FROM (SELECT DISTINCT productid, productgroup FROM product_mst WHERE productgroup IS NOT NULL) m
  JOIN promoted w ON w.productgroup = m.productgroup AND w.monday IS NOT NULL
  JOIN prices p ON p.productid = m.productid AND w.monday >= p.monday AND (p.next_monday IS NULL OR w.monday < p.next_monday)
),
runs AS (
  SELECT *, monday - to_days(CAST(7 * row_number() OVER (PARTITION BY productid, productgroup, since ORDER BY monday) AS INTEGER)) AS run
  FROM weeks
)
SELECT productid, productgroup, strftime(min(monday), '%G%V') AS first_week, strftime(max(monday), '%G%V') AS last_week,
       any_value(price) AS price, any_value(discount_rate) AS discount_rate
FROM runs GROUP BY productid, productgroup, since, run
"""

MASTER_DATA_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{master}' AS master, s.id, count(m.{key}) AS master_rows, count(m.{key}) FILTER (m.{name} IS NULL) AS unnamed_rows,
       any_value(s.n) AS sales_rows,
       CASE WHEN count(m.{key}) = 0 THEN (
         SELECT min({key}) FROM {master} o
         WHERE translate(trim(o.{key}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
             = translate(trim(s.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) END AS similar_id
FROM (SELECT {sales_id} AS id, count(*) AS n FROM sellout_weekly WHERE {sales_id} IS NOT NULL GROUP BY 1) s
LEFT JOIN {master} m ON m.{key} = s.id
GROUP BY s.id HAVING count(m.{key}) <> 1 OR count(m.{name}) = 0"""
    for master, key, name, sales_id in (
        ("product_mst", "productid", "productname", "product"),
        ("region_mst", "regionid", "regionname", "regionid"),
        ("group_mst", "productid", "productname", "productgroup"),
    )
)


def master_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, store and group ids in the sales that their master misses, repeats or leaves unnamed."""
    sales = read_table(spark, data_dir, "sellout_weekly")

    def check(sales_id: str, master: str, master_id: str, name: str) -> DataFrame:
        return master_data.unmatched_ids(sales, sales_id, read_table(spark, data_dir, master), master_id, name, master)

    products = check("product", "product_mst", "productid", "productname")
    stores = check("regionid", "region_mst", "regionid", "regionname")
    return products.union(stores).union(check("productgroup", "group_mst", "productid", "productname"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store-product's weeks in runs of one sales level."""
    return levels.level_shifts(read_table(spark, data_dir, "sellout_weekly"))


def price_promotion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a list price and a promotion of the product's group held together."""
    prices, promotions, products = (read_table(spark, data_dir, t) for t in ("price_list", "promo_week", "product_mst"))
    return overlap.price_promotion_overlap(prices, promotions, products)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue of every store at the discounted list price then in force, unpriced units apart."""
    return performance.net_revenue(read_table(spark, data_dir, "sellout_weekly"), read_table(spark, data_dir, "price_list"))


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units against target for every year and level of the sales hierarchy."""
    return performance.target_attainment(read_table(spark, data_dir, "sellout_wide"))


def sellout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quantity a store, product and week has had, with the time it was valid."""
    return history.value_history(read_table(spark, data_dir, "sellout_weekly"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks missing inside each store-product series."""
    return history.missing_weeks(read_table(spark, data_dir, "sellout_weekly"))


def malformed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-products with malformed weeks, on which strict series jobs fail."""
    return quality.malformed_series(read_table(spark, data_dir, "sellout_weekly"))
