"""Forecasts that add up: store-products, stores, products and the whole business in one plan.

Every series gets a forecast of its own first.  Those of a store and of its products disagree, so
all are moved to the nearest values that add up and are not negative: the sum over all series of
``(forecast - base)**2 / max(|base|, 1)`` becomes the least.

At the solution each store-product forecast is its base less its weight times a *price*, the sum of
one price for its store, one for its product and one for the total, or 0 if that is negative.
With the store-products above 0 known, the prices solve a linear system by conjugate gradients.
Then the store-products above 0 are looked up again, until nothing is left to correct.

No week depends on another, so Spark deals the weeks out and a task solves one at a time in arrays of
numbers.  A week with too many store-products for that is solved by joins and aggregates instead: a
step is then one join and one aggregate over the store-products of all weeks, and only a few sums for
each week reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions import cap_at, is_six_digits, week_number
from seasonwise.operators.seasonality import ratio_to_average
from seasonwise.operators.series import DEFAULT_CAP, DEFAULT_ORDER
from seasonwise.sources.storage import keep_result

YEAR_WEEKS = 52

# Sums may differ from the forecast of their node by this share of its base.
TOLERANCE = 1e-4
MOST_ROUNDS = 30
MOST_STEPS = 40
# Steps within one task are cheap, so it takes more of them and comes closer.
MOST_TASK_STEPS = 500
TASK_TOLERANCE = 1e-7

# Store-products of one week that a task takes; it needs about 150 bytes for each.
TASK_SERIES = 5_000_000

_LEVELS = [["regionid", "product"], ["regionid"], ["product"], []]


def _levels(rows: DataFrame, time: str, value: str) -> DataFrame:
    """Totals of store-products, stores, products and everything; ids that are summed over are null."""
    sets = [[F.col(c) for c in (*ids, time)] for ids in _LEVELS]
    return rows.groupingSets(sets, "regionid", "product", time).agg(F.sum(value).alias(value))


def base_forecasts(sales: DataFrame, year: int, order: int = DEFAULT_ORDER, cap: float = DEFAULT_CAP) -> DataFrame:
    """The forecast of each series on every level by itself, one row for each week 01 to 52.

    Only store-products with a row in ``year`` count.  A forecast is the last moving average times the mean ratio
    of the week of year, or 1.0 where there is none.
    """
    weekly = sales.where(
        F.col("regionid").isNotNull() & F.col("product").isNotNull() & is_six_digits("yearweek") & week_number("yearweek").between(1, YEAR_WEEKS)
    )
    volume = F.coalesce(F.sum(cap_at(F.col("qty").cast("double"), cap)), F.lit(0.0)).alias("volume")
    weekly = weekly.groupBy("regionid", "product", "yearweek").agg(volume)
    current = F.max(F.substring("yearweek", 1, 4) == f"{year:04d}").over(Window.partitionBy("regionid", "product"))
    totals = _levels(weekly.withColumn("_current", current).where("_current"), "yearweek", "volume")
    # A series has one row a week from here on.
    series = Window.partitionBy("regionid", "product").orderBy("yearweek")
    half = order // 2
    smoothed = totals.select(
        "regionid",
        "product",
        F.substring("yearweek", 5, 2).alias("week"),
        "volume",
        F.avg("volume").over(series.rowsBetween(-half, half)).alias("ma"),
        F.lead("yearweek").over(series).isNull().alias("last"),
    )
    by_week = smoothed.groupBy("regionid", "product", "week").agg(
        F.avg(ratio_to_average()).alias("index"), F.max(F.when(F.col("last"), F.col("ma"))).alias("level")
    )
    whole = by_week.groupBy("regionid", "product").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "index"))).alias("seasons"), F.max("level").alias("level")
    )
    weeks = F.transform(F.sequence(F.lit(1), F.lit(YEAR_WEEKS)), lambda w: F.lpad(w.cast("string"), 2, "0"))
    every = whole.select("*", F.explode(weeks).alias("week"))
    base = F.col("level") * F.coalesce(F.try_element_at("seasons", F.col("week")), F.lit(1.0))
    return every.select("regionid", "product", "week", base.alias("base"))


def _weight(base: str = "base") -> Column:
    return F.greatest(F.abs(base), F.lit(1.0))


def _to_members(members: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Store-products with ``_sum``: a column of their store, their product and the total, added up."""
    in_store, in_product = F.col("regionid").isNotNull(), F.col("product").isNotNull()
    stores = nodes.where(in_store).select("regionid", "week", F.col(column).alias("_store"))
    products = nodes.where(in_product).select("product", "week", F.col(column).alias("_product"))
    total = nodes.where(~in_store & ~in_product).select("week", F.col(column).alias("_total"))
    rows = members.join(stores, ["regionid", "week"]).join(products, ["product", "week"]).join(total, "week")
    return rows.select(*members.columns, (F.col("_store") + F.col("_product") + F.col("_total")).alias("_sum"))


def _to_nodes(nodes: DataFrame, members: DataFrame, **sums: Column) -> DataFrame:
    """Nodes with sums over their store-products, 0 where they have none."""
    sets = [[F.col(c) for c in (*ids, "week")] for ids in _LEVELS[1:]]
    added = members.select("regionid", "product", "week", *[c.alias(name) for name, c in sums.items()])
    added = added.groupingSets(sets, "regionid", "product", "week").agg(*[F.sum(name).alias(name) for name in sums])
    # Ids that are summed over are null on both sides, so they are compared as texts that are never null.
    ids = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(f"_{c}") for c in ("regionid", "product")]
    both = nodes.select("*", *ids).join(added.select(*ids, "week", *sums), ["_regionid", "_product", "week"], "left")
    return both.select(*nodes.columns, *[F.coalesce(name, F.lit(0.0)).alias(name) for name in sums])


def _of_week(numbers: dict[str, float]) -> Column:
    """The number of each row's week."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), F.col("week"))


def _solve(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Prices at which every node's own forecast equals the sum over ``members``, all taken to be above 0.

    ``nodes`` has ``price``, ``gap`` (the sum less the forecast) and ``scale``, the diagonal of the system.
    """
    nodes = nodes.withColumn("step", F.col("gap") / F.col("scale"))
    first: dict[str, float] = {}
    for _ in range(MOST_STEPS):
        moved = _to_members(members, nodes, "step")
        nodes = _to_nodes(nodes, moved, change=_weight() * F.col("_sum")).withColumn("change", F.col("change") + _weight() * F.col("step"))
        nodes = keep_result(nodes, "prices")
        by_scale = {"gg": F.col("gap") * F.col("gap"), "gc": F.col("gap") * F.col("change"), "cc": F.col("change") * F.col("change")}
        sums = [F.sum(x / F.col("scale")).alias(name) for name, x in by_scale.items()]
        weeks = nodes.groupBy("week").agg(F.sum(F.col("step") * F.col("change")).alias("sc"), *sums).collect()
        # How far to go, and how much of this step's direction to keep, for each week of the year.
        far = {r["week"]: r["gg"] / r["sc"] if r["sc"] > 0 else 0.0 for r in weeks}
        left = {r["week"]: max(0.0, r["gg"] - 2 * far[r["week"]] * r["gc"] + far[r["week"]] ** 2 * r["cc"]) for r in weeks}
        keep = {r["week"]: left[r["week"]] / r["gg"] if r["gg"] > 0 else 0.0 for r in weeks}
        first = first or {r["week"]: r["gg"] for r in weeks}
        gap = F.col("gap") - _of_week(far) * F.col("change")
        nodes = nodes.select(
            "regionid",
            "product",
            "week",
            "base",
            "scale",
            (F.col("price") + _of_week(far) * F.col("step")).alias("price"),
            gap.alias("gap"),
            (gap / F.col("scale") + _of_week(keep) * F.col("step")).alias("step"),
        )
        if all(left[w] <= 1e-6 * first[w] for w in left):
            break
    return nodes.select("regionid", "product", "week", "base", "price")


def _solve_week(store: np.ndarray, product: np.ndarray, base: np.ndarray, stores: np.ndarray, products: np.ndarray, total: float) -> np.ndarray:
    """Forecasts of the store-products of one week.

    ``store`` and ``product`` say which entry of ``stores`` and ``products``, the bases of these, each one belongs to.
    """
    own = np.concatenate([stores, products, [total]])
    scale, weight = np.maximum(np.abs(own), 1.0), np.maximum(np.abs(base), 1.0)
    split = len(stores)

    def to_members(nodes: np.ndarray) -> np.ndarray:
        return nodes[store] + nodes[split:-1][product] + nodes[-1]

    def to_nodes(members: np.ndarray) -> np.ndarray:
        sums = np.bincount(store, members, split), np.bincount(product, members, len(products)), [members.sum()]
        return np.concatenate(sums)

    def at(price: np.ndarray) -> tuple[np.ndarray, float]:
        """Forecasts at these prices, and the dual objective, which is least at the solution."""
        forecast = np.maximum(base - weight * to_members(price), 0.0)
        return forecast, float((scale * price / 2 + own) @ price + (forecast / weight) @ forecast / 2)

    price = np.zeros(len(own))
    forecast, height = at(price)
    for _ in range(MOST_ROUNDS):
        gap = to_nodes(forecast) - own - scale * price
        if (np.abs(gap) <= TASK_TOLERANCE * scale).all():
            return forecast
        above = np.where(forecast > 0, weight, 0.0)
        diagonal = scale + to_nodes(above)
        move, left = np.zeros(len(own)), gap.copy()
        step = left / diagonal
        size = first = left @ step
        for _ in range(MOST_TASK_STEPS):
            change = scale * step + to_nodes(above * to_members(step))
            far = size / (step @ change)
            move += far * step
            left -= far * change
            before, size = size, left @ (left / diagonal)
            if size <= 1e-10 * first:
                break
            step = left / diagonal + size / before * step
        # A whole step may overshoot where store-products reach 0 on the way.
        share, slope = 1.0, gap @ move
        while True:
            forecast, now = at(price + share * move)
            # Close to the solution, differences this small are rounding.
            if now <= height - 1e-4 * share * slope + 1e-12 * abs(height) or share < 1e-3:
                break
            share /= 2
        price, height = price + share * move, now
    if (np.abs(to_nodes(forecast) - own - scale * price) <= TOLERANCE * scale).all():
        return forecast
    raise RuntimeError(f"forecasts do not add up after {MOST_ROUNDS} rounds")


def _week_forecasts(week: pa.Table) -> pa.Table:
    """The rows of one week with ``forecast`` in place of ``base``."""
    base = week["base"].to_numpy()
    names = [week[c].combine_chunks().dictionary_encode() for c in ("regionid", "product")]
    # -1 stands for an id that is summed over.
    store, product = (n.indices.fill_null(-1).to_numpy(zero_copy_only=False) for n in names)
    single = (store >= 0) & (product >= 0)
    own_store, own_product, total = (store >= 0) & ~single, (product >= 0) & ~single, (store < 0) & (product < 0)
    stores, products = (np.zeros(len(n.dictionary)) for n in names)
    stores[store[own_store]], products[product[own_product]] = base[own_store], base[own_product]
    forecast = np.empty(len(base))
    forecast[single] = found = _solve_week(store[single], product[single], base[single], stores, products, base[total][0])
    forecast[own_store] = np.bincount(store[single], found, len(stores))[store[own_store]]
    forecast[own_product] = np.bincount(product[single], found, len(products))[product[own_product]]
    forecast[total] = found.sum()
    return week.select(["regionid", "product", "week"]).append_column("forecast", pa.array(forecast))


def consistent_forecast(sales: DataFrame, year: int = 2020, task_series: int = TASK_SERIES) -> DataFrame:
    """Forecasts for the weeks 01 to 52 that add up on every level.

    Returns ``regionid``, ``product``, ``week`` and ``forecast``; ids that are summed over are null.  See the module
    for what is solved and :func:`base_forecasts` for what it starts from.  Weeks of more than ``task_series``
    series are solved by joins and aggregates.  Fails if sums still differ at the end.
    """
    bases = keep_result(base_forecasts(sales, year), "base-forecasts")
    if bases.count() <= task_series * YEAR_WEEKS:
        return bases.groupBy("week").applyInArrow(_week_forecasts, "regionid string, product string, week string, forecast double")
    return _solve_by_joins(bases)


def _solve_by_joins(bases: DataFrame) -> DataFrame:
    """Forecasts of all weeks, however many store-products they have."""
    single = F.col("regionid").isNotNull() & F.col("product").isNotNull()
    members = bases.where(single)
    nodes = bases.where(~single).withColumn("price", F.lit(0.0))
    for _ in range(MOST_ROUNDS):
        priced = _to_members(members, nodes, "price").withColumn("forecast", F.col("base") - _weight() * F.col("_sum"))
        above = keep_result(priced.where("forecast > 0").drop("_sum"), "forecasts")
        nodes = _to_nodes(nodes, above, gap=F.col("forecast"), scale=_weight())
        gap = F.col("gap") - F.col("base") - _weight() * F.col("price")
        nodes = keep_result(nodes.withColumns({"gap": gap, "scale": F.col("scale") + _weight()}), "prices")
        if nodes.where(F.abs("gap") > TOLERANCE * _weight()).isEmpty():
            break
        nodes = _solve(nodes, above.select(*members.columns))
    else:
        raise RuntimeError(f"forecasts do not add up after {MOST_ROUNDS} rounds")
    solved = members.join(above.select("regionid", "product", "week", "forecast"), ["regionid", "product", "week"], "left")
    return _levels(solved.withColumn("forecast", F.coalesce("forecast", F.lit(0.0))), "week", "forecast")
