"""Products whose sales follow the same yearly pattern."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonwise.functions import is_six_digits, week_number
from seasonwise.functions.arrays import nearest_profiles
from seasonwise.operators.seasonality import seasonal_ratio
from seasonwise.sources.storage import checkpoint_dir

YEAR_WEEKS = 52

# Products compared in one task, and profiles sent to all tasks at once (about 30 MB).
BLOCK_PRODUCTS = 256
SLICE_PRODUCTS = 65_536


def yearly_profiles(sales: DataFrame, period: str = "yearweek", value: str = "qty") -> DataFrame:
    """``product`` and ``profile``: its mean ratio to the moving average in weeks 01 to 52, over all stores and years.

    Products without a ratio for some week are left out.
    """
    in_year = sales.where(is_six_digits(period) & (week_number(period) >= 1))
    means = seasonal_ratio(in_year, period=period, value=value).groupBy("product", "week").agg(F.avg("ratio").alias("ratio"))
    # At most one entry for each week of year.
    weeks = F.array_sort(F.collect_list(F.struct("week", "ratio")))["ratio"]
    whole = means.where(F.col("ratio").isNotNull()).groupBy("product").agg(weeks.alias("profile"))
    return whole.where(F.size("profile") == YEAR_WEEKS)


def similar_seasons(sales: DataFrame, k: int = 5, band: int = 4) -> DataFrame:
    """The ``k`` products whose yearly pattern is most like that of each product.

    Patterns may be shifted against each other by up to ``band`` weeks (see
    :func:`seasonwise.functions.arrays.warped_distances`).  Returns ``product``, ``rank`` from 1, ``similar_product``
    and ``distance``; ties are in order of the similar product.

    Blocks of products are compared with slices of the catalogue, which are sent to the tasks one after the other.
    Most pairs are skipped by a lower bound of their distance.
    """
    checkpoint_dir(sales.sparkSession)
    profiles = yearly_profiles(sales).checkpoint()
    count = profiles.count()
    slices, blocks = max(1, -(-count // SLICE_PRODUCTS)), max(1, -(-count // BLOCK_PRODUCTS))

    def packed(groups: int, names: str, values: str) -> DataFrame:
        """Profiles in groups of bounded size, each a row with names in order and all their values in a row."""
        group = F.pmod(F.xxhash64("product"), F.lit(groups)).alias("_group")
        members = F.array_sort(F.collect_list(F.struct("product", "profile")))
        rows = profiles.groupBy(group).agg(members.alias("_members"))
        return rows.select("_group", F.col("_members")["product"].alias(names), F.flatten(F.col("_members")["profile"]).alias(values))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                place = {name: i for i, name in enumerate(row.others)}
                same = np.array([place.get(name, -1) for name in row.names])
                ours, theirs = (np.asarray(x).reshape(-1, YEAR_WEEKS) for x in (row.profiles, row.other_profiles))
                best, distance = nearest_profiles(ours, theirs, same, k, band)
                at, n = np.nonzero(best >= 0)
                yield pd.DataFrame(
                    {"product": row.names[at], "similar_product": row.others[best[at, n]], "distance": distance[at, n]}
                )

    asked = packed(blocks, "names", "profiles")
    if blocks > 1:
        # A set number of partitions keeps the few, costly blocks apart.
        asked = asked.repartition(blocks, "_group")
    asked = asked.drop("_group")
    catalogue = packed(slices, "others", "other_profiles")
    found = None
    for number in range(slices):
        part = asked.withColumn("_group", F.lit(number).cast("long")).join(F.broadcast(catalogue.where(F.col("_group") == number)), "_group")
        part = part.mapInPandas(compare, "product string, similar_product string, distance double")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("product").orderBy("distance", "similar_product")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("product", "rank", "similar_product", "distance")
