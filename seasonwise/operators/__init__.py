"""DataFrame-to-DataFrame operators of the sales domain.

Every operator extends the caller's logical plan and returns it unexecuted;
only sinks run a plan.  Column names and constants are parameters with the
domain's usual values as defaults.

* ``cleaning``: period filters, product and store scopes, point lookups, the quantity ceiling
* ``columns``: projections, lenient casts, schema application, keys, period parts, previews
* ``enrich``: master-data joins with measured broadcasts
* ``series``: series rows, positions and centred moving averages (with the hot-series path)
* ``seasonality``: ratios, the weekly index, group and wide-export indices, weekly profiles
* ``forecast``: the weeks ahead from the latest level and the seasonality, and their error in a past year
* ``learned``: one model for all stores and products, trained and saved, then used to forecast
* ``anomalies``: quantities that fit neither their neighbours nor the season, exact medians of groups of any size
* ``consistent``: forecasts of store-products, stores, products and the total that add up
* ``levels``: runs of weeks on one sales level
* ``similarity``: products with similar yearly patterns
* ``overlap``: periods in which a list price and a promotion held together
* ``master_data``: ids that master tables miss, repeat or leave unnamed
* ``history``: versions of restated figures, weeks missing inside series
* ``performance``: revenue, target attainment, promotion effect
* ``pricing``: uplift, discounts, labels, half-up rounding, share reconciliation
* ``sketches``: approximate distinct counts and quantiles
* ``quality``: validation, de-duplication, latest-wins selection
* ``sizing``: table measurements behind broadcast decisions
"""
