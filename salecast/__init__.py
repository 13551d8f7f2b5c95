"""salecast: retail demand analytics and next-month sales forecasting on Spark.

The package turns daily point-of-sale lines plus shop, item, category and
holiday lists into a zero-filled monthly shop x item panel, derives revenue,
recency, lag and calendar features, profiles the feed, and trains, tunes and
averages gradient-boosted tree models that forecast next month's units per
requested shop and item.

Layout:

* ``sources``    declared schemas, table readers, CSV/Feather files, sinks
* ``functions``  column expressions (dates, shop ids, category rules, calendar)
                 and reusable aggregates (exact distributed percentiles, mode)
* ``operators``  DataFrame -> DataFrame transforms: cleaning, dimensions,
                 monthly panel, group statistics, forecast rows, features,
                 holidays, profiling
* ``plans``      whole jobs from a folder of tables to one result, the model
                 training, tuning and submission plans, incremental upkeep
* ``streaming``  Structured Streaming ingest and running monthly totals
"""

__version__ = "0.2.0"
