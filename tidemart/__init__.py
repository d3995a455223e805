"""tidemart: retail analytics on Spark.

Turns the raw extracts of an online shop (orders, line items, shoppers, the
product catalogue, returns, ratings, campaigns and a country lookup) into a
base layer of current record versions, a prep layer, a star schema and
reporting marts, with incremental fact loads, type-2 customer history,
data-quality checks and a few streaming and approximate variants.

Every job is a plain function of DataFrames (or of a source folder), written
with the DataFrame API so Catalyst and AQE plan the joins, shuffles and scans.
"""

__all__ = ["session"]
