"""tillcast: hierarchical daily sales forecasting on Spark.

Raw till records go through three stages, each a set of DataFrame operators:

* prepare: validate the feed, drop replayed lines, keep the shop/item series with
  records in every month and densify them into a zero-filled daily panel;
* train: sum the panel up a hierarchy (Total -> shop -> item by default), record the
  tree, and fit one exponential-smoothing model per node;
* predict: forecast every node, reconcile the forecasts so that they add up the tree
  and are non-negative, and publish the leaf forecasts.

Every operator takes and returns DataFrames; nothing that grows with the data is
collected to the Spark driver.
"""

__version__ = "0.1.0"
