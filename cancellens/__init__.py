"""Canceled-order analytics on Spark.

The package turns a feed of order snapshots into a canceled-orders table, an
item-level canceled-orders report and a published fact table, checks them, and
answers the analytical questions a team asks of canceled orders.

Layout:

* ``sources``   reading the input tables with declared schemas, and the
  committed, versioned table store the jobs write to;
* ``functions`` column expressions shared by the jobs;
* ``operators`` reusable DataFrame operators (first row per key, lookups,
  data checks, freshness);
* ``plans``     the jobs themselves, each a function from inputs to a DataFrame;
* ``streaming`` the Structured Streaming variants of the order load.
"""

__version__ = "0.1.0"
