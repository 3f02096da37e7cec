"""marketlens: order analytics for marketplace extracts on Apache Spark.

The package turns raw marketplace order extracts (orders, order lines,
products, customers, payments, reviews, sellers, geolocation and a category
lookup) into cleaned tables, an item-level master table, a BI table, business
reports, data-quality profiles, hypothesis tests and regression models.

Every operator takes and returns :class:`pyspark.sql.DataFrame` objects and is
expressed with built-in Spark SQL functions, so Catalyst can push filters and
projections into the Parquet scans and the work spreads over the cluster.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to Python workers by value, so grouped pandas
# functions and p-value helpers run on executors without installing the
# package there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
