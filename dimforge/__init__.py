"""dimforge: a Spark-native dimensional warehouse for bookstore order data.

Sources are read with declared schemas, turned into conformed dimensions, a
weighted bridge, a transaction fact and an accumulating order-lifecycle
snapshot, checked for integrity and published as versioned tables. Reports,
streaming jobs and analytics run on top of the model.
"""

__version__ = "0.1.0"
