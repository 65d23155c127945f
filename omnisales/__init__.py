"""omnisales: a Spark-native analytics engine for multi-channel retail sales.

Raw exports of an online shop and of store tills land as tables; the library
unifies them into a date-partitioned star schema, publishes report views and
load checks, and offers analytics, data-quality, sampling, streaming and
machine-learning jobs over the same data. Every job is a DataFrame plan that
Spark partitions, shuffles and optimizes; nothing passes through the driver.
"""

__version__ = "0.1.0"
