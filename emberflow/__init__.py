"""emberflow: keyed stream analytics for sensor readings and text feeds on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API, so the same code runs on a laptop and on a cluster.
Ordered operators take an explicit arrival-order column (``seq``) because
arrival order, not event time, decides their results.
"""

__version__ = "0.1.0"
