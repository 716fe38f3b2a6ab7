"""cardlens: catalog profiling, feature engineering and price modelling on Spark.

The library reads a nested catalog of trading-card printings (and the raw lines of
its bulk downloads), profiles missing values and tag frequencies, turns messy
attributes into features and trains a random-forest price model.  Everything is
expressed with DataFrame operations and ``pyspark.ml`` stages, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
