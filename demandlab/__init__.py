"""demandlab: daily bus-ridership analytics and forecasting on Apache Spark.

The library turns raw ridership deliveries into a clean daily panel, profiles
and explores it, derives model features, fits and evaluates regressors with
MLlib, and scores forecast requests and what-if scenarios — all as Spark
DataFrame plans that partition and shuffle the work across a cluster.
"""

__version__ = "0.1.0"
