"""Mortgage loan analytics on Apache Spark.

Reads loan acquisition records and monthly payment histories, consolidates
raw pipe-delimited deliveries, labels loans by observed foreclosure, builds
model features, trains and evaluates a logistic foreclosure model, and
reports portfolio, data-quality and loss analytics.  Every step is a
DataFrame transformation, so Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
