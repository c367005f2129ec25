"""rxlens: pharmacy sales analytics and symptom classification on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so it chains with ``DataFrame.transform`` and lets Catalyst plan the work.
"""

from rxlens.catalog import CATEGORIES, CATEGORY_NAMES

__all__ = ["CATEGORIES", "CATEGORY_NAMES"]
