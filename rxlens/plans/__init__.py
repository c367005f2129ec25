"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads its tables, builds one lazy plan from the operators and returns the result
DataFrame. Jobs that store something (enriched tables, models, exports, stream outputs)
write under the session's checkpoint directory.
"""
