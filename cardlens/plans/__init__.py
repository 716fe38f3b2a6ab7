"""Catalog jobs: each function takes a SparkSession and the folder holding the tables.

A job reads the tables it needs with column pruning and filter pushdown, runs as a
lazy DataFrame plan and returns its result without collecting it.  Jobs that write
tables (loads, merges, models, streams) put them under the session's shared folder.
"""
