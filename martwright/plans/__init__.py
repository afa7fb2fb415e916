"""Warehouse batch jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write tables take a ``warehouse`` path. Rerunning with the same path resumes from the stored
state; if it is omitted, a new warehouse is created in the cluster's shared directory.
"""
