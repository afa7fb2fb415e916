"""Build, refresh, query and tune a data warehouse with PySpark.

``operators`` contains reusable warehouse transformations that take and return DataFrames.
``plans`` and ``streaming`` contain the jobs that apply them to a wholesaler's source tables.
"""

__version__ = "0.1.0"
