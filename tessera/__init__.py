"""tessera: table, text, time-series and model jobs written as Spark DataFrame plans.

Operators are plain functions over DataFrames and Columns that compose with
``DataFrame.transform``; the ``plans`` package binds them to concrete tables.
"""

__version__ = "0.1.0"
