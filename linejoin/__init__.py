"""linejoin: join order facts to product dimensions that arrive as delimited text.

The package loads folders of text lines into typed tables, enriches orders with
product names and prices through inner, left-lookup and broadcast joins, groups
and sorts by key, and publishes the results as delimited text or as a SQL table.
All heavy work is expressed with Spark DataFrame operations so Catalyst plans it
and the executors run it; the driver only coordinates.
"""

__version__ = "0.1.0"
