"""Site-level emissions analytics on Spark.

Folds a registry of installations and their yearly reported emissions and free allocation into one
profile per site, assigns sites to regions, and derives rankings, trends, closures, allocation
balances, spatial neighbourhoods, map selections and data-quality checks as DataFrame jobs.
"""

__version__ = "0.1.0"
