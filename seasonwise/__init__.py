"""Weekly sell-out analytics on Spark.

Cleaning, master-data joins, centred moving averages and week-of-year
seasonality indices for weekly retail sales, plus pricing, rounding and share
reconciliation, CSV/JDBC/catalog input and output, and streaming ingestion.
Every operator is a Spark DataFrame transformation, so jobs run as distributed
Catalyst plans.
"""

__version__ = "0.1.0"
