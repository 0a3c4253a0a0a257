"""recordflow: batch record processing and analytics on Spark DataFrames.

The library turns raw delimited lines, columnar files and database tables into
typed DataFrames, and offers small composable operators (filter, recode, route,
merge, deduplicate, aggregate, join, enrich) plus ready-made jobs built from
them. Every operator is a lazy DataFrame-to-DataFrame function that Spark plans
and runs; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
