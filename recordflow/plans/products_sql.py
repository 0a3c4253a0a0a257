"""DuckDB reference SQL for the product jobs."""

PRODUCT_EXTRACT_BY_NAME_SQL = "SELECT name, city, currency FROM products WHERE name = 'red widget'"

PRODUCTS_PER_CITY_CURRENCY_SQL = "SELECT city, currency, count(*) AS product_count FROM products GROUP BY city, currency"

PRODUCTS_SNAPSHOT_TO_PARQUET_SQL = "SELECT product_id, name, city, currency FROM products"
