"""DuckDB reference SQL for the customer jobs, over tables named as inputs."""

from recordflow.plans.sql_parts import CUSTOMERS_CTE, with_ctes

_C = with_ctes(CUSTOMERS_CTE)

INGEST_CUSTOMER_LINES_SQL = _C + "\nSELECT id, name, last_name, city, source_file FROM customers"

CUSTOMERS_IN_CITY_SQL = _C + "\nSELECT id, name, last_name, city FROM customers WHERE city = 'Los Angeles'"

CUSTOMERS_IN_CITY_WITH_HEADER_SQL = _C + """
SELECT 'Id, Name, LastName, City' AS value
UNION ALL
SELECT concat_ws(',', CAST(id AS VARCHAR), name, last_name, city) FROM customers WHERE city = 'Los Angeles'"""

MERGE_CUSTOMER_FILES_SQL = """
SELECT 'Id,Name,LastName,City' AS value
UNION ALL
SELECT value FROM customer_lines WHERE value <> 'Id,Name,LastName,City'"""

ROUTE_CUSTOMERS_BY_CITY_SQL = _C + """
SELECT id, name, last_name, city,
  CAST(CASE WHEN city = 'Los Angeles' THEN 0 WHEN city = 'Phoenix' THEN 1 ELSE 2 END AS INTEGER) AS bucket
FROM customers"""

LATEST_CUSTOMER_SNAPSHOT_SQL = _C + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, name DESC, last_name DESC, city DESC) AS rn
  FROM customers
)
SELECT id, name, last_name, city, source_file FROM ranked WHERE rn = 1"""

CUSTOMERS_PER_CITY_SQL = _C + """
SELECT city, count(DISTINCT id) AS customer_count, count(*) AS line_count FROM customers GROUP BY city"""

CUSTOMER_VERSION_CONFLICTS_SQL = _C + """
SELECT id, count(DISTINCT (name, last_name, city)) AS version_count, count(*) AS line_count,
  count(DISTINCT source_file) AS file_count
FROM customers GROUP BY id HAVING count(DISTINCT (name, last_name, city)) >= 2"""

EXPORT_CUSTOMERS_DELIMITED_SQL = _C + """
SELECT concat_ws(',', CAST(id AS VARCHAR), coalesce(name, 'null'), coalesce(last_name, 'null'), coalesce(city, 'null')) AS value
FROM customers"""

CUSTOMER_FILE_QUALITY_REPORT_SQL = _C + """
SELECT source_file, count(*) AS line_count,
  count(*) FILTER (WHERE status = 'header') AS header_count,
  count(*) FILTER (WHERE status = 'valid') AS valid_count,
  count(*) FILTER (WHERE status = 'blank') AS blank_count,
  count(*) FILTER (WHERE status = 'invalid') AS other_invalid_count
FROM cl_checked GROUP BY source_file"""
