"""DuckDB reference SQL for the order, user and return jobs."""

from recordflow.plans.sql_parts import ORDERS_CTE, int_of, stripped, with_ctes

_O = with_ctes(ORDERS_CTE)

ORDER_TOTAL_PER_CUSTOMER_SQL = _O + """
SELECT customer_id, CAST(sum(amount) AS BIGINT) AS total_amount, count(*) AS order_count
FROM order_amounts GROUP BY customer_id"""

ORDER_AMOUNTS_GROUPED_SQL = _O + """
SELECT customer_id, list_sort(list(amount)) AS amounts FROM order_amounts GROUP BY customer_id"""

ORDER_AMOUNT_STATS_PER_CUSTOMER_SQL = _O + """
SELECT customer_id, count(*) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount,
  min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount
FROM order_amounts GROUP BY customer_id"""

COUNT_ORDER_LINES_SQL = "SELECT count(*) AS line_count FROM order_lines"

DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT value FROM order_lines"

READ_OBJECT_STORE_ORDERS_SQL = "SELECT value FROM order_lines WHERE NOT regexp_matches(value, '[\\r\\n]')"

ORDERS_WITH_USERS_SQL = _O + """
SELECT o.user_id, o.f1, o.f2, o.amount, u.name FROM order_fields o JOIN users u USING (user_id)"""

ORDERS_LEFT_JOIN_USERS_SQL = _O + """
SELECT o.user_id, o.f1, o.f2, o.amount, u.name FROM order_fields o LEFT JOIN users u USING (user_id)"""

USERS_RIGHT_JOIN_ORDERS_SQL = _O + """
SELECT u.user_id, u.name, o.f1, o.f2, o.amount FROM users u LEFT JOIN order_fields o USING (user_id)"""

COGROUP_ORDERS_USERS_SQL = _O + """
, keys AS (SELECT user_id FROM order_fields UNION SELECT user_id FROM users),
o AS (SELECT user_id, list_sort(list({'f1': f1, 'f2': f2, 'amount': amount})) AS orders FROM order_fields GROUP BY user_id),
n AS (SELECT user_id, list_sort(list(name)) AS names FROM users GROUP BY user_id)
SELECT k.user_id AS key, coalesce(o.orders, []) AS orders, coalesce(n.names, []) AS names
FROM keys k LEFT JOIN o USING (user_id) LEFT JOIN n USING (user_id)"""

ORDERS_WITHOUT_RETURNS_SQL = _O + f"""
SELECT {int_of('user_id')} AS id, f1, f2, amount FROM order_fields
WHERE user_id NOT IN (SELECT customer_id FROM return_keys) AND {int_of('user_id')} IS NOT NULL"""

ORDERS_OF_RETURNING_CUSTOMERS_SQL = _O + """
SELECT user_id, f1, f2, amount FROM order_fields WHERE user_id IN (SELECT customer_id FROM return_keys)"""

USERS_WITHOUT_ORDERS_SQL = _O + """
SELECT user_id, name FROM users WHERE user_id NOT IN (SELECT user_id FROM order_fields)"""

ORDERS_WITH_USER_AND_RETURN_FLAG_SQL = _O + """
SELECT o.user_id, o.f1, o.f2, o.amount, u.name, o.user_id IN (SELECT customer_id FROM return_keys) AS returned
FROM order_fields o LEFT JOIN users u USING (user_id)"""

ORDER_LINES_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT {stripped()} AS line, string_split({stripped()}, ',') AS a FROM order_lines)
SELECT CASE WHEN line = '' THEN 'blank'
            WHEN len(a) >= 4 AND {int_of('a[4]', 'INTEGER')} IS NOT NULL THEN 'valid'
            ELSE 'invalid' END AS outcome,
  count(*) AS line_count
FROM s GROUP BY 1"""
