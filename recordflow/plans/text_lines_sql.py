"""DuckDB reference SQL for the line-level text jobs.

DuckDB upper-cases 'ß' to the capital sharp s; the full mapping asked for
here turns it into 'SS', so the reference spells that case out.
"""

UPPERCASE_LINES_SQL = "SELECT upper(replace(value, 'ß', 'SS')) AS value FROM user_lines"

LINES_KEYED_BY_LENGTH_SQL = """
SELECT CAST(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length,
  value AS line
FROM user_lines"""
