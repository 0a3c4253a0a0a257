"""Ready-made jobs over the ratings, catalog, customer, order, session and product data.

Each job function takes a Spark session and the folder holding the input
tables, and returns a lazy DataFrame; writer functions persist results.

* ratings: rating feed and movie catalog (ingest, means and titles, reports,
  upserts, pair counts, sessions, sketches)
* customers: customer files (ingest, selection, merge, routing, snapshot, upsert)
* orders: order, user and return lines (totals, groups, joins, key checks)
* sessions: session log and stored sessions (recoding, conversion, reports)
* viewing: sessions running at once, viewer retention, completion, next videos,
  and the merged session store
* spending: unusual order amounts and customer classes by sales
* taste: taste groups, similar movies, fair ratings, means known at rating time,
  mergeable rating samples
* products: the operational product table (extract, counts, snapshot)
* text_lines: line-level upper-casing and length keys
* recommend: rating model and recommendations
* layouts: raw record layouts and their parsers
* *_sql: DuckDB reference SQL for the jobs' own tests
"""
