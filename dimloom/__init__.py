"""dimloom: a dimensional sales warehouse built from DataFrame jobs.

The package reads landed sales extracts (orders, order lines, master data,
a weekly supplier change feed and a supplied calendar), flattens them into
keyed dimensions with gap-free surrogate keys, keeps append-only type-2
supplier history, loads a date-partitioned sales fact in full or one day at a
time with point-in-time supplier keys, and runs star-schema reports.

Layout of the package:

- ``sources``   readers of the landing tables, delimited files and lake folders
- ``functions`` column expressions (folder dates from paths, date keys)
- ``operators`` general DataFrame operators (keys, lookups, history, profiles)
- ``plans``     the warehouse itself: dimensions, facts, history, reports, jobs
- ``streaming`` Structured Streaming variants of the loads
"""

__version__ = "0.1.0"
