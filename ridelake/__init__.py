"""ridelake: a PySpark ELT and analytics library for taxi-trip data.

It lands raw trip files, normalizes nested API and change-feed records,
loads tables by replace, append, merge or cursor, lays tables out by
partition and sort order, builds a deduplicated star schema with a
monthly revenue mart, runs data-quality tests and answers analytical
queries. Everything is expressed with the DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans the work.
"""

__version__ = "0.1.0"
