"""userloom: ingest, cleanse and load user records with Spark.

The library reads user records from a relational ``users`` table and from a
schemaless ``users`` document collection (a JSON Lines export plus its change
feed), repairs blank names, malformed emails and invalid ages, drops one
excluded email domain from the documents, gives document users an age, and
loads the result into a warehouse users table, or previews it as text.

Everything is expressed with DataFrame column expressions so Catalyst can
prune, push down and fuse the work; Python only runs for rare helper work
(classifying the reason a quarantined line is malformed).

Subpackages:

- ``functions``: column-level rules (name, email, age, JSON typing).
- ``sources``: readers for the relational table and the document export.
- ``operators``: DataFrame transforms (cleansing, change feed, profiling).
- ``sinks``: warehouse loads and previews.
- ``plans``: end-to-end jobs that combine sources, operators and sinks.
- ``streaming``: Structured Streaming versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
