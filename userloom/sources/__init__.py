"""Readers for the two user sources: the relational ``users`` table and the
``users`` document collection (export lines and change feed)."""

# Names of the two sources, as stored in the ``source`` column of loads and
# profiles.
RELATIONAL = "relational"
DOCUMENTS = "documents"
