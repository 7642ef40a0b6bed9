"""Entities: documents and email addresses linked into connected groups.

A document is linked to the normalized email of each of its versions
(snapshot text and every non-delete change); relational rows contribute
email nodes. Groups are the connected components of that graph, labelled by
their least node string.

Components are found by contraction: in each round every node is merged into
a node at most two links away, and the next round works on what is left of the
graph, a fraction of it. All rounds together so move little more than the first.
Nodes are 64-bit numbers meanwhile; their strings return at the end. A hot node
(a placeholder address shared by many documents) is handled by the adaptive
skew-join split and the map-side ``min``, and is gone after a round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions import rules as R
from userloom.session import written
from userloom.sources.documents import documents


def _email_node(email: F.Column) -> F.Column:
    valid = R.is_valid_email(email) & (email != R.DEFAULT_EMAIL)
    return F.when(valid, F.concat(F.lit("email:"), R.normalize_email(email)))


def entity_graph(relational: DataFrame, lines: DataFrame, events: DataFrame):
    """(nodes, edges): nodes has column ``node``; edges has ``a`` and ``b``
    (doc node, email node), each pair once."""
    docs = documents(lines, email=J.string_field("doc", "email"))
    snap = docs.select(F.when(F.col("_id").isNotNull(), F.concat(F.lit("doc:"), "_id")).alias("doc"),
                       _email_node(F.col("email")).alias("email"))
    rel = relational.select(F.lit(None).cast("string").alias("doc"), _email_node(F.col("email")).alias("email"))
    return _graph(snap.unionByName(rel).unionByName(_event_links(events)))


def _event_links(events: DataFrame) -> DataFrame:
    """The document and email node of each event; a delete has no email."""
    return events.select(
        F.concat(F.lit("doc:"), "doc_id").alias("doc"),
        F.when(F.col("op") != "delete",
               _email_node(J.string_field(J.parse("doc"), "email"))).alias("email"))


def _graph(links: DataFrame):
    """(nodes, edges) of links between a ``doc`` and an ``email`` node, either may be null."""
    # Links feed both the nodes and the edges: materialise them once.
    links = written(links, "entity-links")
    nodes = (links.select(F.col("doc").alias("node"))
             .unionByName(links.select(F.col("email").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (links.where(F.col("doc").isNotNull() & F.col("email").isNotNull())
             .select(F.col("doc").alias("a"), F.col("email").alias("b")).distinct())
    return nodes, edges


def _numbered(nodes: DataFrame):
    """The distinct ``nodes`` with a number ``id`` for each, and the function that gives a column's numbers."""
    for salt in itertools.count():
        number = lambda column, salt=salt: F.xxhash64(F.lit(salt), column)
        named = written(nodes.select("node").distinct().select(number("node").alias("id"), "node"), "numbered-nodes")
        # Two nodes with one number are very rare; another salt parts them.
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return named, number


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``group_id``: the least node of each connected component.

    ``nodes`` holds both ends of all ``edges``. Each round draws new numbers for
    the nodes that still have links. A node merges into the least number that its
    neighbours see among themselves and their own neighbours; links within it vanish.
    """
    named, number = _numbered(nodes)
    edges = written(edges.select(number("a").alias("a"), number("b").alias("b")).where("a != b").distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        # On 64-bit numbers this hash is one to one, so merged nodes stay apart from others.
        drawn = lambda node, n=len(rounds): F.xxhash64(F.lit(n), node)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seen = (both.groupBy("a").agg(F.min(drawn("b")).alias("least"))
                .select(F.col("a").alias("b"), F.least("least", drawn("a")).alias("least")))
        merged = written(both.join(seen, "b").groupBy(F.col("a").alias("id")).agg(F.min("least").alias("into")), "merged")
        rounds.append(merged)
        end = lambda side, merged=merged: merged.select(F.col("id").alias(side), F.col("into").alias(f"{side}_into"))
        edges = written(edges.join(end("a"), "a").join(end("b"), "b").where("a_into != b_into")
                        .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
                        .distinct(), "links")
    # Where each node ended: numbers of different rounds may be equal, so the round belongs to the group's name.
    ended = edges.select(F.col("a").alias("id"), F.lit(-1).alias("round"), F.col("b").alias("root"))
    for n, merged in reversed(list(enumerate(rounds))):
        later = ended.select(F.col("id").alias("into"), "round", "root")
        ended = merged.join(later, "into", "left").select(
            "id", F.coalesce("round", F.lit(n)).alias("round"), F.coalesce("root", "into").alias("root"))
    linked = named.join(ended, "id", "left").select("node", "round", "root")
    least = linked.where("root is not null").groupBy("round", "root").agg(F.min("node").alias("least"))
    return (linked.join(least, ["round", "root"], "left")
            .select("node", F.coalesce("least", "node").alias("group_id")))


def user_entity_groups(relational: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Every document and email node with the id of its entity group."""
    nodes, edges = entity_graph(relational, lines, events)
    return connected_components(nodes, edges)


def merge_entity_groups(groups: DataFrame, relational: DataFrame, events: DataFrame) -> DataFrame:
    """``groups`` (node, group_id) after more relational rows and change events.

    The result equals a run over everything, as links are never taken back. Only
    the groups that the new links touch are connected anew, each as a single node;
    the other rows keep their group. Rows merged before change nothing.
    """
    rel = relational.select(F.lit(None).cast("string").alias("doc"), _email_node(F.col("email")).alias("email"))
    nodes, edges = _graph(rel.unionByName(_event_links(events)))
    # The group of each node of the batch; a new node is a group of its own.
    held = groups.select("node", F.col("group_id").alias("held"))
    touched = (nodes.join(held, "node", "left")
               .select("node", F.coalesce("held", "node").alias("group"), F.col("held").isNull().alias("new"))
               .checkpoint())
    group_of = lambda side: touched.select(F.col("node").alias(side), F.col("group").alias(f"{side}_group"))
    links = (edges.join(group_of("a"), "a").join(group_of("b"), "b").where("a_group != b_group")
             .select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct())
    merged = (connected_components(touched.select(F.col("group").alias("node")).distinct(), links)
              .where("node != group_id").select(F.col("node").alias("from"), F.col("group_id").alias("into")))
    rows = groups.select("node", "group_id").unionByName(
        touched.where("new").select("node", F.col("group").alias("group_id")))
    return (rows.join(merged, F.col("group_id") == F.col("from"), "left")
            .select("node", F.coalesce("into", "group_id").alias("group_id")))
