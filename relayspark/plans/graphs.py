"""Graph jobs: causation chains between messages, transfer clusters of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayspark.operators.graph import chase_parents, connected_components, descendant_counts
from relayspark.plans.common import messages
from relayspark.plans.headers import integer_text
from relayspark.session import Scratch
from relayspark.sources.tables import read_table

#: Steps over all messages are cut into tasks of about so many rows, so that a task needs the same memory for any log.
ROWS_PER_TASK = 250_000


def causation_links(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    """``ids(id)`` of all distinct messages, ``links(id, parent)`` of those in causation chains, and the number
    of tasks for a step over all ids.

    ``parent`` is the message named by the ``causation_id`` header, when that is
    another known message; it is NULL for the first message of a chain. Most
    messages cause nothing and name no cause, so they stay out of ``links``.
    """
    scratch = Scratch(spark, "causation")
    log = messages(spark, root)
    n_tasks = max(1, -(-log.count() // ROWS_PER_TASK))
    named = integer_text(F.try_element_at("headers", F.lit("causation_id")))
    causes = scratch.store(log.select("id", named.alias("parent")).repartition(n_tasks, "id")
                           .groupBy("id").agg(F.max("parent").alias("parent")))
    caused = causes.where(F.col("parent") != F.col("id"))
    # Each cause is looked up once: a message that caused very many others would bring them all to one task.
    known = scratch.store(caused.select(F.col("parent").alias("id")).distinct().repartition(n_tasks, "id")
                          .join(causes.select("id").repartition(n_tasks, "id"), "id", "left_semi"))
    links = scratch.store(caused.join(known.select(F.col("id").alias("parent")), "parent").select("id", "parent"))
    firsts = known.join(links, "id", "left_anti").select("id", F.lit(None).cast("long").alias("parent"))
    return causes.select("id"), scratch.store(links.unionByName(firsts)), n_tasks


def causation_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """Every message with the message that started its causation chain and its depth."""
    ids, links, n_tasks = causation_links(spark, root)
    chains = chase_parents(links).select("id", "root_id", "depth")
    return ids.repartition(n_tasks, "id").join(chains.repartition(n_tasks, "id"), "id", "left").select(
        "id", F.coalesce("root_id", "id").alias("root_id"), F.coalesce("depth", F.lit(0)).alias("depth"))


def causation_fanout_top20(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The messages that caused the most downstream messages, directly and in total."""
    _, links, _ = causation_links(spark, root)
    below = descendant_counts(links, chase_parents(links)).where(F.col("n_descendants") > 0)
    top = Scratch(spark, "fanout").store(below.orderBy(F.col("n_descendants").desc(), F.col("id").asc()).limit(k))
    children = links.join(F.broadcast(top.select(F.col("id").alias("parent"))), "parent").groupBy(
        F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    topics = messages(spark, root).select("id", "topic").join(F.broadcast(top.select("id")), "id").dropDuplicates(["id"])
    w = Window.orderBy(F.col("n_descendants").desc(), F.col("id").asc())
    return top.join(topics, "id").join(children, "id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "topic",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_descendants")


def transfer_counterparty_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked by transfers (either direction, any state) grouped into
    connected components named by their smallest account id."""
    t = read_table(spark, root, "transfers").select("account_id", "counterparty_account_id")
    vertices = t.select(F.col("account_id").alias("id")).unionByName(
        t.select(F.col("counterparty_account_id").alias("id"))).where(F.col("id").isNotNull()).distinct()
    edges = t.select(F.col("account_id").alias("src"), F.col("counterparty_account_id").alias("dst"))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("account_id"), F.col("component").alias("component_id"), "component_size")
