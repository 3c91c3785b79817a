"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual time is the number of words its
source has served so far, divided by the source's weight, so a source of twice the weight moves
twice as fast.  In the order of these times, documents go into the mix until the budget is spent.
A source that is used up starts again, up to a number of copies; then the others share what is left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.ranges import running_total
from ledgerlens.llm.shared import free_name
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5  # words of the mix for each word of the input
COPIES = 2
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place_in_queue(doc_id: Column) -> Column:
    return F.xxhash64(F.lit("queue"), doc_id)


def weigh_in_turn(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The sources of ``sizes`` (source, size) with their sizes, and the weights in turn by name, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(sources, [F.col("source").asc_nulls_last()], "one", "place")
    turn = F.array(*map(F.lit, weights))
    return reliable_checkpoint(ranked.select("source", "source_size", F.get(turn, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight")))


def share_out(sources: DataFrame, budget: float = BUDGET, copies: int = COPIES) -> DataFrame:
    """Add column target: each source's part of the budget by weight, at most ``copies`` times its size.

    What a source can't take is shared by the others.  Each step adds the sources that are full at
    the present level; it ends when there are no more.
    """
    full = F.col("source_size") * copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        before, is_full = level, full <= F.col("weight") * level
        taken, weight = sources.agg(F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, F.col("weight")))).first()
        level = max(level, (budget * total - (taken or 0)) / weight) if weight else math.inf
    return sources.withColumn("target", F.least(full.cast("double"), F.col("weight") * level) if math.isfinite(level) else full.cast("double"))


def _cuts(sizes: DataFrame, sources: DataFrame, budget: float, copies: int) -> DataFrame:
    """For each source, up to which place in its queue each copy goes into the mix (cut1, cut2, ...).

    A document counts at half its words: so each source ends within half a document of its target.
    """
    queue = running_total(sizes.withColumn("place", _place_in_queue(F.col("doc_id"))),
                          [F.col("source").asc_nulls_last(), F.col("place"), F.col("doc_id")], "size", "served")
    ahead = running_total(sources, [F.col("source").asc_nulls_last()], "source_size", "up_to")
    ahead = ahead.withColumn("ahead", F.col("up_to") - F.col("source_size")).withColumnRenamed("source", "of")
    timed = queue.join(_small(ahead), F.col("source").eqNullSafe(F.col("of")))
    timed = timed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    served = F.col("served") - F.col("ahead") - F.col("size") / 2 + (F.col("copy") - 1) * F.col("source_size")
    timed = timed.where("size > 0").select("source", "place", "size", "copy", (served / F.col("weight")).alias("time"))
    mixed = running_total(timed, [F.col("time"), F.col("place"), F.col("copy")], "size", "words")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return mixed.where(F.col("words") - F.col("size") / 2 <= budget * total).groupBy(F.col("source").alias("cut_source")).agg(
        *(F.max(F.when(F.col("copy") == c, F.col("place"))).alias(f"cut{c}") for c in range(1, copies + 1)))


def _small(sources: DataFrame) -> DataFrame:
    """A table of sources, to be broadcast unless there are very many."""
    sources = reliable_checkpoint(sources)
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def mix(docs: DataFrame, sizes: DataFrame, sources: DataFrame, budget: float = BUDGET, copies: int = COPIES, name: str = "mix_copies") -> DataFrame:
    """``docs`` with column ``name``: how often the mix takes each document, 0 to ``copies``.

    docs: doc_id, source and any other columns.  sizes: its doc_id, source and size.  sources: source,
    source_size and weight.  The choice depends on nothing but these, so another run agrees.  Rows with
    the same doc_id and source go together.
    """
    cuts = _small(_cuts(sizes, sources, budget, copies))
    place = _place_in_queue(docs["doc_id"])
    taken = sum((F.coalesce((place <= cuts[f"cut{c}"]).cast("int"), F.lit(0)) for c in range(1, copies + 1)), F.lit(0))
    joined = docs.join(cuts, docs["source"].eqNullSafe(cuts["cut_source"]), "left")
    return joined.select(*(docs[c] for c in docs.columns), taken.alias(name))


def document_sizes(docs: DataFrame) -> DataFrame:
    return reliable_checkpoint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text and any others) in the mix, each as often as it is taken.

    Documents without words take no part in the budget: they stay out.
    """
    sizes = document_sizes(docs)
    name = free_name(docs.columns, "mix_copies")
    taken = mix(docs, sizes, weigh_in_turn(sizes), name=name).withColumn(name, F.when(word_count(docs["text"]) > 0, F.col(name)).otherwise(0))
    return taken.withColumn(name, F.explode(F.array_repeat(F.lit(1), F.col(name)))).drop(name)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of the table ``documents``, its words in a mix of all sources."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    sources = weigh_in_turn(sizes)
    targets = _small(share_out(sources).select(F.col("source").alias("of"), "source_size", "target"))
    return mix(sizes, sizes, sources).join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("mix_copies")).alias("taken"), "source")
