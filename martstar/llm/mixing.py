"""Mix the sources of a corpus in given proportions, repeating none too often.

Each source gets its weight's share of all words, but never more than
``max_epochs`` times what it has. What a capped source leaves is shared among
the others by weight until no source is above its cap (water-filling). Sorted
by how soon they reach their cap, sources and the final water level follow
from running sums, without iteration.

A document is then taken a whole number of times, and a seeded share of the
documents once more, so that the source's words meet its target. The extra
ones are spread evenly over documents of similar size, in groups of bounded
size, so a source that holds most of the corpus is never in one task.

Null is a source of its own. Empty documents have size 0 and are taken as
often as others. Repeated documents count each time. An empty corpus gives no
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.llm.common import row_key

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
#: Documents among which the extra repetitions of a source are spread at a time.
GROUP_DOCS = 500


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give sources the weights in turn, by code point order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(weight)) for weight in weights])
    return sources.withColumn("weight", listed[place % len(weights)])


def source_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` words, from its ``source_size`` and ``weight``."""
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", (F.sum("source_size").over(everything) - filled) / rest))
    water = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return (levels.withColumn("target", F.least("cap", F.coalesce(water * F.col("weight"), F.col("cap"))))
            .drop("cap", "level"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
             seed: int = 0) -> DataFrame:
    """Add to documents (``source``, ``size`` and ``key``, a hash that names the row) the columns
    ``source_size``, ``target`` and ``repeats``, the number of times the mix takes each."""
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = (source_targets(cycled_weights(totals, weights), max_epochs)
               .withColumnRenamed("source", "target_source").drop("weight"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("source_docs") / GROUP_DOCS)
    order = F.xxhash64(F.col("key"), F.lit(seed))
    peers = Window.partitionBy("source", "group").orderBy("size", order)
    share = F.col("epochs") - F.floor("epochs")
    place = F.row_number().over(peers)
    start = 0.25 + F.pmod(F.xxhash64("source", "group", F.lit(seed)), F.lit(1000)) / 2000
    extra = F.floor(place * share + start) - F.floor((place - 1) * share + start)
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .withColumn("epochs", epochs).withColumn("group", F.pmod(F.xxhash64(order), groups))
            .withColumn("repeats", (F.floor("epochs") + extra).cast("int"))
            .drop("target_source", "source_docs", "epochs", "group"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                  seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``; one row for each time a document is taken."""
    named = docs.select("source", word_count(F.col("text")).alias("size"), row_key("doc_id", "text").alias("key"),
                        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    planned = plan_mix(named, weights, max_epochs, seed).where("repeats > 0")
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("row.*")
