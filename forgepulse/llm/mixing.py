"""Mix sources to target weights by capped water-filling.

Every source has a weight and a cap: its size times the most epochs it may be
repeated. The total is shared by weight; a source whose share exceeds its cap
is clamped there and its excess goes to the others by weight, until no source
is above its cap. With sources ordered by cap per weight, the clamped ones come
first, so running sums give the final water level without a loop.

A source then gives every document the same number of whole copies and, for
the fraction that is left, one more copy of the documents that come first in a
seeded hash order as long as they fit the target. The gap that remains is closed
with the one further document whose size comes closest to it. Only per-source and per-bucket sums are
shuffled, never texts: a source with a third of all rows is pre-aggregated like
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.common import WORD_PATTERN, staged

MAX_EPOCHS = 3
SEED = 11
BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def repeating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight``: the weights 1 to ``cycle`` dealt in turn to the sources by code point, null last.

    ``sources`` has one row per source, so one task can order them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", (((place - 1) % cycle) + 1).cast("double").alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size, weight`` (one row per source).

    The targets add up to the total size. A source without words or without a
    positive weight gets 0. When the caps of the weighted sources add up to
    less than the total, each of them stops at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    usable = (F.col("weight") > 0) & (F.col("source_size") > 0)
    rows = sources.select("source", "source_size", F.when(usable, F.col("weight")).otherwise(0.0).alias("weight"),
                          F.when(usable, cap).otherwise(0.0).alias("cap"))
    fullness = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0)
    everything = Window.partitionBy()
    before = Window.orderBy(fullness, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The level rises as long as full sources are clamped and falls afterwards, so the largest is the final one.
    levels = rows.select("*", F.when(F.col("weight") > 0, level).alias("level"))
    final = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * final).alias("target"))


def plan_copies(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
                weights: DataFrame | None = None) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cutoff, filler``.

    A document is copied ``whole`` times, and once more if its place in the
    hash order is below ``cutoff`` or is ``filler``.
    """
    sized = staged(docs.select("source", word_count().alias("size"), _place(seed).alias("place")), "sizes")
    bucket = F.floor(F.col("place") * BUCKETS)
    sums = staged(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")), "size-buckets")
    sources = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = repeating_weights(sources) if weights is None else weights
    weighted = sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    targets = water_fill(weighted.select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")),
                         max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = staged(targets.select("*", F.floor(epochs + 1e-12).alias("whole")).select(
        "*", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")).alias("extra")), "targets")

    # The bucket in which the running size passes the extra words, then the exact place inside that bucket.
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sums.select("source", "bucket", "size", F.coalesce(F.sum("size").over(running), F.lit(0)).alias("before"))
            .alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
            .filter((F.col("before") <= F.col("extra")) & (F.col("before") + F.col("size") > F.col("extra")))
            .select("b.source", "b.bucket", "before", "extra"))
    within = Window.partitionBy("source").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = (sized.select("*", bucket.alias("bucket")).alias("d")
              .join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
                    & (F.col("d.bucket") == F.col("e.bucket")))
              .select("d.source", "place", "size", "before", "extra"))
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    cut = (inside.select("source", "place", "extra", start.alias("start"), "size")
           .filter(F.col("start") + F.col("size") > F.col("extra"))
           .groupBy("source").agg(F.min(F.struct("place", "start")).alias("first")))
    cuts = plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.*", F.when(F.col("extra") <= 0, 0.0).otherwise(F.coalesce("first.place", F.lit(1.0))).alias("cutoff"),
        F.when(F.col("extra") > 0, F.col("extra") - F.col("first.start")).alias("gap"))
    cuts = staged(cuts, "cutoffs")
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = (sized.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
              .filter((F.col("place") >= F.col("cutoff")) & (miss < F.col("gap")))
              .groupBy("d.source").agg(F.min(F.struct(miss.alias("miss"), "place")).alias("best")))
    return staged(cuts.alias("p").join(filler.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left")
                  .select("p.source", "source_size", "target", "whole", "cutoff", F.col("best.place").alias("filler")),
                  "copy-plan")


def _place(seed: int) -> Column:
    """Place of a document in the seeded order, from 0 to below 1."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer where a column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
                weights: DataFrame | None = None, name: str = "mix") -> DataFrame:
    """``docs`` with a column ``name`` that they don't have: a struct of ``size, source_size, target, copies`` for every row.

    ``weights`` (``source, weight``) defaults to 1, 2, 3 in turn. Null sources
    form one source. Equal ids share their place in the order, so repeated rows
    are taken together. Reruns give the same copies.
    """
    planned = _unused(docs, "planned")
    plan = plan_copies(docs, max_epochs, seed, weights).select(F.struct("*").alias(planned))
    plan_of = {field: F.col(planned)[field] for field in ("source", "source_size", "target", "whole", "cutoff", "filler")}
    once_more = (_place(seed) < plan_of["cutoff"]) | _place(seed).eqNullSafe(plan_of["filler"])
    copies = (plan_of["whole"] + once_more.cast("int")).cast("bigint")
    joined = docs.join(plan, docs["source"].eqNullSafe(plan_of["source"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], F.struct(
        word_count().alias("size"), plan_of["source_size"].cast("bigint").alias("source_size"),
        plan_of["target"].alias("target"), F.coalesce(copies, F.lit(0)).alias("copies")).alias(name))


def mixed_documents(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
                    weights: DataFrame | None = None) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the columns of ``docs``."""
    name = _unused(docs, "mix")
    copies = F.col(name)["copies"].cast("int")
    mixed = mix_sources(docs, max_epochs, seed, weights, name).filter(copies > 0)
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias(name)).drop(name)
