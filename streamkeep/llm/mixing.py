"""Mixing sources to target weights by repeating and sampling whole documents.

Each source gets a share of the mix by weight. A source's rate is its target over its size; every
document is taken floor(rate) times, plus once more with a probability equal to the rate's fraction.
That draw is a hash of the document's key, so reruns and lost tasks repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkeep.llm.text import word_count
from streamkeep.operators.reuse import broadcast_if_small, reuse

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
#: Seeds tried per source; the one whose draws come nearest to the target is used.
SEEDS = 16


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) of every source of a (source, size) table.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times the
    total size by them. No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight. An empty source has target 0. The windows run over one row per source.
    """
    if share > most:
        raise ValueError("the sources can't fill this share without exceeding their limit")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
    # sources that reach their limit first come first; each sees what is left when its turn comes
    earlier = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum(most * F.col("source_size")).over(earlier), F.lit(0.0))
    per_weight = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levels = ranked.withColumn("level", per_weight).withColumn("full", most * F.col("source_size") <= F.col("weight") * F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(F.col("weight") * common)
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def _draw(key: str, seed: Column | int) -> Column:
    """A number in [0, 1) from a document's key and a seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, F.col(key)), 11) / float(1 << 53)


def mixing_plan(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, key: str = "doc_id") -> DataFrame:
    """(source, source_size, target, repeats, chance, seed): how often to take a source's documents.

    ``sized`` has one row (key, source, size) per document.
    """
    targets = broadcast_if_small(source_targets(sized, weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = targets.withColumns({"repeats": F.floor(rate).cast("int"), "chance": rate - F.floor(rate)})
    rated = broadcast_if_small(rated)
    drawn = sized.alias("d").join(rated.alias("t"), F.expr("d.source <=> t.source")).groupBy("t.source")
    sums = drawn.agg(*(F.sum(F.when(_draw(key, k) < F.col("chance"), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)))
    found = rated.alias("t").join(sums.alias("s"), F.expr("s.source <=> t.source"))
    wanted = F.col("chance") * F.col("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"s{k}") - wanted).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS))))
    return found.select("t.*", nearest["seed"].alias("seed"))


def _copies(key: str) -> Column:
    return F.col("repeats") + (_draw(key, F.col("seed")) < F.col("chance")).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    return reuse(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Rows with equal keys share one draw; rows with a null key are drawn by their text; a null or blank text has
    size 0 and follows its source's rate; no documents give no rows. Only the plan, one row per
    source, meets the texts: they are not shuffled while it is small enough to broadcast.
    """
    drawn_by = F.coalesce("doc_id", F.xxhash64("text"))
    plan = broadcast_if_small(mixing_plan(_sized(docs.withColumn("doc_id", drawn_by)), weights, share, most))
    packed = plan.select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct("*").alias("doc")).join(packed, F.expr("doc.source <=> plan.source"))
    chosen = rows.select("doc", "plan.*", F.coalesce("doc.doc_id", F.xxhash64("doc.text")).alias("doc_id")).select("doc", _copies("doc_id").alias("copies"))
    return chosen.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in words, with the size and target of its source."""
    sized = _sized(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    plan = broadcast_if_small(mixing_plan(sized))
    taken = (F.col("size") * _copies("doc_id")).alias("taken")
    return sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("doc_id", "size", "source_size", "target", taken)
