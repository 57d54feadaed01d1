"""Mixing the sources of a corpus to target weights by Poisson replication.

A source that should fill a larger share of the mix than it has must be repeated,
a smaller share must be thinned.  Each document is repeated a Poisson-distributed
number of times whose mean is its source's repetition rate; the number comes
from inverting the distribution at a hash of the document, so a rerun, a retried
task or another partitioning gives the same mix.  The copies are then dealt out at
random over the whole result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, stored

BROADCAST_ROWS = 100_000


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and ``chars``, the code points of its texts (NULL is a source of its own)."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)).cast("double")).alias("chars"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target ``weight`` per source: its size to the power ``exponent``, which lifts small sources."""
    return sizes.select("source", F.pow("chars", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """How often each source must be repeated on average to reach its weight.

    The mix holds ``epochs`` times as many code points as the corpus.  Weights
    need not add up to one; a source without a weight, or with a negative one,
    gets rate 0, and a source without text gets rate 1.
    """
    both = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    both = both.select("s.source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    totals = both.agg(F.sum("chars").alias("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight"))).alias("weight")).first()
    share = F.col("weight") / F.lit(totals["weight"] or 1.0)
    rate = share * F.lit(epochs * (totals["chars"] or 0.0)) / F.col("chars")
    return both.select("source", F.when(F.col("chars") > 0, rate).otherwise(1.0).alias("rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The Poisson-distributed count with mean ``rate`` at the quantile ``uniform``.

    The whole part of the rate above ``STEP`` is covered by adding up independent
    counts in ``copies``; here the distribution function is walked upwards until it
    passes the quantile.
    """
    last = 64  # P(more than 64 | mean of at most 8) is below 1e-30
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("below"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        past = state["below"] < uniform
        return F.struct(
            F.when(past, p).otherwise(state["p"]).alias("p"),
            F.when(past, state["below"] + p).otherwise(state["below"]).alias("below"),
            F.when(past, k.cast("int")).otherwise(state["count"]).alias("count"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(last)), start, step, lambda state: state["count"])


STEP = 8.0


def copies(rate: Column, *key: Column, seed: int = 0) -> Column:
    """The number of copies of a document, Poisson-distributed around ``rate``.

    A sum of independent Poisson counts is a Poisson count, so a high rate is
    split into parts of at most ``STEP``, each with a hash-seeded quantile of its own.
    """
    parts = F.greatest(F.ceil(rate / STEP), F.lit(1))

    def draw(part: Column) -> Column:
        hashed = F.xxhash64(F.lit(seed), part, *key)
        return poisson_count(rate / parts, (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(1 << 53)))

    return F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda a, b: a + b)


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 0, most: float | None = None
) -> DataFrame:
    """``docs`` repeated and shuffled so that sources fill the mix by their ``weights``.

    ``weights`` has ``source`` and ``weight``; by default every source counts with
    the square root of its size.  The result has the columns of ``docs`` plus
    ``copy`` (1, 2, ...; an earlier column of that name is replaced).  Copies of
    one document lie apart: rows are dealt to random partitions and lie in random
    order there.  The draw depends on ``doc_id`` and ``text``, so equal rows are
    repeated equally often.  A NULL ``source`` is a source of its own, a NULL text
    has no size, and an empty table gives an empty result.

    A tiny source beside a huge one is repeated very often to reach its weight; ``most`` bounds the mean number of
    copies of a document, and such a source then stays below its weight.
    """
    sizes = stored(source_sizes(docs), "source-sizes")
    rates = stored(repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights, epochs), "source-rates")
    if most is not None:
        rates = rates.withColumn("rate", F.least("rate", F.lit(float(most))))
    if rates.count() <= BROADCAST_ROWS:  # otherwise Spark joins by a shuffle and splits large sources
        rates = F.broadcast(rates)
    rated = docs.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    times = copies(F.col("r.rate"), F.col("d.doc_id"), F.xxhash64("d.text"), seed=seed)
    columns = [F.col(f"d.`{c}`").alias(c) for c in docs.columns if c != "copy"]
    repeated = rated.withColumn("__times", times).where("__times > 0").select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("__times"))).alias("copy")
    )
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.xxhash64("text"), F.col("copy"))
    return repeated.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), place))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed so that each source counts with the square root of its size, for one epoch."""
    return mix_sources(read_table(spark, folder, "documents"), epochs=1.0)
