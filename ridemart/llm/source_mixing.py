"""Mixing of sources to temperature-scaled target weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike) and 1 (shares as
they are). The exponent is found by bisection: the smallest one at which no source repeats more often than
allowed, or the one at which the weights reach a target entropy. The weights become token budgets in which the
least repeated source is used exactly once, so no document is left out. Each source's documents are dealt to
blocks in a pseudo-random order; whole passes repeat all of them, and a last partial pass the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024


def weights(shares: dict, exponent: float) -> dict:
    """Shares raised to the exponent and normalised."""
    raised = {source: share**exponent for source, share in shares.items()}
    return {source: value / sum(raised.values()) for source, value in raised.items()}


def passes(shares: dict, exponent: float) -> dict:
    """How often each source is repeated if the least repeated one is used once."""
    ratio = {source: weight / shares[source] for source, weight in weights(shares, exponent).items()}
    return {source: value / min(ratio.values()) for source, value in ratio.items()}


def find_exponent(shares: dict, most_passes: float | None, entropy: float | None) -> float:
    """The smallest exponent in [0, 1] that keeps to the repetition limit, or the one that reaches the entropy (in nats)."""
    if entropy is not None:
        def enough(x: float) -> bool:
            return -sum(w * math.log(w) for w in weights(shares, x).values() if w > 0) <= entropy
    else:
        def enough(x: float) -> bool:
            return max(passes(shares, x).values()) <= most_passes
    if len(shares) < 2 or enough(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if enough(middle) else (middle, high)
    return high


def token_count(text: Column) -> Column:
    """Tokens as runs of anything but white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def mix_sources(
    documents: DataFrame, most_passes: float = 4.0, entropy: float | None = None,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, carried: Sequence[str] = (),
) -> DataFrame:
    """One row per document: doc_id, source, n_tokens, weight (the source's), copies, block and place.

    With `carried`, those columns of the documents take the place of doc_id and source.

    `copies` says how often the document goes into the mixture: every one at least once, and the sums by source
    meet its token budget to within one document. `block` and `place` order a source's documents; taking each
    source's blocks in turn keeps the target weights all along. A null source is a source of its own. Null and
    empty texts have no tokens and go along with each whole pass; repeated rows each keep theirs; without any tokens every row has one copy.
    """
    sized = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), token_count(F.col(text_col)).alias("n_tokens"), *([F.struct(*carried).alias("row")] if carried else []))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = sized.withColumn("order", order).withColumn("block", F.pmod(F.shiftright(order, 20), F.lit(BLOCKS)).cast("int"))

    totals = sized.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"))
    by_source = {row.source: row.tokens for row in totals.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    everything = sum(by_source.values())
    shares = {source: tokens / everything for source, tokens in by_source.items() if tokens}
    exponent = find_exponent(shares, most_passes, entropy)
    times, weight = passes(shares, exponent) if shares else {}, weights(shares, exponent) if shares else {}
    plan = documents.sparkSession.createDataFrame(
        [(source, tokens, weight.get(source, 0.0), times.get(source, 1.0)) for source, tokens in by_source.items()],
        "source string, source_tokens bigint, weight double, passes double",
    )

    # Tokens before each block of its source, then before each document of its block: no window holds a whole source.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source", "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).drop("tokens")
    starts = starts.join(F.broadcast(plan), starts["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    placed = sized.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).withColumn("place", F.row_number().over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.block") == F.col("s.block")))
    whole = F.floor(F.col("s.passes") + 1e-9)
    left = (F.col("s.passes") - whole) * F.col("s.source_tokens")
    again = (F.col("s.before") + F.col("d.within") + F.col("d.n_tokens") / 2 < left) & (F.col("d.n_tokens") > 0)
    own = ["d.row.*"] if carried else ["d.doc_id", "d.source"]
    return joined.select(*own, "d.n_tokens", "s.weight", (whole + again.cast("bigint")).cast("int").alias("copies"), "d.block", "d.place")
