"""Mixing sources to target weights, with a schedule that changes over the training run.

A source's weight at time t (0 to 1) is weight * (1 + ramp * (2t - 1)); over the whole run its ramp
cancels out. A source thus has asked for target * (t + ramp * (t * t - t)) words by time t. The source's
documents stand in a fixed random order, one pass after another, and a copy is due when the demand
reaches its place in that order: inverting the demand gives its training position.

Everything here is DataFrame code. Running sums are taken in buckets of the random order, so a source
that holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import read_documents, text_or_empty, written
from cardlens.operators.vocabulary import with_global_rank

WORDS = r"[^\x20\x09-\x0D]+"
#: The mix has so many times the words of its input, and no document more than twice.
BUDGET = 1.5
MOST_PASSES = 2
#: Weights of the sources in the order of their names, repeating; odd ones fade, even ones grow.
WEIGHTS = [3.0, 1.0, 2.0]
RAMPS = [-0.5, 0.5]
#: Parts of a source's random order. Their number decides the order, so it does not follow the cluster's settings.
BUCKETS = 4096


def repeating(values: list[float], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(place, F.lit(len(values))) + 1).cast("int"))


def named_weights(sources: DataFrame) -> DataFrame:
    """sources (source, source_size) with the repeating weights and ramps; a null source comes last."""
    ranked = with_global_rank(sources, [F.col("source").asc_nulls_last()], "place")
    return ranked.select("source", "source_size", repeating(WEIGHTS, F.col("place")).alias("weight"),
                         repeating(RAMPS, F.col("place")).alias("ramp"))


def with_targets(weighted: DataFrame, budget: float = BUDGET, most: int = MOST_PASSES) -> DataFrame:
    """weighted with `target`: a share of budget times all sizes by weight, at most `most` times the size.

    What a full source leaves goes to the others by weight. Each round finds more full sources, until
    the words for a unit of weight stay the same.
    """
    full = most * F.col("source_size")
    unit = F.lit(0.0)
    before = None
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * budget
    while True:
        closed = full <= unit * F.col("weight")
        taken, weight = weighted.agg(
            F.coalesce(F.sum(F.when(closed, full)), F.lit(0)), F.coalesce(F.sum(F.when(~closed, F.col("weight"))), F.lit(0.0))).first()
        now = (total - taken) / weight if weight else before
        if now is None or before is not None and now <= before:
            break
        before, unit = now, F.lit(now)
    return weighted.withColumn("target", F.least(full.cast("double"), F.lit(before or 0.0) * F.col("weight")))


def with_positions(docs: DataFrame, weights=named_weights, source: str = "source", text: str = "text") -> DataFrame:
    """docs with `size`, `source_size`, `target`, `taken` and `positions`, one position for each copy.

    weights(sources) adds a weight above 0 and a ramp between -1 and 1 to each source. Sizes are words;
    a null text has none. The order within a source is a hash of the whole row, so reruns agree and
    repeated rows are interchangeable.
    """
    row = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind]
    sized = (docs.withColumn("size", F.regexp_count(text_or_empty(text), F.lit(WORDS)).cast("long"))
             .withColumn("_order", F.xxhash64(F.lit("mix"), *row))
             .withColumn("_bucket", F.shiftrightunsigned("_order", 33) % BUCKETS))
    sums = written(sized.groupBy(F.col(source).alias("source"), "_bucket").agg(F.sum("size").alias("own")), "mix-sums")
    sources = weights(sums.groupBy("source").agg(F.sum("own").alias("source_size")))
    targets = written(with_targets(sources), "mix-targets").withColumnRenamed("source", "_name")
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("_before", F.coalesce(F.sum("own").over(earlier), F.lit(0)))
               .join(targets, F.col("source").eqNullSafe(F.col("_name")))
               .select(F.col("_bucket").alias("_part"), "_name", "_before", "source_size", "target", "ramp"))
    inside = (Window.partitionBy(source, "_bucket").orderBy("_order", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.join(offsets, F.col(source).eqNullSafe(F.col("_name")) & (F.col("_bucket") == F.col("_part")))
              .withColumn("_middle", F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2))
    share = [(F.col("_middle") + F.lit(k) * F.col("source_size")) / F.col("target") for k in range(MOST_PASSES)]
    due = F.filter(F.array(*(F.when(F.col("target") > 0, s) for s in share)), lambda s: s < 1)
    return (placed.withColumn("positions", F.transform(due, lambda s: when_demanded(s, F.col("ramp"))))
            .withColumn("taken", F.size("positions") * F.col("size"))
            .select(*docs.columns, "size", "source_size", "target", "taken", "positions"))


def when_demanded(share: Column, ramp: Column) -> Column:
    """The time at which a source has asked for this share of its words."""
    start = 1 - ramp
    return 2 * share / (start + F.sqrt(start * start + 4 * ramp * share))


def mixed(docs: DataFrame, weights=named_weights, source: str = "source", text: str = "text") -> DataFrame:
    """The documents in training order: each as often as the mix takes it, sorted by position."""
    columns = docs.columns
    numbered = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(columns)))
    placed = with_positions(numbered, weights, f"c{columns.index(source)}", f"c{columns.index(text)}")
    copies = placed.select(*numbered.columns, F.explode("positions").alias("position"))
    return copies.orderBy("position").select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(columns)))


def training_order(placed: DataFrame) -> DataFrame:
    """Each row of `placed` (see `with_positions`) with `places`: the mix's copies are sorted by position and numbered from 0.

    `taken` and `positions` are those of the numbered copies.
    """
    keys = [c for c in placed.columns if c not in ("taken", "positions")]
    rows = written(placed, "mix-positions").withColumn("_row", F.monotonically_increasing_id())
    copies = rows.select("_row", *keys, F.explode_outer("positions").alias("_position"))
    ordered = with_global_rank(copies, [F.col("_position").asc_nulls_last(), F.col("_row")], "_place")
    place = F.when(F.col("_position").isNotNull(), F.col("_place"))
    return (ordered.groupBy("_row", *keys)
            .agg((F.count("_position") * F.col("size")).alias("taken"), F.sort_array(F.collect_list("_position")).alias("positions"),
                 F.sort_array(F.collect_list(place)).alias("places")).drop("_row"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, its source's target, the words that the mix takes from it, and its places in training order."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return training_order(with_positions(docs).drop("source", "text"))
