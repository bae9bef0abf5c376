"""Mixing sources to target weights, by capped water-filling and seeded repetition. Built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgerank.limits import MAX_BROADCAST_CELLS
from lodgerank.operators.groups import Grouping
from lodgerank.operators.lookup import LookupTable, join_lookups
from lodgerank.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def word_count() -> Column:
    """The number of runs between ASCII white space in ``text``; 0 for null."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how often a training mix takes each document.

    ``weights`` maps each ``source`` to its weight (0 if absent), or is a pattern that repeats over the
    sources in code-point order, null last. The sources share ``budget`` times the corpus's words by weight.
    None gets over ``max_epochs`` times its own words: the excess is shared out again until all fit, and is
    left unspent if all are full.

    Every document is taken its source's whole number of epochs. For the fraction left, documents in seeded
    order are taken once more until it is used up, so a source misses its target by at most half a document.

    Adds ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``. A null source is a
    source like any other. A null or blank text has size 0 and is never taken. Long texts are never divided.
    Rows equal in ``doc_id`` (which may be null) and text each count, and get the same number of copies. The
    result does not depend on partitioning, and an empty frame gives an empty one.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs cannot be negative")
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(
            F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
        ).alias("key"),
        word_count().alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias(
            "draw"
        ),
    )
    sizes = materialize(keyed.drop("row"))
    sources = materialize(
        sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
    )
    small = _fits_broadcast(sources)
    targets = _water_fill(
        materialize(_add_source_weights(sources, weights, small)), budget, max_epochs
    )
    plan = LookupTable(
        materialize(_add_sampling_cutoffs(sizes, targets, small)), ("key",), small
    )

    extra = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra).otherwise(0)
    row = F.col("row")
    for name in _PLAN_COLUMNS:
        row = row.withField(name, F.col(name))
    return (
        join_lookups(keyed, plan)
        .withColumn("copies", copies)
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``plan_mix`` as often as it is taken, with its ``repetition`` from 1."""
    taken = plan_mix(docs, weights, budget, max_epochs, seed)
    return taken.withColumn(
        "repetition",
        F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))),
    )


def _fits_broadcast(sources: DataFrame) -> bool:
    cells = sources.agg(F.sum(F.octet_length("key") / 8 + 8)).first()[0] or 0
    return cells <= MAX_BROADCAST_CELLS.of(sources)


def _add_source_weights(sources: DataFrame, weights: Weights, small: bool) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    listed = F.array(*(F.lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        keys = F.array(
            *(F.lit("1" if source is None else f"0{source}") for source in weights)
        )
        weight = F.try_element_at(F.map_from_arrays(keys, listed), F.col("key"))
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = Grouping(bounded=small).number(sources, ["key"], "place")
    return numbered.withColumn(
        "weight", listed[((F.col("place") - 1) % len(values)).cast("int")]
    )


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``. Every step clamps the sources above their cap and raises the others' level."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, clamped = 0.0, -1
    while True:
        full = weight * level > cap
        state = sources.agg(
            F.count_if(full).alias("clamped"),
            (
                F.sum("source_size") * float(budget)
                - F.sum(F.when(full, cap).otherwise(0))
            ).alias("words_left"),
            F.sum(F.when(~full, weight)).alias("weight_left"),
        ).first()
        if state.clamped <= clamped or not state.weight_left:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, state.words_left / state.weight_left)
        clamped = state.clamped


def _add_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, small: bool
) -> DataFrame:
    """Add each source's whole ``epochs``, and the ``last_draw`` that is taken once more.

    The draws of a source of ``n`` rows are cut into ``sqrt(n)`` ranges. Running totals over the ranges find the
    one in which the fraction is used up, and only that one's rows are ordered.
    """
    targets = targets.withColumns(
        {
            "epochs": F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
            "width": F.expr(f"{(1 << 63) - 1} div ceil(sqrt(rows))"),
        }
    ).withColumn("wanted", F.expr("target - epochs * source_size"))
    ranged = join_lookups(
        sizes, LookupTable(targets.select("key", "width", "wanted"), ("key",), small)
    )
    ranged = ranged.filter("size > 0 AND wanted > 0").withColumn(
        "range", F.expr("draw div width")
    )

    by_range = _cumulative_word_counts(ranged, "range").filter(
        "before < wanted AND wanted <= before + size"
    )
    last_range = materialize(
        by_range.select("key", "range", F.expr("wanted - before AS wanted"))
    )
    inside = join_lookups(
        ranged.drop("wanted"),
        LookupTable(last_range, ("key", "range"), small),
        how="inner",
    )
    by_draw = _cumulative_word_counts(inside, "draw").withColumn(
        "fits", F.expr("before + size / 2 <= wanted")
    )
    last_draws = by_draw.groupBy("key").agg(
        F.expr("coalesce(max(IF(fits, draw, NULL)), min(draw) - 1) AS last_draw")
    )
    return targets.select("key", "source_size", "target", "epochs").join(
        last_draws, "key", "left"
    )


def _cumulative_word_counts(rows: DataFrame, step: str) -> DataFrame:
    """Per source and value of ``step``: its words, and the words ``before`` it."""
    sums = rows.groupBy("key", step).agg(
        F.sum("size").alias("size"), F.max("wanted").alias("wanted")
    )
    return sums.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("key").orderBy(step)) - F.col("size"),
    )
