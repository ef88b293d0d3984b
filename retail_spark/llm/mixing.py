"""Mix sources to target weights by capped water-filling.

Each source should give a share of all words in proportion to its weight, but no
document may be repeated more than a few times. Sources whose share is beyond
that are clamped to it and the rest is shared out again until every source fits.
A source's target is then met by whole repetitions of all its documents, one more
of those that come first in a seeded order, and the one document that fills the
remaining gap best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import WORD_PATTERN, free_name, stored, table
from retail_spark.operators.sampling import uniform

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
SLICES = 4096


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size) plus ``weight``: the given weights in turn, by source name with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     (place % len(weights) + 1).cast("int")).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: the words that each (source, source_size, weight) gives to a mix as large as all sources.

    ``level`` is the number of words for one unit of weight. It rises whenever a
    source is clamped to ``max_epochs`` times its size, and stays once none is above.
    """
    cap = F.col("source_size") * float(max_epochs)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        clamped = cap < F.lit(level) * F.col("weight")
        full, weight = sources.agg(F.sum(F.when(clamped, cap).otherwise(0.0)),
                                   F.sum(F.when(clamped, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (budget - full) / weight) if weight else level
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def mixing_plan(sized: DataFrame, max_epochs: float = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS,
                seed: int = 10) -> DataFrame:
    """One row for each source of ``sized`` (id, source, size): its size, target and what to take.

    Documents are ordered by a seeded draw from their id. Those up to ``last_draw``,
    and the one that is ``filler``, are taken once more than ``repeats``. Sizes are
    summed over slices of the draws first, so only the documents of one slice for
    each source are put in order.
    """
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    plan = (water_fill(stored(rotating_weights(sources, weights), "source-weights"), max_epochs)
            .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")))
    plan = stored(plan, "source-targets")

    drawn = sized.withColumn("draw", uniform(seed, "mix", "id")) \
        .withColumn("slice", F.floor(F.col("draw") * SLICES).cast("int"))
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    edge = (slices.alias("s").join(plan.alias("p"), same)
            .filter((F.col("rest") >= 1) & (F.col("before") <= F.col("rest"))
                    & (F.col("rest") < F.col("before") + F.col("words")))
            .select("s.source", "slice", "before", "rest"))
    edge = stored(edge, "source-edges")
    # Up to and with the current row and those of the same draw, which are taken together: only what fits whole is inside.
    within = Window.partitionBy("d.source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (drawn.alias("d").join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
                                  & (F.col("d.slice") == F.col("e.slice")))
            .withColumn("so_far", F.col("before") + F.sum("size").over(within))
            .filter(F.col("so_far") <= F.col("rest"))
            .groupBy("d.source").agg(F.max("draw").alias("inside"), F.max("so_far").alias("words")))
    cut = (edge.alias("e").join(last.alias("l"), F.col("e.source").eqNullSafe(F.col("l.source")), "left")
           .select("e.source", F.coalesce("inside", F.col("slice") / SLICES - 1e-12).alias("last_draw"),
                   (F.col("rest") - F.coalesce("words", "before")).alias("gap")))
    cut = stored(cut, "source-cuts")
    misfit = F.abs(F.col("size") - F.col("gap"))
    filler = (drawn.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
              .filter((F.col("draw") > F.col("last_draw")) & (misfit < F.col("gap")))
              .groupBy("d.source").agg(F.min(F.struct(misfit.alias("misfit"), "id")).getField("id").alias("filler")))
    return stored(plan.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
                  .join(filler.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left")
                  .select("p.source", "source_size", "target", "repeats",
                          F.coalesce("last_draw", F.lit(-1.0)).alias("last_draw"), "filler"), "mixing-plan")


def _copies(plan: str, draw: F.Column, document: F.Column) -> F.Column:
    """How often the mix takes a document, by the ``plan`` row of its source."""
    again = (draw <= F.col(f"{plan}.last_draw")) | document.eqNullSafe(F.col(f"{plan}.filler")) \
        & F.col(f"{plan}.filler").isNotNull()
    return (F.col(f"{plan}.repeats") + F.when(again, 1).otherwise(0)).cast("int")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                seed: int = 10) -> DataFrame:
    """How much of each row of ``docs`` the mix takes: id, size in words, source_size, target and taken.

    NULL and empty texts have no words. Rows without a source are a source of their
    own. Rows that repeat an id, or have none, are drawn together.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size")), "document-sizes")
    plan = mixing_plan(sized, seed=seed)
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * _copies("p", uniform(seed, "mix", "id"), F.col("id"))).alias("taken")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  seed: int = 10) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it."""
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size")), "document-sizes")
    copies, copy = free_name(docs, "copies"), free_name(docs, "copy")
    plan = mixing_plan(sized, seed=seed)
    plan = plan.select(F.struct(*plan.columns).alias(copies))
    times = _copies(copies, uniform(seed, "mix", id_col), F.col(id_col))
    return (docs.join(plan, docs[source_col].eqNullSafe(plan[copies]["source"]))
            .withColumn(copies, times).filter(F.col(copies) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixed_sizes(table(spark, data_dir, "documents"))
