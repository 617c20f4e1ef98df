"""Mixing document sources to target token counts by entropy balancing.

Among all mixes that meet the targets, the one closest to the natural corpus
(in relative entropy, token by token) tilts each document's prior rate by a
factor exp(t) of its source. Newton steps on the convex dual find the tilts;
rates are then rounded to whole copies, those of the longest documents first,
so that the others make up for what such a document takes too much or too little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.words import SPARK_WORD, saved
from sparkprep.sources.tables import read_table

#: Weights of the sources in order of name, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Size of the mix against all documents, and the most that a document or source may be repeated.
MIX_RATIO = 1.5
MOST_COPIES = 2
#: Newton steps end when each source is this close to its target.
TOLERANCE = 1e-9
MOST_STEPS = 60
#: Documents of a source, the longest ones, that are rounded one after the other.
LONGEST = 256
#: Ways to round the rates of its other documents, of which the closest to what is left of the target is taken.
ROUNDINGS = 64


def word_count(text: str = "text") -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPARK_WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, ratio: float = MIX_RATIO,
                   most: int = MOST_COPIES) -> DataFrame:
    """Adds the ``target`` of each source to a table with one row for each (source, source_size).

    Sources in order of name, null last, weigh ``weights`` in turn and share
    ``ratio`` times all tokens. No target exceeds ``most`` times its source;
    what is over goes to the others by weight. Sources are capped in order of
    limit by weight: one is capped when, with all before it capped, an equal
    share by weight of the rest would exceed its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("limit_by_weight", F.col("source").isNull(), "source")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    share = (ratio * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
    return (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("limit", F.col("source_size") * most)
            .withColumn("limit_by_weight", F.col("limit") / F.col("weight"))
            .withColumn("share", share / F.sum("weight").over(after))
            .withColumn("free_share", F.min(F.when(F.col("limit_by_weight") > F.col("share"),
                                                   F.struct("limit_by_weight", "share"))).over(everything)["share"])
            .select("source", "source_size",
                    F.when(F.col("limit_by_weight") > F.col("share"), F.col("free_share") * F.col("weight"))
                    .otherwise(F.col("limit")).cast("double").alias("target")))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def source_tilts(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds the ``tilt`` of each source to its target, by Newton steps on the dual.

    ``sized`` has source, size and prior (a document's rate before balancing).
    A document's rate is ``least(most, prior * exp(tilt))``. Documents of one
    source and prior share it, so steps run over their sums. A step that
    leaves the interval known to hold the solution is replaced by its middle.
    """
    classes = saved(sized.where("size > 0 and prior > 0").groupBy("source", "prior")
                    .agg(F.sum("size").alias("size")).withColumnRenamed("source", "of"), "rate-classes")
    rate = F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt"))
    state = targets.select("*", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    for _ in range(MOST_STEPS):
        moments = (classes.join(state.select("source", "tilt"), _same("of", "source")).groupBy("of")
                   .agg(F.sum(F.col("size") * rate).alias("taken"),
                        F.sum(F.when(rate < most, F.col("size") * rate).otherwise(0.0)).alias("slope")))
        gap = F.coalesce("taken", F.lit(0.0)) - F.col("target")
        met = F.abs(gap) <= TOLERANCE * F.greatest(F.lit(1.0), "target")
        step = F.col("tilt") - gap / F.nullif(F.col("slope"), F.lit(0.0))
        state = saved(state.join(moments, _same("source", "of"), "left")
                      .withColumn("met", met | F.col("taken").isNull())
                      .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
                      .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
                      .withColumn("tilt", F.when(F.col("met"), F.col("tilt"))
                                  .when((step > F.col("low")) & (step < F.col("high")), step)
                                  .otherwise((F.col("low") + F.col("high")) / 2))
                      .select("source", "source_size", "target", "tilt", "low", "high", "met"), "tilts")
        if not state.where("not met").limit(1).count():
            break
    return state.select("source", "source_size", "target", "tilt")


def _draw(n: Column) -> Column:
    """A repeatable draw from 0 to 1 for a document."""
    return F.pmod(F.xxhash64("key", n), F.lit(1 << 40)) / float(1 << 40)


def _one_by_one(longest: str, left: str, able: str, mean: str) -> Column:
    """Keys of the documents to round up, and what is then left for all others.

    ``left`` is the number of words that rounding up has to add, ``able`` what it
    can add and ``mean`` what it adds at the given rates. Each document is
    rounded so that the ones after it can still add the rest, at rates that
    change least.
    """
    def step(now: Column, doc: Column) -> Column:
        able, mean = now["able"] - doc["size"], now["mean"] - doc["size"] * doc["part"]

        def cost(left: Column) -> Column:
            return F.struct(F.greatest(F.lit(0.0), -left, left - able), F.abs(left - mean))

        up = cost(now["left"] - doc["size"]) < cost(now["left"])
        return F.struct(F.when(up, now["left"] - doc["size"]).otherwise(now["left"]).alias("left"), able.alias("able"), mean.alias("mean"),
                        F.when(up, F.concat(now["up"], F.array(doc["key"]))).otherwise(now["up"]).alias("up"))

    start = F.struct(F.col(left).alias("left"), F.col(able).alias("able"), F.col(mean).alias("mean"), F.array().cast("array<bigint>").alias("up"))
    return F.aggregate(F.reverse(F.array_sort(F.coalesce(longest, F.array().cast("array<struct<size:double,part:double,key:bigint>>")))), start, step)


def _rounding_plan(rated: DataFrame) -> DataFrame:
    """How to round the rates of each source (``of``), from a table of source, target, size, key and rate."""
    parts = rated.withColumn("part", F.col("rate") - F.floor("rate")).withColumn("class", F.floor(F.log2("size")))
    open_size = F.when(F.col("part") > 0, F.col("size")).otherwise(0).cast("double")
    classes = saved(parts.groupBy("source", "target", "class").agg(
        F.sum(F.col("size") * F.floor("rate")).alias("low"), F.sum(open_size).alias("able"),
        F.sum(F.col("size") * F.col("part")).alias("mean"), F.count_if(open_size > 0).alias("docs")), "size-classes")
    larger = Window.partitionBy("source").orderBy(F.desc("class"))
    sources = (classes.withColumn("longer", F.sum("docs").over(larger))
               .groupBy(F.col("source").alias("of"), "target")
               .agg((F.col("target") - F.sum("low")).alias("left"), F.sum("able").alias("able"), F.sum("mean").alias("mean"),
                    F.min(F.when(F.col("longer") <= LONGEST, F.col("class"))).alias("long_class")))
    sources = saved(sources, "size-limits")
    longest = (parts.where("part > 0").join(sources.select("of", "long_class"), _same("source", "of")).where(F.col("class") >= F.col("long_class"))
               .groupBy("of", "key").agg(F.sum("size").cast("double").alias("size"), F.max("part").alias("part"))
               .groupBy(F.col("of").alias("s")).agg(F.collect_list(F.struct("size", "part", "key")).alias("longest")))
    return saved(sources.join(longest, _same("of", "s"), "left")
                 .select("of", "long_class", _one_by_one("longest", "left", "able", "mean").alias("rest"))
                 .select("of", "long_class", "rest.*"), "rounded-longest")


def _copies(draw: Column) -> Column:
    """Copies of a document by the plan of its source: its rate rounded up or down.

    Draws from ``ROUNDINGS`` on round all documents alike, which can come closer where a source has few.
    """
    part = F.col("rate") - F.floor("rate")
    scaled = (F.when(F.col("left") <= F.col("mean"), part * F.greatest(F.lit(0.0), "left") / F.nullif(F.col("mean"), F.lit(0.0)))
              .otherwise(1 - (1 - part) * F.greatest(F.lit(0.0), F.col("able") - F.col("left")) / F.nullif(F.col("able") - F.col("mean"), F.lit(0.0))))
    chance = F.when((part > 0) & (F.col("size") > 0), F.coalesce(scaled, part)).otherwise(part)
    up = F.when(draw >= ROUNDINGS, _draw(draw - ROUNDINGS) < part).when((part > 0) & (F.floor(F.log2("size")) >= F.col("long_class")), F.array_contains("up", F.col("key")))
    up = up.otherwise(_draw(draw) < chance)
    return F.floor("rate") + up.cast("long")


def copies(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, ratio: float = MIX_RATIO,
           most: int = MOST_COPIES, prior: str | None = None) -> DataFrame:
    """Each document with the copies that a mix takes of it.

    ``docs`` has doc_id, source and text, and perhaps a column of prior rates
    (1 where absent or null). Returns document (a struct of all columns given),
    size (words), source_size, target (of its source, see ``source_targets``),
    rate and copies.

    Copies are a rate rounded up or down, so none exceeds ``most``. The longest
    documents of a source are rounded one by one. Rates of the others are fitted
    to what is left of the target. Of ``ROUNDINGS`` repeatable ways to round
    them, and as many to round all documents alike, the one whose total is
    closest is taken. Null texts have no words; they and empty
    texts follow the rate of their source. A null source is a source of its
    own. Equal rows are rounded alike. An empty table gives no rows.
    """
    rate = F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    inner = docs.select(F.struct("*").alias("document"), F.col("source").alias("from"), word_count().alias("size"),
                        F.xxhash64("doc_id", "text").alias("key"), rate.alias("prior"))
    sized = saved(inner.select(F.col("from").alias("source"), "size", "key", "prior"), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    tilts = source_tilts(sized, saved(source_targets(totals, weights, ratio, most), "source-targets"), most)
    rated = F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt")).alias("rate")

    rates = (sized.withColumnRenamed("source", "from").join(tilts, _same("from", "source"))
             .select("source", "target", "size", "key", rated))
    rounding = _rounding_plan(rates)
    tried = (rates.join(rounding, _same("source", "of")).groupBy("source", "target")
             .agg(*(F.sum(F.col("size") * _copies(F.lit(n))).alias(f"t{n}") for n in range(2 * ROUNDINGS))))
    tried = saved(tried, "roundings")
    closest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"t{n}") - F.col("target")).alias("gap"), F.lit(n).alias("draw"))
                                    for n in range(2 * ROUNDINGS))))
    chosen = tried.select(F.col("source").alias("s"), closest["draw"].alias("draw"))
    plan = saved(tilts.join(chosen, _same("source", "s")).drop("s").join(rounding, _same("source", "of")).drop("of"), "mixing-plan")
    return (inner.join(plan, _same("from", "source")).select("document", "size", "source_size", "target", "key", "draw", *rounding.columns[1:], rated)
            .select("document", "size", "source_size", "target", "rate", _copies(F.col("draw")).alias("copies")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix takes of each document of a folder.

    Returns doc_id, size, source_size, target, taken, rate and copies.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return copies(docs).select("document.doc_id", "size", "source_size", "target",
                               (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    repeated = copies(docs).where("copies > 0").select("document", F.explode(F.expr("sequence(1, copies)")))
    return repeated.select(*(F.col("document").getField(c).alias(c) for c in docs.columns))
