"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words by its weight. Its documents first get
the whole copies that the target allows to all of them; who gets one more copy is
decided by Pareto sampling: each document has a random number, the odds of which
are divided by the odds of its inclusion, and those with the lowest ratio are
taken until the source's remaining words are reached as nearly as possible. The
random number is a hash of the document, so reruns and other partitionings agree,
and a document's fate is told by its source and one cut-off value per source.

One very long document could miss a target by itself. So the few documents that hold
a large share of their source come first: in rank order, each is taken if it is due and
still fits, and the many short ones then fill up what is left. If a source has too few
short ones for that, its long documents are tried in several orders, and the first that
comes close to the target counts, or else the closest.

Null sources form a source of their own, null texts have size 0, and rows equal in
id and text share one random number. A document with size 0 takes no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pagesift.llm.tables import bound, written
from pagesift.session import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Sampling values are summed in this many ranges per source before any are ordered.
RANGES = 4096
#: A document is long if it holds more than one part in so many of its source. So there are fewer of them than this.
LONG_PARTS = 200
#: Orders in which long documents are tried, and the share of the target by which a mix may miss it to be close.
ORDERS = 64
CLOSE = 0.01


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def random_odds(doc_id: Column, text: Column, seed: int) -> Column:
    """Odds u / (1 - u) of a uniform number that depends on the document and the seed."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    return u / (1 - u)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the
    size of all by weight. No target exceeds ``max_repeats`` times its source; what
    is cut off is shared again by weight. That ends where all uncapped sources have the
    same target per weight, which two running sums over the sources give at once.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    all_rows = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("cap", F.col("source_size") * float(max_repeats))
               .withColumn("room", F.col("cap") / F.col("weight")))
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Sources are filled from the smallest room up. The level is the share where the first one
    # isn't full; from there on shares only fall, so it is the largest of them.
    level = weighed.withColumn("share", left / weight_left).withColumn(
        "level", F.max(F.when(F.col("room") > F.col("share"), F.col("share"))).over(all_rows))
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))
                        .alias("target"))


def sampling_value(odds: Column, target: Column, size: Column) -> Column:
    """Pareto ranking value in (0, 1]: lower goes first; 1 if no further copy can be had."""
    share = target / size - F.floor(target / size)
    ratio = odds * (1 - share) / share
    return F.when(share > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def long_choice(wanted: Column, target: Column, longs: Column, short_words: Column) -> Column:
    """Which of a source's long documents to take, as a struct with their sampling values in ``taken``.

    ``longs`` is an array of structs with ``value`` and ``size``. The words ``left`` are for the short ones.
    """
    def attempt(k: Column) -> Column:
        # The first order is that of the sampling values.
        order = F.array_sort(F.transform(longs, lambda x: F.struct(
            F.when(k == 0, x["value"]).otherwise(F.pmod(F.xxhash64(x["value"], k), F.lit(1 << 40)).cast("double")).alias("rank"),
            x["value"].alias("value"), x["size"].cast("double").alias("size"))))

        def take(state: Column, x: Column) -> Column:
            # Half of the odds is where a document is taken with just the chance that its source's share gives it.
            due = (x["value"] <= 0.5) & (x["size"] <= state["left"])
            needed = (state["left"] > short_words) & (x["size"] < 2 * state["left"])
            return F.when(due | needed, F.struct((state["left"] - x["size"]).alias("left"),
                                                 F.concat(state["taken"], F.array(x["value"])).alias("taken"))).otherwise(state)

        start = F.struct(wanted.cast("double").alias("left"), F.array().cast("array<double>").alias("taken"))

        def judged(state: Column) -> Column:
            miss = F.when(state["left"] < 0, -state["left"]).otherwise(F.greatest(state["left"] - short_words, F.lit(0.0)))
            return F.struct(F.when(miss > CLOSE * target, miss).otherwise(0.0).alias("miss"), k.alias("order"),
                            state["left"].alias("left"), state["taken"].alias("taken"))

        return bound(F.aggregate(order, start, take), judged)

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), attempt))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and per source what decides a document's copies.

    Returns (``doc_id``, ``source``, ``size``, ``odds``) per document and (``source``,
    ``source_size``, ``target``, ``cut``, ``taken``, ``long_values``) per source: documents whose
    sampling value is up to ``cut`` get one copy more than the whole ones, but of those in
    ``long_values`` only the ones in ``taken``. Both are written tables.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                random_odds(F.col("doc_id"), F.col("text"), seed).alias("odds")), "sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    sources = written(sources, "targets")
    valued = (sizes.filter("size > 0").alias("d").join(sources.alias("s"), F.col("s.source").eqNullSafe(F.col("d.source")))
              .select("d.source", "size", (F.col("size") * LONG_PARTS > F.col("source_size")).alias("is_long"),
                      sampling_value(F.col("odds"), F.col("target"), F.col("source_size")).alias("value")))
    longs = (valued.filter("is_long").groupBy("source", "value").agg(F.sum("size").alias("size"))
             .groupBy("source").agg(F.collect_list(F.struct("value", "size")).alias("longs"), F.sum("size").alias("long_words")))
    wanted = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    none = F.array().cast("array<struct<value: double, size: bigint>>")
    chosen = (sources.alias("s").join(longs.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
              .select("s.source", "source_size", "target", F.coalesce(wanted, F.lit(0.0)).alias("wanted"),
                      F.coalesce("longs", none).alias("longs"),
                      (F.col("source_size") - F.coalesce("long_words", F.lit(0))).alias("short_words")))
    chosen = written(chosen.select("source", "source_size", "target", F.transform("longs", lambda x: x["value"]).alias("long_values"),
                                   long_choice(F.col("wanted"), F.col("target"), F.col("longs"), F.col("short_words"))
                                   .alias("choice")), "long-documents")
    # Words before each range of values, from one row per source and range. Only the range that holds the
    # cut-off is put in order.
    shorts = valued.filter("not is_long and value < 1").withColumn("range", F.floor(F.col("value") * RANGES))
    ranges = shorts.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    reached = (ranges.alias("r").join(chosen.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
               .filter("before < choice.left").groupBy("r.source", "choice.left")
               .agg(F.max("range").alias("range"), F.max("before").alias("before")))
    within = Window.partitionBy("v.source").orderBy("value")
    ordered = (shorts.alias("v").join(reached.alias("r"), F.col("v.source").eqNullSafe(F.col("r.source"))
                                      & (F.col("v.range") == F.col("r.range")))
               .select("v.source", "value", "size", "left", F.col("r.range").alias("range"),
                       (F.col("before") + F.sum("size").over(within)).alias("up_to")))
    fits = F.col("up_to") - F.col("size") / 2 <= F.col("left")
    # If no document of the range fits, all before it are taken: a cut-off just below the range.
    cuts = ordered.groupBy("source").agg(F.coalesce(F.max(F.when(fits, F.col("value"))),
                                                    F.max("range") / RANGES - 1e-12).alias("cut"))
    plan = (chosen.alias("s").join(cuts.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")), "left")
            .select("s.source", "source_size", "target", F.coalesce("cut", F.lit(0.0)).alias("cut"),
                    "choice.taken", "long_values"))
    return sizes, written(plan, "mixing-plan")


def copies(odds: Column, plan: str) -> Column:
    """How often the mix takes a document; ``plan`` names the row or table with what holds for its source."""
    target, source_size = F.col(f"{plan}.target"), F.col(f"{plan}.source_size")

    def is_taken(value: Column) -> Column:
        return F.when(F.array_contains(f"{plan}.long_values", value), F.array_contains(f"{plan}.taken", value)
                      ).otherwise(value <= F.col(f"{plan}.cut"))

    more = bound(sampling_value(odds, target, source_size), is_taken)
    return F.when(source_size > 0, F.floor(target / source_size) + more.cast("long")).otherwise(F.lit(0)).cast("long")


def words_taken(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes of it."""
    sizes, plan = mixing_plan(docs, weights, max_repeats, seed)
    return (sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target", "d.source",
                    copies(F.col("odds"), "p").alias("copies"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS,
          seed: int = 0) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, columns unchanged."""
    _, plan = mixing_plan(docs, weights, max_repeats, seed)
    plan = plan.select(F.struct("*").alias("plan"))
    odds = random_odds(F.col("doc.doc_id"), F.col("doc.text"), seed)
    return (docs.select(F.struct("*").alias("doc"))
            .join(plan, F.col("doc.source").eqNullSafe(F.col("plan.source")))
            .withColumn("copies", copies(odds, "plan"))
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("doc.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed 5 : 2 : 1."""
    return words_taken(read_table(spark, data_dir, "documents"))
