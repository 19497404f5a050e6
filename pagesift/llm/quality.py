"""Quality classifier trained on weak labels.

Rules of thumb vote on every document: good, poor, or no opinion. How far each rule can
be trusted is not set by hand but estimated from how the rules agree, by expectation
maximisation over the counts of all vote patterns in the corpus. The patterns' posterior
probabilities then serve as labels for a linear scorer on hashed word shapes, which also
judges documents on which the rules are silent or at odds.

Abuse can stand in well-formed prose, so it is judged apart, by the words themselves: lists of
abusive terms label the documents in which such terms are frequent as toxic and those without any
as clean, and a second scorer, on hashed words, learns from that which words make a text toxic. It
judges all documents that the lists don't call toxic. A document's score is the probability that it
is well formed and not toxic.

A word's shape is its letters in runs of upper and lower case, its digits and its other
signs ("Don't" is "Aa'a"); a word that repeats the one before becomes "=". Null and empty
texts have no shapes, get no votes and are poor: their score is 0. Rows that repeat are
scored alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagesift.llm.abusive_terms import INSULTS, SLIGHTS, all_terms
from pagesift.llm.tables import bound, written
from pagesift.session import read_table

#: Documents, chosen by hash over the whole corpus, on which the scorer is fitted at most.
TRAINING_DOCS = 20_000
HASHED_FEATURES = 1 << 12
HASHED_WORDS = 1 << 16
#: Training documents per task. The sample is small, however many tasks it was drawn by.
DOCS_PER_TASK = 2500
#: Share of abusive terms among a document's words from which it is toxic.
TOXIC_SHARE = 0.005
EM_ROUNDS = 50
GOOD_SCORE = 0.5


def word_shapes(text: Column) -> Column:
    """A text as the shapes of its words, separated by single spaces; null for texts without words."""
    shapes = F.regexp_replace(text, r"(?<!\S)(\S++)(?:\s++\1(?!\S))++", "\u0001")
    for pattern, sign in ((r"\p{Lu}++", "A"), (r"[\p{L}\p{M}]++(?<!A)", "a"), (r"\p{N}++", "9"), (r"\u0001", "= ="),
                          (r"\s++", " ")):
        shapes = F.regexp_replace(shapes, pattern, sign)
    return F.nullif(F.trim(shapes), F.lit(""))


def sample_table(rows: DataFrame, training_docs: int, name: str) -> DataFrame:
    """Write a training sample for repeated reading, in few parts."""
    return written(rows.repartition(math.ceil(training_docs / DOCS_PER_TASK)), name)


def share(shapes: Column, pattern: str) -> Column:
    """Words of which the pattern holds, as a share of all words."""
    return F.regexp_count(shapes, F.lit(pattern)) / (F.length(shapes) - F.length(F.replace(shapes, F.lit(" "))) + 1)


def vote(value: Column, good_below: float, poor_above: float) -> Column:
    """1 for good, 0 for poor, 2 for no opinion."""
    return F.when(value <= good_below, 1).when(value > poor_above, 0).otherwise(2)


#: Each rule's view of a document's word shapes.
RULES: dict[str, Callable[[Column], Column]] = {
    "odd_signs": lambda s: vote(share(s, r"[^ ]*+(?<=[#$%&*|~^<>{}\\=_@+])"), 0.02, 0.15),
    "shouting": lambda s: vote(share(s, r"(?<! \S)A(?!a)"), 0.15, 0.4),
    "repeated_words": lambda s: vote(share(s, r"="), 0.02, 0.1),
    "plain_words": lambda s: vote(1 - share(s, r"(?<!\S)A?a?[.,;:!?]?(?!\S)"), 0.1, 0.3),
    "exclamations": lambda s: vote(share(s, r"[!?]{2}"), 0.01, 0.1),
    "cells": lambda s: vote(share(s, r"(?<!\S)[|\-](?!\S)"), 0.01, 0.1),
}


def vote_pattern(shapes: Column) -> Column:
    """All rules' votes as one number in base 3."""
    total = F.lit(0)
    for k, rule in enumerate(RULES.values()):
        total = total + F.when(shapes.isNull(), 2).otherwise(rule(shapes)) * 3 ** k
    return total


def label_model(patterns: list[tuple[int, int]]) -> dict[int, float]:
    """Posterior probability of "good" for every vote pattern, from (pattern, documents) counts.

    Expectation maximisation for rules that vote independently given the class. It starts
    from the majority of votes, so the class that the rules call good stays the good one.
    """
    votes = {p: [p // 3 ** k % 3 for k in range(len(RULES))] for p, _ in patterns}
    good = {p: (1 + v.count(1)) / (2 + v.count(1) + v.count(0)) for p, v in votes.items()}
    for _ in range(EM_ROUNDS):
        # How often each class gives each vote, with one imagined document per vote.
        says = [[[1.0] * 3 for _ in RULES] for _ in (0, 1)]
        size = [1.0, 1.0]
        for p, n in patterns:
            for label, weight in ((1, n * good[p]), (0, n * (1 - good[p]))):
                size[label] += weight
                for k, v in enumerate(votes[p]):
                    says[label][k][v] += weight
        for p in good:
            logs = [math.log(size[c]) + sum(math.log(says[c][k][v] / (size[c] + 2)) for k, v in enumerate(votes[p]))
                    for c in (0, 1)]
            good[p] = 1 / (1 + math.exp(min(700.0, logs[0] - logs[1])))
    return good


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without digits and signs."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]++"), lambda word: word != "")


def toxic_vote(words: Column) -> Column:
    """1 for toxic, 0 for clean, null for no opinion.

    A slight alone may be meant literally; it takes an insult or two different slights.
    """
    insults, slights = all_terms(INSULTS), all_terms(SLIGHTS)

    def judge(found: Column) -> Column:
        aimed = F.exists(found, lambda word: word.isin(insults)) | (F.size(F.array_distinct(found)) > 1)
        return F.when(F.size(found) == 0, 0.0).when(aimed & (F.size(found) >= TOXIC_SHARE * F.size(words)), 1.0)

    return bound(F.filter(words, lambda word: word.isin(insults + slights)), judge)


def train_toxic(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> PipelineModel | None:
    """Fit the scorer of toxic words; None unless the lists of terms find toxic and clean documents."""
    share_drawn = min(1.0, training_docs / max(1, docs.count()))
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share_drawn * (1 << 30))
    rows = drawn.select(plain_words(F.col("text")).alias("words")).withColumn("label", toxic_vote(F.col("words")))
    hashed = PipelineModel([
        HashingTF(inputCol="words", outputCol="toxic_counts", numFeatures=HASHED_WORDS),
        Normalizer(p=1.0, inputCol="toxic_counts", outputCol="toxic_features")])
    known = sample_table(hashed.transform(rows.filter("label is not null")).select("toxic_features", "label"),
                         training_docs, "toxic-labels")
    if known.select("label").distinct().count() < 2:
        return None
    scorer = LogisticRegression(featuresCol="toxic_features", regParam=1e-2, maxIter=30,
                                probabilityCol="toxic_probability", rawPredictionCol="toxic_raw",
                                predictionCol="toxic_prediction")
    return PipelineModel([*hashed.stages, scorer.fit(known)])


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> PipelineModel | None:
    """Fit the scorer to a corpus; None if no document has words."""
    # Shapes are written before the rules read them, so that each text is searched once, not per rule.
    shaped = written(docs.select(word_shapes(F.col("text")).alias("shapes"), F.xxhash64("doc_id", "text").alias("draw")),
                     "word-shapes").filter("shapes is not null").withColumn("pattern", vote_pattern(F.col("shapes")))
    # One row per pattern: at most 3 to the number of rules.
    patterns = [tuple(row) for row in shaped.groupBy("pattern").count().collect()]
    if not patterns:
        return None
    posterior = label_model(patterns)
    share_drawn = min(1.0, training_docs / sum(n for _, n in patterns))
    drawn = F.pmod("draw", F.lit(1 << 30)) < share_drawn * (1 << 30)
    known = docs.sparkSession.createDataFrame([(p, float(g)) for p, g in posterior.items()], "pattern int, good double")
    chosen = shaped.filter(drawn).join(F.broadcast(known), "pattern")
    # A document of probability p counts p times as good and 1 - p times as poor.
    rows = chosen.select("shapes", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("as")).select("shapes", "as.*")
    steps = [SQLTransformer(statement="SELECT *, split(shapes, ' ') AS quality_words FROM __THIS__"),
             HashingTF(inputCol="quality_words", outputCol="quality_counts", numFeatures=HASHED_FEATURES),
             Normalizer(p=1.0, inputCol="quality_counts", outputCol="quality_features"),
             LogisticRegression(featuresCol="quality_features", weightCol="weight", regParam=1e-4, maxIter=30,
                                probabilityCol="quality_probability", rawPredictionCol="quality_raw",
                                predictionCol="quality_prediction")]
    return Pipeline(stages=steps).fit(sample_table(rows.filter("weight > 0.001"), training_docs, "weak-labels"))


def scored(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Each document's row in column ``doc`` and its probability of being good in ``score``."""
    model = train(docs, training_docs)
    rows = docs.select(F.struct("*").alias("doc"))
    if model is None:
        return rows.withColumn("score", F.lit(0.0))
    judged = model.transform(rows.withColumn("shapes", word_shapes(F.col("doc.text")))).select(
        "doc", F.when(F.col("shapes").isNull(), 0.0).otherwise(vector_to_array("quality_probability")[1]).alias("formed"))
    judged = judged.withColumn("words", F.coalesce(plain_words(F.col("doc.text")), F.array().cast("array<string>")))
    toxic_model = train_toxic(docs, training_docs)
    learned = F.lit(0.0)
    if toxic_model is not None:
        judged, learned = toxic_model.transform(judged), vector_to_array("toxic_probability")[1]
    toxic = F.when(toxic_vote(F.col("words")) == 1, 1.0).otherwise(learned)
    # A filter on a plain column would be moved below it and judge every text again; one on a generated column stays.
    return judged.select("doc", F.explode(F.array(F.col("formed") * (1 - toxic))).alias("score"))


def quality_scores(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and whether it is ``good``."""
    return scored(docs).select("doc.doc_id", "score", (F.col("score") >= GOOD_SCORE).alias("good"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, rows unchanged."""
    return scored(docs).filter(F.col("score") >= GOOD_SCORE).select("doc.*")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, data_dir, "documents"))
