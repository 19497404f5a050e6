"""A diabetes risk classifier trained with Spark ML on loaded patient rows.

Lines whose number is divisible by 10 are held out and scored; the rest
train a logistic regression over one-hot gender and smoking history plus the
numeric measures. Training and scoring are distributed Spark ML stages; the
fitted pipeline is saved next to the scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["gender", "smoking_history"]
NUMERIC = ["age", "hypertension", "heart_disease", "bmi", "HbA1c_level", "blood_glucose_level"]


def features(loaded: DataFrame) -> DataFrame:
    return loaded.select(
        "source_file", "line_no",
        *[F.col(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.col("diabetes").cast("int").alias("diabetes"),
        F.col("diabetes").cast("double").alias("label"))


def pipeline() -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + NUMERIC, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.0, standardization=True),
    ])


def held_out(df: DataFrame, modulus: int = 10) -> tuple[DataFrame, DataFrame]:
    test = F.col("line_no") % modulus == 0
    return df.where(~test), df.where(test)


def train_and_score(loaded: DataFrame, model_dir: str) -> DataFrame:
    """Fit on training lines, save the model, score held-out lines."""
    # Materialised once: the indexer, encoder and solver each pass over it.
    data = features(loaded).checkpoint(eager=True)
    train, test = held_out(data)
    if train.limit(1).count() == 0:
        raise ValueError("no loaded patient lines to train on")
    model = pipeline().fit(train)
    model.write().save(model_dir)
    return score(PipelineModel.load(model_dir), test)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("source_file", "line_no", "diabetes",
                         vector_to_array("probability")[1].alias("score"))


def auc(scores: DataFrame) -> float:
    """Area under the ROC curve of score against the label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scores.select("score", F.col("diabetes").cast("double").alias("label")))
