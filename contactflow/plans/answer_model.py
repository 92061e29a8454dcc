"""Answer-probability model for outbound calls, trained with Spark ML.

Features come only from what is known when a call is placed: hour of day and
weekday of the start (one-hot) and the agent's smoothed answer rate over the
training period (agents unseen in training get the overall rate). The label
is 1 when ``resultado`` is ``contestada``; unlabelled calls are neither used
nor scored. A logistic regression is fitted on calls before the cut-off and
scores the labelled calls from the cut-off on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_WEIGHT = 20.0


def _base(calls: DataFrame) -> DataFrame:
    return (calls.filter(F.col("resultado").isNotNull())
            .select("id_llamada", "id_usuario", "inicio",
                    (F.col("resultado") == "contestada").cast("double").alias("label"),
                    F.hour("inicio").cast("double").alias("hora"),
                    F.weekday("inicio").cast("double").alias("dia")))


def _agent_rates(train: DataFrame) -> tuple[DataFrame, F.Column]:
    overall = train.select(F.avg("label")).scalar()
    rates = train.filter(F.col("id_usuario").isNotNull()).groupBy("id_usuario").agg(
        F.sum("label").alias("__pos"), F.count(F.lit(1)).alias("__n"))
    return rates, overall


def _with_rate(df: DataFrame, rates: DataFrame, overall: F.Column) -> DataFrame:
    j = df.join(rates, "id_usuario", "left")
    smoothed = (F.coalesce(F.col("__pos"), F.lit(0.0)) + overall * PRIOR_WEIGHT) / (
        F.coalesce(F.col("__n"), F.lit(0)) + PRIOR_WEIGHT)
    return j.withColumn("tasa_agente", smoothed.cast("double")).drop("__pos", "__n")


def fit_and_score(calls: DataFrame, cutoff: str = "2024-12-01",
                  model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fits on labelled calls before ``cutoff``; returns the model and the scores
    (``id_llamada``, ``probabilidad``) of labelled calls from ``cutoff`` on."""
    base = _base(calls)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = base.filter(F.col("inicio") < cut)
    test = base.filter(F.col("inicio") >= cut)
    rates, overall = _agent_rates(train)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["hora", "dia"], outputCols=["hora_v", "dia_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hora_v", "dia_v", "tasa_agente"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(_with_rate(train, rates, overall))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(_with_rate(test, rates, overall)).select(
        "id_llamada", vector_to_array("probability")[1].alias("probabilidad"))
    return model, scored
