"""The quality classifier: fitting, scoring, saving and loading fitted pipelines.

A fitted pipeline holds the vector assembler and the logistic regression, so it
scores raw sample columns directly.  The grade is used as the class index without
re-indexing, which gives ``max(grade) + 1`` classes, and Spark picks a binomial model
when the largest grade is 1 and a multinomial one otherwise.
"""

from __future__ import annotations

import logging

import numpy as np
from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import workspace
from cuvee.columns import ELASTIC_NET, FEATURES, LABEL, MAX_ITER, REG_PARAM, TOLERANCE
from cuvee.operators.prepare import assembler

log = logging.getLogger(__name__)


class ModelPathError(RuntimeError):
    """Raised when a model path exists and overwriting was not asked for, or is missing."""


def classifier(
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    tol: float = TOLERANCE,
    features: str = "features",
    label: str = "label",
) -> LogisticRegression:
    """Elastic-net logistic regression: mean log loss + reg_param * (elastic_net * L1 +
    (1 - elastic_net) / 2 * L2^2) over standardised features, intercepts unpenalised."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        family="auto",
    )


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add the double ``label`` column the classifier is fitted on."""
    return df.withColumn("label", F.col(label).cast("double"))


def fit_classifier(
    vectors: DataFrame,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    tol: float = TOLERANCE,
) -> LogisticRegressionModel:
    """Fit on a ``(features vector, label double)`` table."""
    model = classifier(max_iter, reg_param, elastic_net, tol).fit(vectors)
    warn_if_all_zero(model)
    return model


def fit_pipeline(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    tol: float = TOLERANCE,
    scale: bool = False,
) -> PipelineModel:
    """Fit assembler (+ optional scaler) + classifier on raw valid rows; the grade
    column becomes ``label``.

    With ``scale`` a ``StandardScaler`` stage divides each feature by its standard
    deviation before the classifier; the fitted model is the same up to rounding,
    since the classifier standardises internally, but the scaled vectors are kept.
    """
    return fit_with_vectors(rows, features, label, max_iter, reg_param, elastic_net, tol, scale)[0]


def fit_with_vectors(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    tol: float = TOLERANCE,
    scale: bool = False,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the pipeline and also return the ``(features, label)`` vectors it was fitted on.

    The vectors are not cached here: the optimizer keeps its own blocks of them for its
    passes, and a second copy would only push those out of memory.
    """
    assemble = assembler(features, "raw_features" if scale else "features")
    vectors = with_label(assemble.transform(rows), label).select(
        "raw_features" if scale else "features", "label"
    )
    stages = [assemble]
    if scale:
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=False)
        scaler_model = scaler.fit(vectors)
        vectors = scaler_model.transform(vectors).select("features", "label")
        stages.append(scaler_model)
    try:
        lr = classifier(max_iter, reg_param, elastic_net, tol).fit(vectors)
    except Exception as exc:
        if "Nothing has been added" in str(exc):
            raise ValueError("no valid training rows: every row was quarantined or the input is empty") from exc
        raise
    warn_if_all_zero(lr)
    return PipelineModel(stages=[*stages, lr]), vectors


def classifier_of(pipeline: PipelineModel) -> LogisticRegressionModel:
    for stage in reversed(pipeline.stages):
        if isinstance(stage, LogisticRegressionModel):
            return stage
    raise TypeError("the pipeline has no logistic regression stage")


def feature_names(pipeline: PipelineModel) -> list[str]:
    """The columns a fitted pipeline packs into its feature vector."""
    for stage in pipeline.stages:
        if isinstance(stage, VectorAssembler):
            return stage.getInputCols()
    raise TypeError("the pipeline has no vector assembler stage")


def nonzero_weights(model: LogisticRegressionModel) -> int:
    return int(sum(1 for v in model.coefficientMatrix.toArray().ravel() if v != 0.0))


def warn_if_all_zero(model: LogisticRegressionModel) -> None:
    if nonzero_weights(model) == 0:
        log.warning(
            "every coefficient is zero: the penalty removed all features and the model "
            "predicts from intercepts alone; lower reg_param or raise max_iter"
        )


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per class index and term (feature name or ``intercept``) with its value.

    The model's parameters are already on the driver, so this table is small by
    construction: (classes) x (features + 1) rows.  A binomial model (grades 0 and 1)
    is written in the same shape, with class 0 as the zero reference class and class 1
    holding the fitted weights, which gives the same probabilities.
    """
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    if model.numClasses == 2 and weights.shape[0] == 1:
        weights = np.vstack([np.zeros_like(weights), weights])
        intercepts = np.concatenate([[0.0], intercepts])
    rows = []
    for k in range(weights.shape[0]):
        for j, name in enumerate(features):
            rows.append((k, name, float(weights[k, j])))
        rows.append((k, "intercept", float(intercepts[k])))
    return spark.createDataFrame(rows, "class_index int, term string, value double")


def score(model, df: DataFrame) -> DataFrame:
    """Apply a fitted classifier or pipeline: adds rawPrediction, probability, prediction."""
    return model.transform(df)


def score_arrays(model, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score and return ``keep`` plus margins, probability (as arrays) and prediction.

    Margins are W_k . x + b_k per class, matching ``coefficient_table``; for a binomial
    model that is 0 for class 0 and the fitted margin for class 1.
    """
    lr = model if isinstance(model, LogisticRegressionModel) else classifier_of(model)
    raw = vector_to_array("rawPrediction")
    if lr.numClasses == 2 and lr.coefficientMatrix.numRows == 1:
        margins = F.array(F.lit(0.0), raw[1])
    else:
        margins = raw
    scored = model.transform(df)
    return scored.select(
        *keep,
        margins.alias("margins"),
        vector_to_array("probability").alias("probability"),
        "prediction",
    )


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Persist a fitted model; an existing path is an error unless ``overwrite``."""
    # A fitted model implies a running session; this finds it from any thread.
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if not overwrite and path_exists(spark, path):
        raise ModelPathError(f"model path {path} already exists; pass overwrite=True to replace it")
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_pipeline(path: str) -> PipelineModel:
    """Load a complete fitted pipeline, failing clearly when it is missing or a bare model."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        text = str(exc)
        if "stageUids" in text or "KeyError" in type(exc).__name__:
            raise ModelPathError(f"{path} holds a model, not a fitted pipeline") from exc
        if "does not exist" in text or "Input path" in text:
            raise ModelPathError(f"no fitted pipeline at {path}") from exc
        if isinstance(exc, TypeError) or "empty collection" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            raise ModelPathError(f"the pipeline at {path} is incomplete; save it again") from exc
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists; see ``cuvee.workspace.path_exists``."""
    return workspace.path_exists(spark, path)
