"""Reports on the classifier itself: coefficients, convergence, collapse checks,
baselines and the optional scaling stage."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.columns import ELASTIC_NET, EXCLUDED_GRADE, FEATURES, LABEL, REG_PARAM
from cuvee.operators import metrics
from cuvee.operators.prepare import assemble_features, exclude_label, split_valid
from cuvee.plans import model as M
from cuvee.plans.jobs import shared_model_path
from cuvee.sources.tables import load_table


def _valid_training_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = split_valid(load_table(spark, tables_dir, "train_samples"))[0]
    return M.with_label(assemble_features(valid)).select("features", "label")


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercepts of the default fit, one row per class and term."""
    model = M.fit_classifier(_valid_training_vectors(spark, tables_dir))
    return M.coefficient_table(spark, model)


def fit_converged(
    spark: SparkSession,
    tables_dir: str,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> DataFrame:
    """The penalised optimum itself, not a ten-iteration approximation.

    Only grades that occur are fitted (a class without rows has no finite optimum), as
    a multinomial model whose intercepts are centred to sum to 0.  Grades that do not
    occur are reported with zero weights and a null intercept.
    """
    vectors = _valid_training_vectors(spark, tables_dir)
    present = sorted(int(r[0]) for r in vectors.select("label").distinct().collect())
    index_of = F.array_position(F.array(*[F.lit(float(c)) for c in present]), F.col("label")) - 1
    dense = vectors.select("features", index_of.cast("double").alias("label"))
    lr = LogisticRegression(
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        family="multinomial",
    )
    model = lr.fit(dense)
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    intercepts = intercepts - intercepts.mean()
    classes = max(present) + 1 if present else 0
    rows = []
    for k in range(classes):
        if k in present:
            i = present.index(k)
            w, b = weights[i], float(intercepts[i])
        else:
            w, b = np.zeros(len(FEATURES)), None
        rows += [(k, name, float(w[j])) for j, name in enumerate(FEATURES)]
        rows.append((k, "intercept", b))
    return spark.createDataFrame(rows, "class_index int, term string, value double")


def zero_model_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero weights of the trained classifier and the classes it predicts on the
    valid training rows; warns when the model has collapsed to one class."""
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    nonzero = M.nonzero_weights(M.classifier_of(pipeline))
    valid = split_valid(load_table(spark, tables_dir, "train_samples"))[0]
    distinct = pipeline.transform(valid).agg(F.countDistinct("prediction").alias("distinct_predictions"))
    return distinct.select(
        F.lit(nonzero).cast("long").alias("nonzero"),
        F.lit(nonzero == 0).alias("all_zero"),
        F.col("distinct_predictions").cast("long").alias("distinct_predictions"),
        (F.lit(nonzero == 0) | (F.col("distinct_predictions") == 1)).alias("warning"),
    )


def penalty_screen(spark: SparkSession, tables_dir: str, threshold: float = REG_PARAM * ELASTIC_NET) -> DataFrame:
    """Which (class, feature) pairs can leave zero under the L1 part of the penalty.

    A weight can move from zero only if the covariance of the standardised feature with
    the class indicator exceeds the L1 strength: score = mean(z * (1[y = k] - p_k)).
    Per-class sums and overall means and deviations come from one ``rollup`` scan.
    """
    valid = split_valid(load_table(spark, tables_dir, "train_samples"))[0]
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.sum(x).alias(f"{f}__sum"), F.stddev_samp(x).alias(f"{f}__sd")]
    rolled = valid.rollup(LABEL).agg(*aggs, F.grouping(LABEL).alias("_total"))
    # The rollup result is tiny (one row per grade plus the grand total); spread the
    # grand-total values over the grade rows with a window over that small table.
    whole = Window.partitionBy()
    overall = {
        name: F.max(F.when(F.col("_total") == 1, F.col(source))).over(whole)
        for name, source in [("all_rows", "n")]
        + [(f"{f}__all_sum", f"{f}__sum") for f in FEATURES]
        + [(f"{f}__all_sd", f"{f}__sd") for f in FEATURES]
    }
    joined = rolled.select("*", *[c.alias(n) for n, c in overall.items()]).where(F.col("_total") == 0)
    N = F.col("all_rows").cast("double")
    p_k = F.col("n") / N
    entries = []
    for f in FEATURES:
        mean_f = F.col(f"{f}__all_sum") / N
        sd_f = F.col(f"{f}__all_sd")
        own = (F.col(f"{f}__sum") - F.col("n") * mean_f) / (sd_f * N)
        centred_total = (F.col(f"{f}__all_sum") - N * mean_f) / (sd_f * N)
        score = F.when(sd_f > 0, own - p_k * centred_total).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit(f).alias("feature"), score.alias("score")))
    return (
        joined.select(F.col(LABEL).cast("int").alias("class"), F.explode(F.array(*entries)).alias("e"))
        .select("class", "e.feature", "e.score")
        .withColumn("active", F.abs("score") > threshold)
    )


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of always predicting the most frequent training grade on held-out rows."""
    train = load_table(spark, tables_dir, "train_samples").where(F.col(LABEL) >= 0)
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    # The most frequent grade; ties go to the smaller grade.
    top = counts.agg(F.max(F.struct(F.col("n"), -F.col(LABEL))).alias("t")).collect()[0]["t"]
    majority = None if top is None else -top[1]
    hold = exclude_label(
        load_table(spark, tables_dir, "holdout_samples").where(F.col(LABEL) >= 0), LABEL, EXCLUDED_GRADE
    )
    predicted = hold.select(F.col(LABEL).alias("label"), F.lit(majority).cast("double").alias("prediction"))
    return metrics.evaluate(predicted).select(
        F.lit(majority).cast("int").alias("majority_class"), "rows", "f1", "accuracy"
    )


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training vectors divided by each feature's sample standard deviation
    (no centring; a constant feature gives 0), the optional scaler stage."""
    valid = split_valid(load_table(spark, tables_dir, "train_samples"))[0]
    vectors = assemble_features(valid)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withStd=True, withMean=False).fit(vectors)
    return scaler.transform(vectors).select("sample_id", "loaded_at", vector_to_array("scaled").alias("scaled"))


def score_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins, probabilities and predicted class of the default fit on its own rows."""
    vectors = _valid_training_vectors(spark, tables_dir)
    model = M.fit_classifier(vectors)
    return M.score_arrays(model, vectors, keep=["label"])


def score_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and predicted class of the saved pipeline for held-out rows
    with complete features; the pipeline assembles the features from raw columns."""
    pipeline = M.load_pipeline(shared_model_path(spark, tables_dir))
    complete = split_valid(load_table(spark, tables_dir, "holdout_samples"), label=None)[0]
    return pipeline.transform(complete).select(
        "sample_id", "loaded_at", vector_to_array("probability").alias("probability"), "prediction"
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements stating what the reports above return, over the tables registered
# as views under their own names.  The tests compare each report with its statement.

_VALID = "quality >= 0 AND " + " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)

MAJORITY_BASELINE_SQL = """
WITH maj AS (
    SELECT quality AS k FROM train_samples WHERE quality >= 0
    GROUP BY quality ORDER BY count(*) DESC, quality ASC LIMIT 1
), h AS (SELECT quality FROM holdout_samples WHERE quality >= 0 AND quality <> 3),
c AS (
    SELECT maj.k, count(*)::DOUBLE AS n, sum(CASE WHEN h.quality = maj.k THEN 1 ELSE 0 END)::DOUBLE AS hits
    FROM h, maj GROUP BY maj.k
)
SELECT CAST(k AS INTEGER) AS majority_class, CAST(n AS BIGINT) AS rows,
       (hits / n) * 2 * hits / (hits + n) AS f1, hits / n AS accuracy
FROM c
"""

PENALTY_SCREEN_SQL = f"""
WITH v AS (SELECT * FROM train_samples WHERE {_VALID}),
s AS (SELECT count(*)::DOUBLE AS n, {", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS sd_{f}" for f in FEATURES)} FROM v),
c AS (SELECT quality AS k, count(*)::DOUBLE AS nk FROM v GROUP BY quality)
""" + "\nUNION ALL\n".join(
    f"""SELECT CAST(c.k AS INTEGER) AS class, '{f}' AS feature,
       avg(CASE WHEN s.sd_{f} > 0 THEN (v.{f} - s.m_{f}) / s.sd_{f} ELSE 0 END
           * (CASE WHEN v.quality = c.k THEN 1 ELSE 0 END - c.nk / s.n)) AS score,
       abs(avg(CASE WHEN s.sd_{f} > 0 THEN (v.{f} - s.m_{f}) / s.sd_{f} ELSE 0 END
           * (CASE WHEN v.quality = c.k THEN 1 ELSE 0 END - c.nk / s.n))) > 0.24 AS active
FROM v, s, c GROUP BY c.k"""
    for f in FEATURES
)

STANDARDIZE_FEATURES_SQL = f"""
WITH v AS (SELECT * FROM train_samples WHERE {_VALID}),
s AS (SELECT {", ".join(f"stddev_samp({f}) AS sd_{f}" for f in FEATURES)} FROM v)
SELECT sample_id, loaded_at,
       [{", ".join(f"CASE WHEN s.sd_{f} > 0 THEN v.{f} / s.sd_{f} ELSE 0 END" for f in FEATURES)}] AS scaled
FROM v, s
"""
