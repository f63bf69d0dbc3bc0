"""How well stored predictions rank and how sure their metrics are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Score ranges whose rows are ranked apart, so that no task ranks all rows of a class.
RANGES = 1024
DRAWS = 2000


def class_auc(scored: DataFrame, by: str, label: str = "label", probability: str = "probability") -> DataFrame:
    """Share of (positive, negative) row pairs that each class's probability ranks rightly.

    One row per value of ``by`` and class that occurs as a ``label`` there: ``class``, ``positives``,
    ``negatives`` and ``auc``, which is null without negatives.  Equal scores count half.  A missing,
    null or NaN slot of ``probability`` counts as 0.

    Rows are counted by class and score first.  Negatives below a score are those of lower score
    ranges, known from one sum for each range, and those below it in its own range.
    """
    rows = scored.select(by, F.col(label).cast("double").alias("label"), F.col(probability).alias("slots"))
    classes = rows.groupBy(by).agg(F.collect_set("label").alias("classes"))
    slot = F.when((F.col("class") >= 0) & (F.col("class") == F.floor("class")), F.get("slots", F.col("class").cast("int")))
    score = F.when(slot.isNull() | F.isnan(slot), F.lit(0.0)).otherwise(slot)
    positive = (F.col("label") == F.col("class")).cast("long")
    counted = (
        rows.join(classes, by).select(by, "label", "slots", F.explode("classes").alias("class"))
        .select(by, "class", (score + F.lit(0.0)).alias("score"), positive.alias("positive"))
        .groupBy(by, "class", "score").agg(F.sum("positive").alias("p"), F.sum(1 - F.col("positive")).alias("n"))
        .withColumn("range", F.floor(F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)) * RANGES))
    )
    earlier = lambda *group: Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    ranges = counted.groupBy(by, "class", "range").agg(F.sum("n").alias("n")).select(
        by, "class", "range", F.coalesce(F.sum("n").over(earlier(by, "class").orderBy("range")), none).alias("lower")
    )
    within = F.coalesce(F.sum("n").over(earlier(by, "class", "range").orderBy("score")), none)
    ranked = counted.withColumn("within", within).join(ranges, [by, "class", "range"])
    won = F.sum(F.col("p") * (F.col("lower") + F.col("within") + F.col("n") / 2.0))
    found = ranked.groupBy(by, "class").agg(F.sum("p").alias("positives"), F.sum("n").alias("negatives"), won.alias("won"))
    share = F.when(F.col("negatives") > 0, F.col("won") / F.col("positives") / F.col("negatives"))
    return found.select(by, "class", "positives", "negatives", share.alias("auc"))


def _weighted_f1(rows: Column, support: Column, predicted: Column, hits: Column) -> Column:
    return F.sum(F.when(support > 0, support / rows * 2 * hits / (support + predicted)).otherwise(0.0))


def f1_intervals(scored: DataFrame, by: str, unit: str, label: str = "label", prediction: str = "prediction", draws: int = DRAWS) -> DataFrame:
    """95% bootstrap interval of the weighted F1 for each value of ``by``, drawing whole ``unit``s.

    Returns ``by``, ``units``, ``f1``, ``low`` and ``high``.  All rows of a unit are drawn together.  Units whose rows
    say the same are counted first.  How often a draw takes any of n such units is a Poisson number with
    mean n, the sum of one for each unit, so the work follows the number of different units.  Tasks
    add up their draws and send a few numbers for each draw and class.
    """
    cell = F.struct(F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction"))
    cells = scored.select(by, unit, cell.alias("cell")).groupBy(by, unit, "cell").agg(F.count("*").alias("rows"))
    alike = cells.groupBy(by, unit).agg(F.array_sort(F.collect_list(F.struct("cell", "rows"))).alias("said")).groupBy(by, "said").agg(F.count("*").alias("units"))
    units = alike.groupBy(by).agg(F.sum("units").alias("units"))
    flat = alike.select(
        by, "units", F.transform("said", lambda s: s["cell"]["label"]).alias("labels"),
        F.transform("said", lambda s: s["cell"]["prediction"]).alias("predictions"), F.transform("said", lambda s: s["rows"]).alias("rows"),
    )

    def run(batches):
        chance, sums = np.random.default_rng([5, TaskContext.get().partitionId()]), {}
        for batch in batches:
            for group, count, labels, predictions, rows in zip(*(column.to_pylist() for column in batch.columns)):
                # Draw 0 takes every unit once.
                times = np.concatenate([[count], chance.poisson(count, draws)])
                for true, said, n in zip(labels, predictions, rows):
                    for key, part in ((true, 0), (said, 1), *([(true, 2)] if true == said else [])):
                        sums.setdefault((group, key), np.zeros((3, draws + 1), np.int64))[part] += n * times
        for (group, key), parts in sums.items():
            columns = [pa.repeat(group, draws + 1), pa.repeat(key, draws + 1), pa.array(np.arange(draws + 1)), *map(pa.array, parts)]
            yield pa.record_batch(columns, names=["group", "class", "draw", "support", "predicted", "hits"])

    drawn = flat.mapInArrow(run, "group string, class double, draw long, support long, predicted long, hits long")
    per_class = drawn.groupBy("group", "draw", "class").agg(*(F.sum(c).alias(c) for c in ("support", "predicted", "hits")))
    rows = F.sum("support").over(Window.partitionBy("group", "draw"))
    per_draw = per_class.withColumn("rows", rows).where("rows > 0").groupBy("group", "draw").agg(
        _weighted_f1(*(F.col(c) for c in ("rows", "support", "predicted", "hits"))).alias("f1")
    )
    bound = lambda share: F.percentile(F.when(F.col("draw") > 0, F.col("f1")), F.lit(share))
    own = F.max(F.when(F.col("draw") == 0, F.col("f1")))
    found = per_draw.groupBy(F.col("group").alias(by)).agg(own.alias("f1"), bound(0.025).alias("low"), bound(0.975).alias("high"))
    return units.join(found, by).select(by, "units", "f1", "low", "high")
