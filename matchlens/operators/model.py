"""A win-probability model from the team net worth advantage at a fixed minute.

A one-feature logistic regression trained with Spark ML on the labelled matches
(distributed gradient steps; only the two coefficients reach the driver). The
slope is bounded below by 0, so the probability never decreases as the
advantage grows. When the labels hold a single class the model is the constant
observed win rate.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .timeseries import team_net_worth_advantage

FEATURE_MINUTE = 10


def advantage_at(samples: DataFrame, matches: DataFrame, minute: int = FEATURE_MINUTE) -> DataFrame:
    """Matches with an advantage at ``minute``, labelled by ``radiant_win`` when the match row has one."""
    adv = team_net_worth_advantage(samples).filter(F.col("minute") == minute).select(
        "match_id", F.col("advantage").alias(f"advantage_{minute}")
    )
    labels = matches.select("match_id", "radiant_win").dropDuplicates(["match_id"])
    return adv.join(labels, "match_id", "left")


def win_outcome_model(samples: DataFrame, matches: DataFrame, minute: int = FEATURE_MINUTE) -> DataFrame:
    """Every match with an advantage at ``minute``: the label and the modelled radiant win probability."""
    feature = f"advantage_{minute}"
    rows = advantage_at(samples, matches, minute).checkpoint(eager=True)
    train = rows.filter(F.col("radiant_win").isNotNull()).select(
        F.col(feature).cast("double").alias("x"), F.col("radiant_win").cast("double").alias("label")
    )
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).collect()[0]
    n, rate = stats["n"], stats["rate"]
    if n == 0 or rate in (0.0, 1.0):
        p = 0.5 if n == 0 else float(rate)
        return rows.select("match_id", feature, "radiant_win", F.lit(p).alias("win_probability"))
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", standardization=True, regParam=0.0, maxIter=50,
        lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0]),
    )
    fitted = lr.fit(assembler.transform(train))
    scored = fitted.transform(
        assembler.transform(rows.withColumn("x", F.col(feature).cast("double")).withColumn("label", F.lit(0.0)))
    )
    prob = vector_to_array("probability")[1]
    return scored.select("match_id", feature, "radiant_win", prob.alias("win_probability"))
