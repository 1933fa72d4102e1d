"""Team strength from match results."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import sequence_number


def rated_matches(matches: DataFrame) -> DataFrame:
    """Matches with a known winner and two different teams."""
    known = "radiant_win IS NOT NULL AND radiant_team_id <> dire_team_id"
    return matches.filter(known).select("radiant_team_id", "dire_team_id", "radiant_win")


def team_ratings(matches: DataFrame) -> DataFrame:
    """Every team's games, wins and strength, and how much the radiant side helps.

    With a rating ``r`` for each team and one advantage ``e`` of the radiant side, radiant wins with
    chance ``1 / (1 + exp(-(e + r_radiant - r_dire)))``. The ratings make the results most likely
    after half the sum of all squares (``e`` included) is taken off, which keeps teams
    that never lost finite. This is a logistic regression with one column per team, so only
    its coefficients, one per team, are held in one place. ``strength`` is ``exp(r)`` and ``radiant_edge``
    ``exp(e)``. Without a rated match there are no rows.
    """
    games = rated_matches(matches)
    teams = games.select(
        F.explode(
            F.array(
                F.struct(F.col("radiant_team_id").alias("team_id"), F.col("radiant_win").alias("won")),
                F.struct(F.col("dire_team_id").alias("team_id"), (~F.col("radiant_win")).alias("won")),
            )
        ).alias("t")
    )
    teams = teams.groupBy("t.team_id").agg(F.count(F.lit(1)).alias("games"), F.count_if("t.won").alias("wins"))
    teams = sequence_number(teams, [F.col("team_id")], "place")
    n = teams.count()
    if n == 0:
        return teams.select("team_id", "games", "wins", F.lit(1.0).alias("strength"), F.lit(1.0).alias("radiant_edge"))

    @F.udf(VectorUDT())
    def sides(radiant, dire, sign):
        return Vectors.sparse(n + 1, {0: sign, radiant: sign, dire: -sign})

    results = games.groupBy("radiant_team_id", "dire_team_id", "radiant_win").agg(F.count(F.lit(1)).alias("weight"))
    for team in ("radiant", "dire"):
        results = results.join(teams.select(F.col("team_id").alias(f"{team}_team_id"), F.col("place").alias(team)), f"{team}_team_id")
    # A result seen from the other side says the same. With both, no column is constant, which the solver would leave out.
    both = results.withColumn("sign", F.explode(F.array(F.lit(1.0), F.lit(-1.0))))
    label = (F.col("radiant_win") == (F.col("sign") > 0)).cast("double")
    rows = both.select(sides("radiant", "dire", "sign").alias("features"), label.alias("label"), (F.col("weight") / 2).alias("weight"))
    total = teams.agg(F.sum("games")).first()[0] / 2
    # The solver divides the likelihood by the number of matches, so the penalty is divided by it too.
    solver = LogisticRegression(
        fitIntercept=False, standardization=False, regParam=1 / total, elasticNetParam=0.0, weightCol="weight", maxIter=1000, tol=1e-15
    )
    found = solver.fit(rows).coefficients.toArray()
    ratings = teams.sparkSession.createDataFrame([(i, float(r)) for i, r in enumerate(found)][1:], "place int, rating double")
    return teams.join(ratings, "place").select(
        "team_id", "games", "wins", F.exp("rating").alias("strength"), F.exp(F.lit(float(found[0]))).alias("radiant_edge")
    )
