"""Every two candidacies of a contest compared by how many voters prefer each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head_to_head(profiles: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Per ordered pair of a counted contest's candidacies, the rankings that prefer the first.

    A ranking prefers A to B if it lists A, unless it lists B earlier. So only the pairs that a
    ranking lists are counted: ``prefer(A, B) = lists(A) - lists(B before A)``. Unranked
    candidacies need no rows until the slate's pairs are formed, which is the size of the result.

    ``wins`` is true where more rankings prefer the first than the second.
    """
    # Each listed candidacy, once alone (NULL) and once with every later one.
    listed = profiles.select("ranking", "weight", F.posexplode("ranking").alias("place", "coie_id"))
    later = F.slice("ranking", F.col("place") + 2, F.size("ranking"))
    pairs = listed.select(
        "coie_id", "weight", F.explode(F.concat(F.array(F.lit(None).cast("long")), later)).alias("later_id")
    )
    counts = pairs.groupBy("coie_id", "later_id").agg(F.sum("weight").alias("n"))
    alone = counts.where(F.col("later_id").isNull()).select("coie_id", F.col("n").alias("n_listed"))
    ahead = counts.where(F.col("later_id").isNotNull())

    slate = candidacies.select(F.col("id").alias("coie_id"), "oie_id").join(
        profiles.select("oie_id").distinct(), "oie_id", "left_semi"
    )
    slate = slate.join(alone, "coie_id", "left").select("oie_id", "coie_id", F.coalesce("n_listed", F.lit(0)).alias("n_listed"))
    rivals = slate.select("oie_id", F.col("coie_id").alias("rival_coie_id"), F.col("n_listed").alias("rival_listed"))
    won = ahead.select("coie_id", F.col("later_id").alias("rival_coie_id"), F.col("n").alias("n_ahead"))
    lost = ahead.select(F.col("later_id").alias("coie_id"), F.col("coie_id").alias("rival_coie_id"), F.col("n").alias("n_behind"))
    both = (
        slate.join(rivals, "oie_id")
        .where(F.col("coie_id") != F.col("rival_coie_id"))
        .join(won, ["coie_id", "rival_coie_id"], "left")
        .join(lost, ["coie_id", "rival_coie_id"], "left")
    )
    prefer = F.col("n_listed") - F.coalesce("n_behind", F.lit(0))
    prefer_rival = F.col("rival_listed") - F.coalesce("n_ahead", F.lit(0))
    return both.select("oie_id", "coie_id", "rival_coie_id", prefer.alias("n_prefer"), (prefer > prefer_rival).alias("wins"))
