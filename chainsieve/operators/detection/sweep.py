"""Parameter sweep over contamination rates for a fixed set of anomaly scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.detection.quantiles import exact_quantiles, inlier_fraction
from chainsieve.operators.joins import lookup_join
from chainsieve.operators.screening.membership import Watchlist
from chainsieve.operators.transactions import explode_legs
from chainsieve.sources.scratch import Measured, materialize


def sweep_contamination(
    scores: Measured,
    transactions: DataFrame,
    watchlist: Watchlist,
    per_mille_rates: Sequence[int],
) -> DataFrame:
    """Compute the threshold and outlier counts for each chain and contamination rate.

    Counts cover flagged addresses, those also on the watchlist, and transactions involving a flagged address.
    A transaction counts when the higher of its parties' scores exceeds the threshold, so a single join against
    the addresses flagged at the highest rate covers all rates.
    """
    fractions = [
        inlier_fraction(per_mille / 1000) for per_mille in sorted(set(per_mille_rates))
    ]
    quantiles = exact_quantiles(scores, "chain", "score", fractions)
    per_mille_sql = "int(round(1000 * (1 - fraction))) AS per_mille"
    thresholds = materialize(
        quantiles.selectExpr("chain", per_mille_sql, "quantile AS threshold")
    )

    scored = scores.df.select("chain", "user_address", "score")
    min_thresholds = thresholds.where(F.col("per_mille") == max(per_mille_rates))
    flagged = materialize(
        lookup_join(scored, min_thresholds, ["chain"])
        .where("score > threshold")
        .select(scored.columns)
    )
    transaction_scores = (
        lookup_join(
            explode_legs(transactions, "chain", "_id"),
            flagged,
            ["chain", "user_address"],
        )
        .groupBy("chain", "_id")
        .agg(F.max("score").alias("score"))
    )

    address_scores = watchlist.mark(scored, {"is_listed": "user_address"})
    combined_scores = address_scores.selectExpr(
        "chain", "score", "true AS is_address", "is_listed"
    ).union(
        transaction_scores.selectExpr(
            "chain", "score", "false AS is_address", "false AS is_listed"
        )
    )
    return (
        lookup_join(combined_scores, thresholds, ["chain"])
        .groupBy("chain", "per_mille")
        .agg(
            F.expr("count_if(is_address) AS addresses"),
            F.expr("max(threshold) AS threshold"),
            F.expr("count_if(is_address AND score > threshold) AS flagged"),
            F.expr("count_if(is_listed AND score > threshold) AS also_listed"),
            F.expr(
                "count_if(NOT is_address AND score > threshold) AS touched_transactions"
            ),
        )
    )
