"""Feature vector assembly and per-group standardisation.

MLlib's StandardScaler fits one group at a time and uses the sample standard deviation. This module uses the
population standard deviation and fits any number of groups at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import DOUBLES, FEATURES, LONG, make_schema
from chainsieve.sources.scratch import Measured, materialize

SCALING_SCHEMA = make_schema(addresses=LONG, means=DOUBLES, deviations=DOUBLES)

# A standard deviation this small relative to the mean is rounding noise, so the feature is treated as constant.
CONSTANT_FEATURE_TOLERANCE = 1e-14


def feature_name(index_sql: str) -> Column:
    """Return the feature name at the 0-based index given by a SQL expression, or null if it is out of range."""
    return F.expr(f"get(array{FEATURES}, {index_sql})")


def feature_vector(columns: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return F.expr(f"CAST(array({', '.join(columns)}) AS array<double>)")


def build_feature_vectors(
    features: DataFrame, by: str = "chain", columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``by``, ``user_address`` and the feature ``vector`` for each non-null address."""
    return features.where("user_address IS NOT NULL").select(
        by, "user_address", feature_vector(columns).alias("vector")
    )


def fit_scaling(vectors: DataFrame, by: str = "chain") -> DataFrame:
    """Compute each group's row count, feature means and standard deviations (0 for constant features)."""
    values = vectors.select(by, F.posexplode("vector").alias("position", "x"))

    def overflow_safe_agg(agg_name: str) -> str:
        rescaled_sql = f"{agg_name}(x * pow(2, -600)) * pow(2, 600)"
        return f"if(abs({agg_name}(x)) < double('inf'), {agg_name}(x), {rescaled_sql})"

    moments = values.groupBy(by, "position").agg(
        F.expr("count(*) AS addresses"),
        F.expr(f"{overflow_safe_agg('avg')} AS mean"),
        F.expr(
            f"if(min(x) = max(x), 0, {overflow_safe_agg('stddev_pop')}) AS deviation"
        ),
    )
    stddev_sql = f"if(deviation > abs(mean) * {CONSTANT_FEATURE_TOLERANCE}, deviation, 0) AS deviation"
    collected = moments.groupBy(by).agg(
        F.expr("max(addresses) AS addresses"),
        F.expr(
            f"sort_array(collect_list(struct(position, mean, {stddev_sql}))) AS moments"
        ),
    )
    return collected.selectExpr(
        by, "addresses", "moments.mean AS means", "moments.deviation AS deviations"
    )


def standardize(
    vectors: DataFrame, by: str = "chain", scaling: Measured | None = None
) -> DataFrame:
    """Replace ``vector`` with z-scores, keep the original as ``unscaled``, and add the group size as ``addresses``."""
    scaling = scaling or materialize(fit_scaling(vectors, by))
    z_scores_sql = "transform(vector, (x, i) -> if(deviations[i] > 0, (x - means[i]) / deviations[i], 0))"
    joined = lookup_join(vectors.drop("addresses"), scaling, [by])
    return joined.withColumns(
        {"unscaled": F.col("vector"), "vector": F.expr(z_scores_sql)}
    ).drop("means", "deviations")
