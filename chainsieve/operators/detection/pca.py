"""Correlations and principal components of standardised features, computed for all groups in one pass.

Both are derived from each group's covariance matrix. Tasks compute partial sums over their batches, so only
those small matrices are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chainsieve.operators.detection.models import (
    Model,
    fit_models,
    to_matrix,
    split_groups,
    to_table,
)
from chainsieve.operators.detection.scaling import (
    feature_name,
    fit_scaling,
    standardize,
)
from chainsieve.operators.joins import lookup_join
from chainsieve.schemas import DOUBLE, DOUBLES, INT, LONG, make_schema
from chainsieve.sources.scratch import materialize

NUM_COMPONENTS = 2

# Explained variance ratios below the first tolerance are rounding noise. Loadings whose magnitudes are within
# the second are treated as tied.
ZERO_VARIANCE_TOLERANCE = 1e-13
LOADING_TIE_TOLERANCE = 1e-9


def mean_products(z_scores: DataFrame, by: str) -> DataFrame:
    """Compute the mean z-score ``product`` for each group and pair of feature indices ``first <= second``."""
    schema = make_schema(
        z_scores.select(by).schema, first=INT, second=INT, total=DOUBLE, rows=LONG
    )
    arrow_schema = to_arrow_schema(schema)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, group in split_groups(batch, by):
                points = to_matrix(group)
                first, second = np.triu_indices(points.shape[1])
                columns = {
                    by: pa.repeat(key, len(first)),
                    "first": first,
                    "second": second,
                    "total": (points.T @ points)[first, second],
                    "rows": np.full(len(first), len(points)),
                }
                yield from to_table(columns, arrow_schema).to_batches()

    partial_sums = z_scores.select(by, "vector").mapInArrow(sum_products, schema)
    return partial_sums.groupBy(by, "first", "second").agg(
        F.expr("sum(total) / sum(rows) AS product")
    )


def correlations(vectors: DataFrame, by: str = "chain") -> DataFrame:
    """Compute the Pearson correlation for each pair of distinct features; null if either is constant in the group."""
    scaling = materialize(fit_scaling(vectors, by))
    pairs = mean_products(standardize(vectors, by, scaling), by).where("first < second")
    return pairs.join(scaling.joinable, by).select(
        by,
        feature_name("first").alias("feature_a"),
        feature_name("second").alias("feature_b"),
        F.when(
            F.expr("deviations[first] > 0 AND deviations[second] > 0"),
            F.expr("greatest(-1, least(1, product))"),
        ).alias("correlation"),
    )


def _leading_components(products: pa.Table) -> Model:
    first, second, product = (
        products[name].to_numpy() for name in ("first", "second", "product")
    )
    covariance = np.zeros((first.max() + 1,) * 2)
    covariance[first, second] = covariance[second, first] = product
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variance_ratios = eigenvalues[::-1][:NUM_COMPONENTS] / (np.trace(covariance) or 1.0)
    loadings = eigenvectors.T[::-1][:NUM_COMPONENTS]
    max_idx = np.argmax(
        np.abs(loadings)
        >= np.abs(loadings).max(axis=1, keepdims=True) - LOADING_TIE_TOLERANCE,
        axis=1,
    )
    signs = np.sign(loadings[np.arange(NUM_COMPONENTS), max_idx])
    has_variance = variance_ratios > ZERO_VARIANCE_TOLERANCE
    return {
        "loadings": np.where(has_variance[:, None], loadings * signs[:, None], 0.0),
        "variance_ratios": np.where(has_variance, variance_ratios, 0.0),
    }


def principal_components(z_scores: DataFrame, by: str = "chain") -> DataFrame:
    """Return the concatenated ``loadings`` and the ``variance_ratios`` of each group's top two components.

    Signs are normalised so that each component's largest loading is positive. Zero-variance components are all zeros.
    """
    model_schema = make_schema(loadings=DOUBLES, variance_ratios=DOUBLES)
    return fit_models(
        mean_products(z_scores, by), by, _leading_components, model_schema
    )


def component_loadings(components: DataFrame, by: str = "chain") -> DataFrame:
    """Explode the output of `principal_components` into one row per component (1-based) and feature."""
    num_features_sql = f"(size(loadings) div {NUM_COMPONENTS})"
    return components.select(
        "*", F.posexplode("loadings").alias("position", "loading")
    ).select(
        by,
        F.expr(f"int(position div {num_features_sql}) + 1 AS component"),
        feature_name(f"int(position % {num_features_sql})").alias("feature"),
        "loading",
        F.expr(f"variance_ratios[position div {num_features_sql}] AS variance_ratio"),
    )


def pca_project(z_scores: DataFrame, by: str = "chain") -> DataFrame:
    """Project each row onto its group's top two principal components, adding ``pc1`` and ``pc2``."""
    projections = {
        f"pc{component + 1}": F.expr(
            f"aggregate(transform(vector, (z, i) -> z * loadings[{component} * size(vector) + i]), 0D, (a, b) -> a + b)"
        )
        for component in range(NUM_COMPONENTS)
    }
    components = materialize(principal_components(z_scores, by)).select(by, "loadings")
    return (
        lookup_join(z_scores, components, [by])
        .withColumns(projections)
        .drop("loadings")
    )
