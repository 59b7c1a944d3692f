"""Outlier detector with per-group scaling, isolation forest and threshold, fitted once and reusable on new data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainsieve.operators.detection.forest import (
    ForestSettings,
    fit_forests,
    score_vectors,
)
from chainsieve.operators.detection.quantiles import (
    CONTAMINATION,
    label_outliers,
    thresholds,
)
from chainsieve.operators.detection.scaling import SCALING_SCHEMA
from chainsieve.sources.scratch import Measured, materialize


@dataclass(frozen=True)
class Detector:
    """A fitted isolation forest and score threshold for each value of the grouping column ``by``."""

    by: str
    forests: Measured
    thresholds: Measured

    @property
    def scaling(self) -> Measured:
        """The feature means and standard deviations of the forests' training data."""
        return self.forests.select(self.by, *SCALING_SCHEMA.names)

    def label(self, scores: DataFrame) -> DataFrame:
        """Add ``threshold`` and ``label`` to scored rows."""
        return label_outliers(scores, self.thresholds, self.by, "score")

    def judge(self, vectors: DataFrame | Measured) -> DataFrame:
        """Add ``score``, ``threshold`` and ``label`` to unscaled feature vectors; null for unknown groups."""
        return self.label(score_vectors(vectors, self.forests, self.by))


@dataclass(frozen=True)
class DetectionResult:
    """A fitted detector and the scores of its training rows."""

    detector: Detector
    scores: Measured

    @property
    def labelled(self) -> DataFrame:
        """The training rows with ``addresses``, ``score``, ``threshold`` and ``label``."""
        return self.detector.label(self.scores.df)

    @property
    def outliers(self) -> DataFrame:
        """The labelled rows that score above their group's threshold."""
        return self.labelled.where("score > threshold")


def forest_scores(
    vectors: Measured, by: str = "chain", settings: ForestSettings = ForestSettings()
) -> Measured:
    """Materialize the same per-address ``score`` as `detect`, for callers that set their own thresholds."""
    scores = score_vectors(vectors, fit_forests(vectors.df, by, settings), by)
    return materialize(scores.select(by, "user_address", "score"))


def detect(
    vectors: Measured,
    by: str = "chain",
    contamination: float = CONTAMINATION,
    settings: ForestSettings = ForestSettings(),
) -> DetectionResult:
    """Fit a detector that flags the top ``contamination`` fraction of each group's vectors by anomaly score."""
    forests = fit_forests(vectors.df, by, settings)
    scores = materialize(score_vectors(vectors, forests, by))
    return DetectionResult(
        Detector(by, forests, thresholds(scores, by, "score", contamination)), scores
    )
