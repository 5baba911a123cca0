"""Build the feature table, excluding building identifiers and columns that leak the emissions target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from joulebook.features.derived import add_report_features
from joulebook.settings import FeatureSettings
from joulebook.sources.workspace import Workspace

FEATURE_TABLE = "feature_table"

# Columns that depend on the ENERGY STAR score, which is costly to obtain.
SCORE_COLUMNS = ("energy_star", "has_score", "has_energy_star", "age_energy_star")


def build_model_table(
    cleaned: DataFrame, keys: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Derive features from cleaned reports and return the key columns and selected features."""
    features = add_report_features(cleaned, settings)
    candidates = [name for name in features.columns if name not in keys]
    return features.select(*keys, *select_features(candidates, settings))


def select_features(columns: Sequence[str], settings: FeatureSettings) -> list[str]:
    """Filter columns by the drop list, the drop patterns and the allowlist, in that order."""
    dropped_columns = {
        *settings.dropped,
        *match_columns(columns, *settings.dropped_patterns),
    }
    if not settings.with_score:
        dropped_columns.update(SCORE_COLUMNS)
    return [
        name
        for name in settings.allowed or columns
        if name in columns and name not in dropped_columns
    ]


def match_columns(columns: Sequence[str], *patterns: str) -> list[str]:
    """Return the column names that contain any of the patterns as a case-sensitive substring."""
    return [name for name in columns if any(pattern in name for pattern in patterns)]


def publish_model_table(
    workspace: Workspace, table: DataFrame, settings: FeatureSettings, source: str
) -> DataFrame:
    """Publish the feature table, using a separate name for the variant without the ENERGY STAR score."""
    name = FEATURE_TABLE if settings.with_score else f"{FEATURE_TABLE}_without_score"
    return workspace.publish(name, table, source=source)
