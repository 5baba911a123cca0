"""Jobs that refresh the dashboard's tables from the published cleaned table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from joulebook.analysis import dashboard
from joulebook.operators.staging import run_concurrently
from joulebook.plans.cleaning import read_cleaned_reports
from joulebook.settings import DEFAULTS
from joulebook.sources.workspace import Workspace

CardBuilder = Callable[[DataFrame], DataFrame]


def dashboard_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the headline figures for every filter choice, and the lists to choose from."""
    return _refresh_cards(
        spark, data_dir, out_dir, dashboard.headline_figures, dashboard.filter_options
    )


def dashboard_filter_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish only the lists of construction years and property types to choose from."""
    return _refresh_cards(spark, data_dir, out_dir, dashboard.filter_options)


def dashboard_top_neighborhoods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the 15 neighbourhoods with the highest emissions for every filter choice."""
    return _refresh_cards(spark, data_dir, out_dir, dashboard.top_neighborhoods)


def dashboard_type_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the shares of the five largest property types for every filter choice."""
    return _refresh_cards(spark, data_dir, out_dir, dashboard.type_shares)


def dashboard_decade_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish electricity and gas use by decade of construction for every filter choice."""
    return _refresh_cards(spark, data_dir, out_dir, dashboard.decade_mix)


def dashboard_heat_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the heat map of emissions for every filter choice."""
    return _refresh_cards(spark, data_dir, out_dir, dashboard.heat_cells)


def dashboard_scatter_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the 200 points of the energy against emissions chart for every filter choice."""
    return _refresh_cards(spark, data_dir, out_dir, dashboard.scatter_points)


def _refresh_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None, *cards: CardBuilder
) -> DataFrame:
    """Publish cards under their own names and return the first."""
    workspace = Workspace(spark, out_dir)
    rows = dashboard.prepare_dashboard_rows(
        read_cleaned_reports(workspace, data_dir, DEFAULTS)
    )

    def publish(card: CardBuilder) -> DataFrame:
        return workspace.publish(f"dashboard/{card.__name__}", card(rows))

    return run_concurrently(spark, [partial(publish, card) for card in cards])[0]
