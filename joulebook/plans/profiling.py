"""Jobs that profile the columns of the building reports."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from joulebook.analysis import profiles, shapes
from joulebook.functions.sql import capitalize, is_in
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, melt
from joulebook.operators.staging import materialize_summary
from joulebook.schema import EMISSIONS, PROPERTY_TYPE, source_column_names
from joulebook.sources.tables import (
    read_reports,
    read_reports_repartitioned,
    read_table,
)
from joulebook.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_MEASURE_REPORTS = {
    "energy_measures": (
        "steam_kbtu",
        "elec_kwh",
        "elec_kbtu",
        "gas_therms",
        "gas_kbtu",
        "site_energy",
        "site_energy_wn",
        "site_eui",
        "site_eui_wn",
        "source_eui",
        "source_eui_wn",
    ),
    "physical_measures": (
        "n_buildings",
        "n_floors",
        "gfa_total",
        "gfa_parking",
        "gfa_building",
    ),
}


def preview_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten columns: head, tail, a random sample and the row count."""
    reports_df = read_reports(spark, data_dir).select(
        "report_id", *source_column_names()[:10]
    )
    return profiles.preview(reports_df, "report_id")


def data_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each source column's description, null percentage, range and most frequent values."""
    workspace = Workspace(spark, out_dir)
    reports_df = read_reports_repartitioned(spark, data_dir, out_dir).select(
        *source_column_names()
    )
    metadata_df = read_table(spark, data_dir, "source_columns")
    metadata_df = materialize_summary(
        derive_columns(
            metadata_df, {"description": "if(description != '', description, 'N/A')"}
        )
    )
    dictionary_df = lookup_join(
        profiles.profile_columns(reports_df), metadata_df, ["column_name"]
    ).select(
        "column_no",
        "column_name",
        "top_rank",
        "header_name",
        "portal_type",
        "description",
        "n_null",
        "null_pct",
        *(
            f"{stat}_{value_type}"
            for value_type in ("number", "text")
            for stat in ("min", "max", "top")
        ),
        "top_count",
    )
    dictionary_df = materialize_summary(dictionary_df)
    type_counts = profiles.count_columns_by_type(reports_df)
    logger.info("Columns per data type: %s", type_counts)
    order_by = ["column_no", "top_rank"]
    workspace.publish_report(
        "reports/data_dictionary", dictionary_df, order_by, columns_per_type=type_counts
    )
    return dictionary_df.drop("column_no")


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the source columns as binary, numeric or categorical features."""
    return profiles.infer_column_roles(
        read_reports_repartitioned(spark, data_dir).select(*source_column_names())
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify ID, categorical and constant columns."""
    return profiles.estimate_distinct(
        read_reports_repartitioned(spark, data_dir).select(*source_column_names())
    )


def describe_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for all numeric measures and publish the energy and physical ones."""
    workspace = Workspace(spark, out_dir)
    reports_df = read_reports_repartitioned(spark, data_dir, out_dir)
    summary_df = materialize_summary(
        profiles.describe(reports_df, source_column_names("int", "double"))
    )
    for name, measures in _MEASURE_REPORTS.items():
        subset_df = materialize_summary(summary_df.where(is_in("variable", measures)))
        workspace.publish_report(f"reports/{name}", subset_df, ["variable"])
    return summary_df


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each measure, plus one for emissions below 700 tons."""
    value_exprs = {name: name for name in source_column_names("double")}
    value_exprs["year_built"] = "double(year_built)"
    value_exprs["total_ghg_below_700"] = "if(total_ghg < 700, total_ghg, NULL)"
    n_bins = dict.fromkeys(value_exprs, 50) | {
        EMISSIONS: 80,
        "total_ghg_below_700": 80,
        "year_built": 30,
    }
    return shapes.histograms(read_reports(spark, data_dir), value_exprs, n_bins)


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for emissions, ENERGY STAR score, and energy and physical measures."""
    measures = [EMISSIONS, "energy_star", *chain(*_MEASURE_REPORTS.values())]
    long_df = melt(
        read_reports_repartitioned(spark, data_dir), {name: name for name in measures}
    )
    return shapes.box_figures(long_df, ["variable"], "value")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least frequent labels of each categorical column, with their shares."""
    raw_columns = ("building_type", PROPERTY_TYPE, "use_types", "largest_use_type")
    label_exprs = {name: name for name in raw_columns} | {
        "neighborhood": capitalize("neighborhood")
    }
    return profiles.label_frequencies(read_reports(spark, data_dir), label_exprs)


def use_type_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies in property types and use types, as input for word clouds."""
    return profiles.word_frequencies(
        read_reports(spark, data_dir), [PROPERTY_TYPE, "use_types"]
    )
