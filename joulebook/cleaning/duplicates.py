"""Detection of duplicate reports and of addresses shared by multiple reports."""

from pyspark.sql import DataFrame

from joulebook.functions.aggregates import sample_std
from joulebook.functions.digests import row_digest
from joulebook.functions.sql import to_select_exprs
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import materialize_summary, stage, compute_num_tasks

TASK_REPORTS = 250_000
CROWDED_REPORTS = 50_000

_PROBE_FRACTION = 0.002
_ID_COLUMNS = ("report_id", "building_id")


def find_duplicates(reports: DataFrame) -> DataFrame:
    """Return reports that duplicate an earlier report in every column except the two IDs.

    ``kind`` is 'exact' if an earlier copy has the same building ID, else 'other_id'. The wide
    table is scanned once; later stages compare 128-bit row digests. Groups are aggregated and
    joined back, so a large group of duplicates is never shuffled into a single task.
    """
    digest = row_digest([name for name in reports.columns if name not in _ID_COLUMNS])
    hashed = stage(reports.selectExpr(*_ID_COLUMNS, *to_select_exprs(digest)))
    groups = summarize(
        hashed, [*digest], {"original_id": "min(report_id)", "group_size": "count(1)"}
    )
    group_members = lookup_join(
        hashed, stage(groups.where("group_size > 1")), [*digest], "inner"
    )

    join_keys = ["original_id", "building_id"]
    first_reports = stage(
        summarize(group_members, join_keys, {"first_of_building": "min(report_id)"})
    )
    return lookup_join(
        group_members.where("report_id > original_id"), first_reports, join_keys
    ).selectExpr(
        *_ID_COLUMNS,
        "original_id",
        "group_size",
        "if(report_id > first_of_building, 'exact', 'other_id') AS kind",
    )


def audit_addresses(reports: DataFrame) -> DataFrame:
    """Summarize addresses with multiple reports in a year and flag suspected duplicate filings.

    An address is suspect if its reports have one distinct floor area and one property type. Reports are
    shuffled once, with the partition count based on the row count. Only skewed keys use a distributed
    ``count(DISTINCT)``. Skew is detected by sampling, but both aggregation paths are exact.
    """
    keys = ["address", "data_year"]
    # Adding zero normalises -0.0 to 0.0 so they count as one value.
    distinct_columns = {
        "n_building_ids": "building_id",
        "n_areas": "gfa_total + 0D",
        "n_types": "primary_property_type",
    }
    rows = reports.where("address IS NOT NULL").selectExpr(
        *keys, *to_select_exprs(distinct_columns), "total_ghg"
    )
    sample_counts = rows.sample(_PROBE_FRACTION, seed=0).groupBy(*keys).count()
    skewed_keys = materialize_summary(
        sample_counts.where(f"count > {CROWDED_REPORTS * _PROBE_FRACTION}").select(
            *keys
        )
    )

    def aggregate(df: DataFrame, count_template: str) -> DataFrame:
        counts = {name: count_template.format(name) for name in distinct_columns}
        return summarize(
            df,
            keys,
            {"n_reports": "count(1)", **counts, "ghg_std": sample_std("total_ghg")},
        )

    num_partitions = compute_num_tasks(
        reports.sparkSession, reports.count(), TASK_REPORTS
    )
    non_skewed = lookup_join(rows, skewed_keys, keys, "anti").repartition(
        num_partitions, *keys
    )
    addresses = aggregate(non_skewed, "bigint(size(array_distinct(collect_list({}))))")
    if not skewed_keys.isEmpty():
        addresses = addresses.unionByName(
            aggregate(
                lookup_join(rows, skewed_keys, keys, "semi"), "count(DISTINCT {})"
            )
        )
    return derive_columns(
        addresses.where("n_reports > 1"), {"suspect": "n_areas = 1 AND n_types = 1"}
    )
