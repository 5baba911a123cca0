"""Tests for the address audit on synthetic reports with a skewed address distribution."""

from joulebook.cleaning import duplicates
from tests.support import assert_same_rows, collect_rows


def test_partitions_scale_with_report_count_and_counts_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "TASK_REPORTS", 1_000, raising=False)
    monkeypatch.setattr(duplicates, "CROWDED_REPORTS", 2_000, raising=False)
    reports = spark.range(12_000).selectExpr(
        "if(id < 2000, nullif(string(id DIV 7), '3'), 'crowded') AS address",
        "if(id < 2000, nullif(int(id % 2), 0), NULL) AS data_year",
        "id % 5000 DIV 3 AS building_id",
        "array(0D, double('-0.0'), NULL, 5D, double('nan'))[pmod(hash(id), 5)] AS gfa_total",
        "nullif(string(id % 3), '0') AS primary_property_type",
        "nullif(double(id % 11), 2D) AS total_ghg",
    )
    reference_sql = """
        SELECT address, data_year, count(1) AS n_reports, count(DISTINCT building_id) AS n_building_ids,
               count(DISTINCT gfa_total) AS n_areas, count(DISTINCT primary_property_type) AS n_types,
               stddev_samp(total_ghg) AS ghg_std, n_areas = 1 AND n_types = 1 AS suspect
        FROM {reports} WHERE address IS NOT NULL GROUP BY address, data_year
    """
    result = duplicates.audit_addresses(reports)
    assert_same_rows(
        result,
        collect_rows(spark.sql(reference_sql, reports=reports).where("n_reports > 1")),
    )
    assert result.rdd.getNumPartitions() >= 12
