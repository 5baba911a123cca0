"""Tests for request validation, scoring, retraining and streaming table updates."""

import json
import math
import random
import shutil
from datetime import UTC, datetime
from pathlib import Path
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from joulebook.models import runs
from joulebook.models.linear import LinearModel
from joulebook.models.serving import (
    SERVING_MODEL,
    answer_requests,
    read_processed_ids_in_ranges,
    compact_responses,
    read_invalid_requests,
    read_prediction_log,
)
from joulebook.plans import serving
from joulebook.plans.ingestion import merge_file_versions_stream
from joulebook.sources.json_export import LOG_EXPORT
from joulebook.sources.workspace import Workspace
from joulebook.streaming.file_versions import (
    CURRENT_RECORDS_TABLE,
    compact_current_records,
    merge_deliveries,
    read_current_records,
)
from tests import plain
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_df,
    collect_rows,
    read_table_rows,
)

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
BASE_PAYLOAD = json.dumps(
    {
        "NumberofFloors": 3,
        "NumberofBuildings": 1,
        "Age": 40,
        "PrimaryPropertyType": "Clinic",
        "BuildingType": "",
        "Neighborhood": "\tdowntown ",
        "Latitude": 47.6,
        "Longitude": -122.3,
    }
)
# Synthetic payloads, most of them intentionally invalid.
TRAILING_FIELDS = [
    '"NumberofFloors": "4", "Age": true, "Has_Gas": 1.0, "Unknown": [{"a": 1, "a": 2}]',
    '"NumberofFloors": 2147483648, "NumberofBuildings": 1.5, "Age": 1e999',
    '"Has_Gas": null, "ENERGYSTARScore": null, "PropertyGFATotal": "big", "Neighborhood": 5',
    '"Latitude": [47.6], "ENERGYSTARScore": {}, "age": "ignored"',
    '"PropertyGFATotal": -1e-6, "PropertyGFAParking": 10, "Has_Parking": 2',
    '"PropertyGFATotal": 0.5, "PropertyGFAParking": 10',
    '"Age": " 3", "Latitude": "+47", "Longitude": "-1.223e2", "Has_Steam": "true"',
    '"Age": NaN',
]
EDGE_CASE_PAYLOADS = [f"{BASE_PAYLOAD[:-1]}, {fields}}}" for fields in TRAILING_FIELDS]
EDGE_CASE_PAYLOADS += [
    f" {BASE_PAYLOAD}\n",
    BASE_PAYLOAD + "x",
    BASE_PAYLOAD + "]",
    f"{BASE_PAYLOAD},{BASE_PAYLOAD}",
    f"[{BASE_PAYLOAD}]",
    BASE_PAYLOAD.replace('"', "'"),
]
EDGE_CASE_PAYLOADS += ["{}", "null", "7", "", None]


@pytest.fixture(scope="module")
def requests(small_dir):
    edge_cases = [
        {"request_id": -i, "received_at": NOON, "payload": payload}
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    return read_table_rows(small_dir, "scoring_requests") + edge_cases + edge_cases


@pytest.fixture(scope="module")
def data_dir(requests, tmp_path_factory):
    requests_dir = tmp_path_factory.mktemp("requests")
    append_table_file(requests_dir, "scoring_requests", requests)
    return str(requests_dir)


@pytest.fixture(scope="module")
def verdicts(requests):
    return {
        request["request_id"]: plain.parse_request(request["payload"])
        for request in requests
    }


@pytest.fixture(scope="module")
def retrained(spark, small_dir, tmp_path_factory):
    """Return a workspace with a serving model and that model's predictions on its training data."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("serving")))
    return (
        workspace,
        serving.retrain_from_files(spark, small_dir, workspace.root).toPandas(),
    )


def select_shared_features(pdf):
    """Add the features that are derived identically for training files and scoring requests."""
    return pdf.assign(
        is_downtown=(pdf.neighborhood.str.strip().str.upper() == "DOWNTOWN").astype(
            int
        ),
        distance_to_center=np.hypot(pdf.latitude - 47.6038, pdf.longitude + 122.3301),
        log_gfa=np.log(pdf.gfa_total.clip(lower=1)),
        surface_per_building=pdf.gfa_total / (pdf.n_buildings.clip(lower=1) + 1e-6),
        surface_per_floor=pdf.gfa_total / (pdf.n_floors.clip(lower=1) + 1e-6),
        parking_share=pdf.gfa_parking / (pdf.gfa_total + 1e-6).replace(0, np.nan),
        has_energy_star=pdf.energy_star.notna().astype(int),
    )


def assert_same_table(actual_df, expected_pdf):
    assert_same_rows(
        actual_df,
        expected_pdf[actual_df.columns].replace({np.nan: None}).to_dict("records"),
    )


def test_requests_are_validated_and_quarantined(spark, data_dir, verdicts, workspace):
    actual_df = serving.validate_requests(spark, data_dir, workspace.root).drop(
        "received_at"
    )
    errors_by_id = {request_id: errors for request_id, (_, errors) in verdicts.items()}
    assert_same_rows(
        actual_df,
        [
            {"request_id": request_id, "is_valid": not errors, "bad_fields": errors}
            for request_id, errors in errors_by_id.items()
        ],
    )
    assert (
        workspace.read("checked_requests")
        .where("request_id < 0 AND payload = '{}'")
        .count()
        == 1
    )


def test_request_features(spark, data_dir, verdicts):
    valid_pdf = pd.DataFrame(
        {"request_id": request_id, **fields}
        for request_id, (fields, errors) in verdicts.items()
        if not errors
    )
    valid_pdf["gfa_parking"] = valid_pdf.gfa_parking.fillna(0) * (
        valid_pdf.has_parking != 0
    )
    expected_pdf = select_shared_features(valid_pdf).assign(
        age_energy_star=valid_pdf.age * valid_pdf.energy_star
    )
    assert_same_table(serving.request_features(spark, data_dir), expected_pdf)


def test_retraining(spark, small_dir, retrained):
    records_pdf = pd.DataFrame(
        plain.current_records(read_table_rows(small_dir, "report_files"))
    )
    age = records_pdf.data_year - records_pdf.year_built
    expected_pdf = select_shared_features(records_pdf).assign(
        age=age,
        age_energy_star=age * records_pdf.energy_star.fillna(0),
        has_parking=(records_pdf.gfa_parking > 0).astype(int),
        has_gas=0,
        has_steam=0,
        actual_log=np.log1p(records_pdf.total_ghg.where(records_pdf.total_ghg >= 0)),
    )
    assert_same_table(serving.retrain_features(spark, small_dir), expected_pdf)

    scored_pdf = retrained[1].merge(records_pdf, on=["delivery_id", "record_no"])
    assert len(scored_pdf) == expected_pdf.actual_log.count()
    type_means = scored_pdf.groupby(
        "primary_property_type", dropna=False
    ).actual_log.transform("mean")
    assert (scored_pdf.actual_log - scored_pdf.predicted_log).abs().mean() <= 0.9 * (
        scored_pdf.actual_log - type_means
    ).abs().mean()


def test_failed_retraining_keeps_current_serving_model(
    spark, small_dir, retrained, tmp_path
):
    workspace = retrained[0]
    original_model_path = workspace.latest(SERVING_MODEL)
    (tmp_path / "a.csv").write_text(
        "BuildingType,DataYear,ENERGYSTARScore\nCampus,2016,50\n"
    )
    (tmp_path / "b.csv").write_text("Latitude,YearBuilt\n47.6,1990\n")
    with pytest.raises(
        ValueError, match="columns Longitude, Neighborhood, .*TotalGHGEmissions$"
    ):
        serving.retrain_from_files(
            spark, small_dir, workspace.root, csv_dir=str(tmp_path)
        )
    assert workspace.latest(SERVING_MODEL) == original_model_path


@pytest.mark.parametrize("job", [serving.score_requests, serving.score_request_stream])
def test_scoring_requires_a_model(spark, data_dir, workspace, job):
    with pytest.raises(FileNotFoundError, match="serving_model"):
        job(spark, data_dir, workspace.root)


def test_stream_scores_each_request_once_and_matches_batch_job(
    spark, data_dir, requests, verdicts, retrained, workspace, tmp_path
):
    batch_predictions = dict(
        serving.score_requests(spark, data_dir, retrained[0].root)
        .drop("received_at")
        .collect()
    )
    assert set(batch_predictions) == {
        request_id for request_id, (_, errors) in verdicts.items() if not errors
    }
    areas = {
        request_id: verdicts[request_id][0]["gfa_total"]
        for request_id in batch_predictions
    }
    area_prediction_pairs = [
        (max(area, 1), 1 + batch_predictions[request_id])
        for request_id, area in areas.items()
        if area is not None
    ]
    assert np.corrcoef(np.log(area_prediction_pairs).T)[0, 1] >= 0.3

    model = runs.load_model(retrained[0], SERVING_MODEL)
    input_dir = tmp_path / "arrivals"
    runs.save_model(workspace, SERVING_MODEL, model)
    append_table_file(input_dir, "scoring_requests", requests[::2])
    serving.score_request_stream(spark, str(input_dir), workspace.root)

    compact_responses(workspace)
    constant_model = LinearModel(
        np.zeros(len(model.stages[0].layout.names)), math.log1p(5)
    )
    runs.save_model(
        workspace, SERVING_MODEL, PipelineModel([model.stages[0], constant_model])
    )
    append_table_file(input_dir, "scoring_requests", requests)
    log_df = serving.score_request_stream(spark, str(input_dir), workspace.root).drop(
        "received_at"
    )

    first_run_ids = {request["request_id"] for request in requests[::2]}
    expected = [
        {
            "request_id": request_id,
            **verdicts[request_id][0],
            "predicted_co2": (
                batch_predictions[request_id] if request_id in first_run_ids else 5.0
            ),
        }
        for request_id in batch_predictions
    ]
    assert_same_rows(log_df, expected)
    assert read_invalid_requests(workspace).count() == len(verdicts) - len(
        batch_predictions
    )
    assert serving.prediction_metrics(
        spark, workspace.root
    ).first().total_predictions == len(batch_predictions)
    assert sorted(
        row.log_id for row in read_prediction_log(workspace).collect()
    ) == list(range(1, len(batch_predictions) + 1))


def test_late_request_is_logged_last_without_widening_processed_id_scan(
    spark, retrained, workspace
):
    def make_batch(request_ids, payload=BASE_PAYLOAD):
        rows = [
            {"request_id": request_id, "received_at": NOON, "payload": payload}
            for request_id in request_ids
        ]
        return make_df(spark, rows, "scoring_requests")

    model = runs.load_model(retrained[0], SERVING_MODEL)
    answer_requests(workspace, make_batch(range(10, 2_000)), model)
    assert (
        read_processed_ids_in_ranges(
            workspace, make_batch([5, *range(2_000, 2_100)])
        ).count()
        < 20
    )
    answer_requests(
        workspace, make_batch([5, 700], BASE_PAYLOAD.replace(": 3,", ": 77,")), model
    )
    latest = serving.recent_predictions(spark, workspace.root, entries=1).first()
    assert (latest.log_id, latest.n_floors) == (1_991, 77)


def test_log_export_is_lossless_and_extract_contains_latest_entries(
    spark, tiny_dir, workspace, tmp_path
):
    assert serving.export_prediction_log(spark, str(tmp_path), workspace.root).isEmpty()
    log_rows = read_table_rows(tiny_dir, "prediction_log")
    edge_case_fields = {
        "building_type": "",
        "neighborhood": ' "Café"\t\r\n',
        "energy_star": None,
    }
    edge_case_fields |= {"age": 0.1 + 0.2, "gfa_total": 5e-324}
    log_rows.append(
        log_rows[0]
        | edge_case_fields
        | {
            "log_id": 10**15,
            "logged_at": datetime(2024, 3, 10, 2, 7, 59, 12, tzinfo=UTC),
        }
    )
    append_table_file(tmp_path, "prediction_log", log_rows)
    latest_ids = sorted(row["log_id"] for row in log_rows)[-3:]
    expected = [
        row | {"is_latest": row["log_id"] in latest_ids}
        for row in read_table_rows(tmp_path, "prediction_log")
    ]
    assert_same_rows(
        serving.export_prediction_log(spark, str(tmp_path), workspace.root, entries=3),
        expected,
        0,
    )

    (extract_path,) = Path(workspace.latest(LOG_EXPORT), "latest").glob("*.json")
    entries = [json.loads(line) for line in extract_path.read_bytes().splitlines()]
    assert [entry["log_id"] for entry in entries] == latest_ids
    assert len(entries[-1]) == 17
    assert (
        entries[-1].items()
        >= {"ENERGYSTARScore": None, "timestamp": "2024-03-10T02:07:59.000012Z"}.items()
    )


def test_newer_file_versions_replace_older_ones_in_any_order(
    spark, small_dir, workspace, tmp_path
):
    deliveries = read_table_rows(small_dir, "report_files")
    random.Random(1).shuffle(deliveries)
    shutil.copy(f"{small_dir}/source_columns.parquet", tmp_path)
    for batch in (deliveries[::2], deliveries[1::2]):
        append_table_file(tmp_path, "report_files", batch)
        merged_df = merge_file_versions_stream(spark, str(tmp_path), workspace.root)
    assert_same_rows(merged_df, plain.current_records(deliveries))

    merge_deliveries(workspace, make_df(spark, deliveries[1::2], "report_files"))
    compact_current_records(workspace)
    assert_same_rows(read_current_records(workspace), plain.current_records(deliveries))
    assert all(
        workspace.latest(CURRENT_RECORDS_TABLE) in path
        for path in read_current_records(workspace).inputFiles()
    )


def test_streaming_metrics_resume_after_restart(spark, tiny_dir, workspace, tmp_path):
    log_rows = read_table_rows(tiny_dir, "prediction_log")
    (tmp_path / "prediction_log.parquet").mkdir()
    assert tuple(
        serving.prediction_metrics_stream(spark, str(tmp_path), workspace.root).first()
    ) == (0, None)
    for batch in (log_rows[:30], log_rows[30:]):
        append_table_file(tmp_path, "prediction_log", batch)
        metrics_df = serving.prediction_metrics_stream(
            spark, str(tmp_path), workspace.root
        )
    mean = fmean(row["predicted_co2"] for row in log_rows)
    assert_same_rows(
        metrics_df, [{"total_predictions": len(log_rows), "average_co2": mean}]
    )


def test_recent_predictions_are_shown_in_utc(spark, tmp_path):
    assert serving.recent_predictions(spark, str(tmp_path)).isEmpty()
    entry = {
        "logged_at": datetime(2024, 3, 10, 2, 7, 59, tzinfo=UTC),
        "n_floors": 2,
        "n_buildings": 1,
    }
    append_table_file(
        tmp_path,
        "prediction_log",
        [{**entry, "log_id": log_id, "predicted_co2": 2.675} for log_id in (5, 9, 7)],
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        actual = collect_rows(
            serving.recent_predictions(spark, str(tmp_path), entries=2)
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(row.values()) for row in actual] == [
        (7, 1, "10/03/2024 02:07", 1, 2, 0, 2.67),
        (9, 2, "10/03/2024 02:07", 1, 2, 0, 2.67),
    ]
