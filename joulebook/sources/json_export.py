"""Export the prediction log as JSON Lines with the service's field names, and read it back losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from joulebook.schema import TABLE_SCHEMAS
from joulebook.sources.requests import REQUEST_FIELDS
from joulebook.sources.workspace import Workspace

LOG_EXPORT = "prediction_log_json"

_SERVICE_FIELD_NAMES = {
    "log_id": "log_id",
    "logged_at": "timestamp",
    **{field.column: field.key for field in REQUEST_FIELDS},
    "predicted_co2": "predicted_CO2",
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": False,
}


def export_log(workspace: Workspace, prediction_log: DataFrame, n_latest: int) -> None:
    """Publish the full log as ``entries``, and the last ``n_latest`` rows as ``latest`` in one file in ascending id order."""
    entries = prediction_log.select(*_SERVICE_FIELD_NAMES).toDF(
        *_SERVICE_FIELD_NAMES.values()
    )
    latest_entries = (
        entries.sort("log_id", ascending=False)
        .limit(n_latest)
        .coalesce(1)
        .sortWithinPartitions("log_id")
    )
    with workspace.new_version(LOG_EXPORT, n_latest=n_latest) as version:
        for subfolder, df in {"entries": entries, "latest": latest_entries}.items():
            df.write.options(**_JSON_OPTIONS).json(f"{version.path}/{subfolder}")


def read_log_export(workspace: Workspace, subfolder: str = "entries") -> DataFrame:
    """Read a subfolder of the latest export and restore the prediction log's column names."""
    log_schema = StructType.fromDDL(TABLE_SCHEMAS["prediction_log"])
    export_schema = StructType(
        [
            StructField(_SERVICE_FIELD_NAMES[field.name], field.dataType)
            for field in log_schema
        ]
    )
    reader = workspace.spark.read.schema(export_schema).options(
        mode="FAILFAST", **_JSON_OPTIONS
    )
    return reader.json(f"{workspace.latest(LOG_EXPORT)}/{subfolder}").toDF(
        *log_schema.names
    )
