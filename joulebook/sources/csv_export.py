"""Write fully quoted CSV exports and read them back losslessly."""

import json

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StructType

from joulebook.functions.digests import fingerprint
from joulebook.functions.sql import is_in, quoted
from joulebook.operators.reshape import derive_columns, aliased_columns
from joulebook.schema import NULL_TOKENS
from joulebook.sources.history import record_output
from joulebook.sources.workspace import Workspace

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(workspace: Workspace, name: str, df: DataFrame) -> None:
    """Publish a DataFrame as a directory of CSV files and record it in the load history."""
    observation = Observation()
    metrics = aliased_columns(
        {"rows": "count(1)", "fingerprint": fingerprint(df.columns)}
    )
    with workspace.new_version(
        name, columns=len(df.columns), schema=df.schema.json()
    ) as version:
        df.observe(observation, *metrics).write.csv(
            version.path, quoteAll=True, **_CSV_OPTIONS
        )
        version.metadata.update(observation.get)
    record_output(workspace, name)


def read_export(workspace: Workspace, name: str) -> DataFrame:
    """Read the latest export with its saved schema, converting ``NULL_TOKENS`` strings to null."""
    schema = StructType.fromJson(json.loads(workspace.metadata(name)["schema"]))
    df = workspace.spark.read.csv(
        workspace.latest(name), schema, multiLine=True, **_CSV_OPTIONS
    )
    string_columns = {
        column: quoted(column) for column, dtype in df.dtypes if dtype == "string"
    }
    return derive_columns(
        df,
        {
            column: f"if({is_in(expr, NULL_TOKENS)}, NULL, {expr})"
            for column, expr in string_columns.items()
        },
    )
