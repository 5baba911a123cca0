"""Parse JSON scoring requests and validate them against the request schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from joulebook.functions.sql import finite_or_null, literal
from joulebook.operators.reshape import derive_columns, expand


class RequestField(NamedTuple):
    """A field in the request schema. ``presence`` is 'required', 'optional' or 'zero_if_absent'."""

    key: str
    column: str
    data_type: str
    presence: str = "required"


# Request fields, in the prediction log's column order.
REQUEST_FIELDS = (
    RequestField("NumberofFloors", "n_floors", "int"),
    RequestField("NumberofBuildings", "n_buildings", "int"),
    RequestField("Age", "age", "double"),
    RequestField("ENERGYSTARScore", "energy_star", "double", "optional"),
    RequestField("PrimaryPropertyType", "primary_property_type", "string"),
    RequestField("BuildingType", "building_type", "string"),
    RequestField("Neighborhood", "neighborhood", "string"),
    RequestField("Latitude", "latitude", "double"),
    RequestField("Longitude", "longitude", "double"),
    RequestField("Has_Parking", "has_parking", "int", "zero_if_absent"),
    RequestField("Has_Gas", "has_gas", "int", "zero_if_absent"),
    RequestField("Has_Steam", "has_steam", "int", "zero_if_absent"),
    RequestField("PropertyGFATotal", "gfa_total", "double", "optional"),
    RequestField("PropertyGFAParking", "gfa_parking", "double", "optional"),
)
REQUEST_COLUMNS = [field.column for field in REQUEST_FIELDS]

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its typed fields, ``bad_fields`` and ``is_valid``.

    Redelivered requests are deduplicated. ``bad_fields`` is 'payload' if the payload is not a single
    JSON object. Only invalid requests retain their payload, which keeps the shuffle small.
    """
    payloads = _parse_payload(requests)
    type_exprs = {
        f"_{f.column}_kind": f"schema_of_variant(_form.{f.key})" for f in REQUEST_FIELDS
    }
    parsed = derive_columns(
        derive_columns(payloads, type_exprs),
        {f"_{f.column}": _field_value_expr(f) for f in REQUEST_FIELDS},
    )
    parsed = derive_columns(
        parsed, {field.column: _value(field) for field in REQUEST_FIELDS}
    )

    invalid_fields = ", ".join(
        f"if({_is_invalid_expr(f)}, {literal(f.key)}, NULL)"
        for f in sorted(REQUEST_FIELDS)
    )
    output_exprs = {name: name for name in REQUEST_COLUMNS}
    output_exprs["bad_fields"] = (
        f"if(_form IS NULL, 'payload', concat_ws(',', {invalid_fields}))"
    )
    # The generator blocks predicate pushdown, so filtering on is_valid does not parse the payload again.
    validation_exprs = {
        "is_valid": "bad_fields = ''",
        "payload": "if(bad_fields = '', NULL, payload)",
    }
    return derive_columns(
        expand(parsed, [output_exprs], requests.columns), validation_exprs
    ).distinct()


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests that can be scored, with their typed fields."""
    return parsed.where("is_valid").select(
        "request_id", "received_at", *REQUEST_COLUMNS
    )


def filter_invalid_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their payload and invalid field names."""
    return parsed.where("NOT is_valid").select(
        "request_id", "received_at", "payload", "bad_fields"
    )


def _parse_payload(requests: DataFrame) -> DataFrame:
    """Parse the known fields as variants to distinguish strings, nulls and missing fields.

    ``from_json`` stops after the first value and ignores trailing text. To detect such text, the
    payload is wrapped in an array, followed by a sentinel object containing its hash. The payload
    is accepted only if the parser reaches the sentinel.
    """
    fields_ddl = ", ".join(f"{field.key}: variant" for field in REQUEST_FIELDS)
    wrapped_payload = """concat('[', payload, ',{"seal":', xxhash64(payload), '}]')"""
    parse_expr = f"from_json({wrapped_payload}, 'array<struct<{fields_ddl}, seal: string>>', {_STRICT_JSON_OPTIONS})"
    sentinel_matches = (
        "size(_values) = 2 AND get(_values, 1).seal = string(xxhash64(payload))"
    )
    return derive_columns(
        derive_columns(requests, {"_values": parse_expr}),
        {"_form": f"if({sentinel_matches}, get(_values, 0), NULL)"},
    )


def _field_value_expr(field: RequestField) -> str:
    """Build SQL that extracts the field as a string or finite double, per its declared type, or null if invalid."""
    value = f"_form.{field.key}"
    variant_type = f"_{field.column}_kind"
    if field.data_type == "string":
        return f"if({variant_type} = 'STRING', string({value}), NULL)"
    double_expr = finite_or_null(f"try_cast({value} AS double)")
    return f"if({variant_type} != 'STRING' OR string({value}) RLIKE {literal(_JSON_NUMBER_PATTERN)}, {double_expr}, NULL)"


def _value(field: RequestField) -> str:
    value = f"_{field.column}"
    if field.data_type == "int":
        value = f"if({value} = rint({value}), try_cast({value} AS int), NULL)"
    if field.presence == "zero_if_absent":
        return f"if(_{field.column}_kind IS NULL, 0, {value})"
    return value


def _is_invalid_expr(field: RequestField) -> str:
    if field.presence == "optional":
        return f"{field.column} IS NULL AND _{field.column}_kind != 'VOID'"
    return f"{field.column} IS NULL"
