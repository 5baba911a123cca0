"""Parse delivered CSV files into typed records.

A delivery is a row containing an entire RFC 4180 file in ``csv_text``. Each file has its own header,
which Spark's CSV source cannot honour across files, so records and fields are split with SQL
expressions. This requires no shuffle or Python UDFs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.digests import fingerprint
from joulebook.functions.sql import (
    to_select_exprs,
    array_of,
    is_in,
    literal,
    parse_number,
)
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import stage
from joulebook.schema import NULL_TOKENS, SOURCE_COLUMNS, source_column_names
from joulebook.sources import folders

Headers = Mapping[str, str]

DEFAULT_HEADERS: Headers = {column.name: column.header for column in SOURCE_COLUMNS}

# Headers a file must contain to be usable for retraining.
REQUIRED_HEADERS = (
    "BuildingType",
    "DataYear",
    "ENERGYSTARScore",
    "Latitude",
    "Longitude",
    "Neighborhood",
    "NumberofBuildings",
    "NumberofFloors",
    "PrimaryPropertyType",
    "PropertyGFATotal",
    "TotalGHGEmissions",
    "YearBuilt",
)

FILE_KEY = ("portfolio", "file_name")
RECORD_KEY = ("delivery_id", "record_no")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+\z'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD_PATTERN = (
    rf"(?!\r?\n|\z|{_BYTE_ORDER_MARK}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
UNCLOSED_QUOTE_PATTERN = (
    rf"\A(?:(?!{_UNCLOSED_FIELD_PATTERN}){_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}"
)
_PARSED_TYPES = ("double", "int", "bigint", "boolean")
_TYPES = ("string", *_PARSED_TYPES)


def read_csv_folder(
    spark: SparkSession, folder: str, loaded_by: str | None = None
) -> DataFrame:
    """Recursively read UTF-8 ``*.csv`` files as deliveries, treating each subfolder as a portfolio."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"CSV folder not found: {folder}")
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"No CSV files in {folder}")
    return files.selectExpr(
        "shiftrightunsigned(xxhash64(path, modificationTime), 1) AS delivery_id",
        "regexp_replace(path, '/[^/]*$', '') AS portfolio",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS received_at",
        f"string({literal(loaded_by)}) AS loaded_by",
        "make_valid_utf8(string(content)) AS csv_text",
    )


def get_header_mapping(source_columns: DataFrame) -> Headers:
    """Map each source column name to its CSV header, using the portal's column list."""
    known_columns = source_columns.where(is_in("column_name", source_column_names()))
    return dict(known_columns.select("column_name", "header_name").collect())


def parse_records(
    deliveries: DataFrame, headers: Headers = DEFAULT_HEADERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data record, numbered from 1, with typed source columns.

    A record is ``accepted`` if its field count matches the header's. Rejected records have only their
    raw text, in ``rejected_text``. Columns omitted from ``headers`` are null and are not parsed.
    """
    records = _add_typed_columns(_cells(deliveries, headers, keep)).where(
        "record_no IS NOT NULL"
    )
    return records.select(
        *keep, *RECORD_KEY, *source_column_names(), "rejected_text", "accepted"
    )


def parse_header(header_df: DataFrame) -> list[str]:
    """Split the single record in ``text`` into fields, or return an empty list if there is no record."""
    first_row = header_df.selectExpr(_split_fields("text")).first()
    return first_row[0] if first_row else []


def parse_numbered_records(
    raw_records: DataFrame,
    header_fields: Sequence[str],
    headers: Headers = DEFAULT_HEADERS,
) -> DataFrame:
    """Parse ``record_no`` and ``text`` rows that share a known header, as in :func:`parse_records`."""
    records = raw_records.selectExpr(
        "record_no", f"struct(text, {_split_fields('text')} AS fields) AS _record"
    )
    position_exprs = {"_width": str(len(header_fields))}
    for data_type in _TYPES:
        expected_headers = map(headers.get, source_column_names(data_type))
        position_exprs[f"_{data_type}_places"] = array_of(
            header_fields.index(name) + 1 if name in header_fields else 0
            for name in expected_headers
        )
    typed_records = _add_typed_columns(
        _add_status_and_cells(derive_columns(records, position_exprs))
    )
    return typed_records.select(
        "record_no", *source_column_names(), "rejected_text", "accepted"
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Return the accepted rows from :func:`parse_records`, without the status columns."""
    return records.where("accepted").drop("accepted", "rejected_text")


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the ``received_at`` and ``delivery_id`` of each file's latest delivery."""
    latest_versions = summarize(
        deliveries, FILE_KEY, {"newest": "max(struct(received_at, delivery_id))"}
    )
    return latest_versions.select(*FILE_KEY, "newest.*")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, selected without scanning file contents."""
    latest_ids = stage(get_latest_versions(deliveries).select("delivery_id"))
    return lookup_join(deliveries, latest_ids, ["delivery_id"], "semi")


def current_records(
    deliveries: DataFrame, headers: Headers = DEFAULT_HEADERS
) -> DataFrame:
    """Return the accepted records from each file's latest delivery, aligning columns by header name."""
    return filter_accepted_records(
        parse_records(get_latest_deliveries(deliveries), headers)
    )


def add_file_stats(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's MD5 hash, accepted record count and header field count, and drop ``csv_text``."""
    field_counts = f"transform(_records, _r -> size({_split_fields('_r')}))"
    stat_exprs = {
        "file_hash": "md5(csv_text)",
        "n_rows": f"bigint(size(filter({field_counts}, _n -> _n = size(_header))))",
        "n_columns": "size(_header)",
    }
    return derive_columns(_split_records(deliveries), stat_exprs).drop(
        "csv_text", "_header", "_records"
    )


def check_headers(
    deliveries: DataFrame, headers: Headers = DEFAULT_HEADERS
) -> DataFrame:
    """Add each file's missing required headers and its count of unknown headers."""
    first_record = (
        f"nullif(regexp_extract(csv_text, {literal(_RECORD_PATTERN)}, 0), '')"
    )
    files = derive_columns(deliveries, {"_first": first_record})
    files = derive_columns(
        files, {"_names": f"coalesce({_split_fields('_first')}, array())"}
    )
    check_exprs = {
        "missing_headers": f"array_except({array_of(REQUIRED_HEADERS)}, _names)",
        "n_unknown": f"size(filter(_names, _h -> NOT {is_in('_h', list(headers.values()))}))",
    }
    return derive_columns(files, check_exprs).drop("_first", "_names")


def validate_files(
    deliveries: DataFrame, headers: Headers = DEFAULT_HEADERS
) -> DataFrame:
    """Summarize missing and unknown headers, rejected records and unparseable values per delivery."""
    header_check_columns = ["missing_headers", "n_unknown"]
    files = derive_columns(
        check_headers(deliveries, headers),
        {"missing_headers": "array_join(missing_headers, ',')"},
    )
    unparseable_count = " + ".join(
        f"size(array_compact(_{data_type}_cells)) - size(array_compact(_{data_type}_values))"
        for data_type in _PARSED_TYPES
    )
    agg_exprs = {
        "n_accepted": "count_if(accepted)",
        "n_rejected": "count(rejected_text)",
        "n_unreadable": f"sum(if(accepted, {unparseable_count}, 0))",
    }
    summary = summarize(
        _cells(files, headers, header_check_columns),
        ["delivery_id", *header_check_columns],
        agg_exprs,
    )
    return derive_columns(
        summary, {"usable": "missing_headers = '' AND n_accepted > 0"}
    )


def fingerprint_contents(
    deliveries: DataFrame, headers: Headers = DEFAULT_HEADERS
) -> DataFrame:
    """Fingerprint each delivery's typed records, ignoring record order and formatting."""
    agg_exprs = {
        "n_rows": "count_if(accepted)",
        "fingerprint": fingerprint(source_column_names(), where="accepted"),
    }
    return summarize(
        _add_typed_columns(_cells(deliveries, headers)), ["delivery_id"], agg_exprs
    )


def _split_records(deliveries: DataFrame) -> DataFrame:
    lines = derive_columns(
        deliveries,
        {"_lines": f"regexp_extract_all(csv_text, {literal(_RECORD_PATTERN)}, 0)"},
    )
    split_exprs = {
        "_header": f"coalesce({_split_fields('get(_lines, 0)')}, array())",
        "_records": "slice(_lines, 2, size(_lines))",
    }
    return derive_columns(lines, split_exprs).drop("_lines")


def _split_fields(record: str) -> str:
    fields = (
        f"regexp_extract_all({record} || ',', {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    unescaped_field = """replace(substr(_f, 2, length(_f) - 2), '""', '"')"""
    is_quoted = """startswith(_f, '"') AND endswith(_f, '"') AND _f != '"'"""
    unquoted_fields = (
        f"transform({fields}, _f -> if({is_quoted}, {unescaped_field}, _f))"
    )
    return f"""if(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def _cells(
    deliveries: DataFrame, headers: Headers, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode deliveries into records with their cells. A delivery with no records yields one row with a null ``record_no``."""
    position_exprs = {"_width": "size(_header)"}
    for data_type in _TYPES:
        expected_headers = array_of(
            headers.get(name) for name in source_column_names(data_type)
        )
        position_exprs[f"_{data_type}_places"] = (
            f"transform({expected_headers}, _h -> int(array_position(_header, string(_h))))"
        )
    records_expr = f"transform(_records, _r -> struct(_r AS text, {_split_fields('_r')} AS fields))"
    files = _split_records(deliveries).selectExpr(
        *keep, "delivery_id", *to_select_exprs(position_exprs), "_records"
    )
    records = files.selectExpr(
        "*", f"posexplode_outer({records_expr}) AS (_index, _record)"
    ).drop("_records")
    return _add_status_and_cells(
        derive_columns(records, {"record_no": "bigint(_index + 1)"})
    )


def _add_status_and_cells(records: DataFrame) -> DataFrame:
    """Validate the field count of each ``_record`` and add arrays of raw ``cells`` and parsed ``values`` per data type."""
    matches_header_width = "size(_record.fields) <=> _width"
    validated = derive_columns(
        records,
        {
            "accepted": matches_header_width,
            "rejected_text": f"if({matches_header_width}, NULL, _record.text)",
        },
    )
    field = "get(_record.fields, _p - 1)"
    field_or_null = f"if({is_in(field, NULL_TOKENS)}, NULL, {field})"
    cell_exprs = {
        f"_{data_type}_cells": f"if(accepted, transform(_{data_type}_places, _p -> {field_or_null}), NULL)"
        for data_type in _TYPES
    }
    return derive_columns(
        derive_columns(validated, cell_exprs),
        {
            f"_{data_type}_values": _parse_cells_expr(data_type, f"_{data_type}_cells")
            for data_type in _TYPES
        },
    )


def _parse_cells_expr(data_type: str, cells: str) -> str:
    if data_type == "string":
        return cells
    if data_type == "boolean":
        boolean_pattern = literal(r"\A(?i:true|false)\z")
        return f"transform({cells}, _c -> if(_c RLIKE {boolean_pattern}, boolean(_c), NULL))"
    doubles_expr = f"transform({cells}, _c -> {parse_number('_c')})"
    if data_type == "double":
        return doubles_expr
    # Short numbers are exact as doubles unless they underflow to 0. Parse longer ones as decimals.
    decimal_expr = "try_cast(_c AS decimal(38, 18))"
    integer_expr = (
        "CASE WHEN _x IS NULL OR _x != rint(_x) OR (_x = 0 AND _c RLIKE '^[^eE]*[1-9]') THEN NULL"
        f" WHEN length(_c) <= 15 AND abs(_x) < 1e15 THEN try_cast(_x AS {data_type})"
        f" WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {data_type}) END"
    )
    return f"zip_with({cells}, {doubles_expr}, (_c, _x) -> {integer_expr})"


def _add_typed_columns(cells: DataFrame) -> DataFrame:
    column_exprs = {
        name: f"_{data_type}_values[{index}]"
        for data_type in _TYPES
        for index, name in enumerate(source_column_names(data_type))
    }
    return cells.selectExpr("*", *to_select_exprs(column_exprs))
