"""Plain single-machine versions of file loading and request checking, to compare the jobs with."""

import csv
import io
import json
import math
import re
from decimal import Decimal

from joulebook.schema import NULL_TOKENS, SOURCE_COLUMNS
from joulebook.sources.requests import REQUEST_FIELDS

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def parse_csv(text: str) -> tuple[list[str], list[list[str]]]:
    """A file's header and its records."""
    stream = io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header, *records = [record for record in csv.reader(stream) if record] or [[]]
    return header, records


def cast_field(field: str | None, data_type: str):
    """A field as its column's type, or None."""
    if field is None or field in NULL_TOKENS:
        return None
    if data_type == "string":
        return field
    if data_type == "boolean":
        return {"true": True, "false": False}.get(field.lower())
    if not NUMBER_PATTERN.fullmatch(field) or not math.isfinite(float(field)):
        return None
    if data_type == "double":
        return float(field)
    number = Decimal(field)
    limit = 2 ** (31 if data_type == "int" else 63)
    return int(number) if number == int(number) and -limit <= number < limit else None


def parse_delivery(delivery: dict) -> list[dict]:
    """The accepted, typed records of a delivery."""
    header, records = parse_csv(delivery["csv_text"])
    loaded = []
    for number, record in enumerate(records, start=1):
        if len(record) == len(header):
            fields = dict(zip(reversed(header), reversed(record), strict=True))
            values = {
                c.name: cast_field(fields.get(c.header), c.data_type)
                for c in SOURCE_COLUMNS
            }
            loaded.append(
                {"delivery_id": delivery["delivery_id"], "record_no": number, **values}
            )
    return loaded


def sort_deliveries(deliveries: list[dict]) -> list[dict]:
    """Deliveries from the oldest to the newest."""
    return sorted(
        deliveries,
        key=lambda delivery: (delivery["received_at"], delivery["delivery_id"]),
    )


def current_records(deliveries: list[dict]) -> list[dict]:
    """The records of each file's newest version."""
    newest = {
        (delivery["portfolio"], delivery["file_name"]): delivery
        for delivery in sort_deliveries(deliveries)
    }
    return [
        {"portfolio": portfolio, "file_name": file_name, **record}
        for (portfolio, file_name), delivery in newest.items()
        for record in parse_delivery(delivery)
    ]


def parse_request(payload: str | None) -> tuple[dict, str]:
    """A request's fields and the names of the faulty ones."""
    try:
        form = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        form = None
    if not isinstance(form, dict):
        return {}, "payload"
    fields, faults = {}, []
    for field in REQUEST_FIELDS:
        given = form.get(field.key, 0 if field.presence == "zero_if_absent" else None)
        if field.data_type == "string":
            fields[field.column] = given if isinstance(given, str) else None
        elif isinstance(given, str) and not json.scanner.NUMBER_RE.fullmatch(given):
            fields[field.column] = None
        else:
            fields[field.column] = cast_field(
                str(int(given) if isinstance(given, bool) else given), field.data_type
            )
        if fields[field.column] is None and not (
            given is None and field.presence == "optional"
        ):
            faults.append(field.key)
    return fields, ",".join(sorted(faults))
