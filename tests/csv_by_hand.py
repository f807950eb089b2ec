"""Pure Python reference implementations of the landing file checks, parsing each file character by character."""

import re
from datetime import datetime

from tallyhouse.schemas import MANIFEST, SOURCE_TABLES


def parse_csv(content):
    """Parse CSV content into records, each a list of fields. An empty line produces an empty list."""
    text = content.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    field = ""
    in_quotes = False
    in_record = False
    index = 0
    while index < len(text):
        at_field_start = not in_record or text[index - 1] == ","
        lookahead = text[index : index + 2]
        token = (
            lookahead if lookahead == ('""' if in_quotes else "\r\n") else text[index]
        )
        index += len(token)
        if not in_quotes and token in ("\n", "\r\n"):
            records.append([*fields, field] if in_record else [])
            fields, field, in_record = [], "", False
            continue
        in_record = True
        if token == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif token == "," and not in_quotes:
            fields, field = [*fields, field], ""
        else:
            field += token[0]
    return [*records, [*fields, field]] if in_record else records


def convert_field(text, data_type):
    """Cast a field to ``data_type``, raising ValueError if it is invalid."""
    if text == "" or data_type == "string":
        return text or None
    if (
        data_type == "bigint"
        and re.fullmatch(r"-?\d+", text, re.ASCII)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if data_type == "double" and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return float(text)
    if data_type == "timestamp" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return datetime(*map(int, re.findall(r"\d+", text)))
    raise ValueError(text)


def fits(text, data_type):
    try:
        convert_field(text, data_type)
    except ValueError:
        return False
    return True


def _align_records_by_header(files):
    for file in files:
        table = MANIFEST.get(file["file_name"], "category_translation")
        if table != "category_translation" and file["content"]:
            header, *records = [
                record or [""] for record in parse_csv(file["content"]) or [[]]
            ]
            aligned = {
                number: record
                for number, record in enumerate(records, start=1)
                if len(record) == len(header)
            }
            yield file["file_id"], SOURCE_TABLES[table], header, aligned


def csv_record_count(files):
    for file in files:
        if file["file_name"].endswith(".csv"):
            count = len(parse_csv(file["content"])[1:]) if file["content"] else None
            yield file["file_id"], file["delivery_id"], file[
                "file_name"
            ], count, count is None


def csv_type_inference(files):
    for file_id, _, header, aligned in _align_records_by_header(files):
        for index, name in enumerate(header):
            values = [record[index] for record in aligned.values() if record[index]]
            valid_types = [
                dtype
                for dtype in ("bigint", "double", "timestamp")
                if all(fits(value, dtype) for value in values)
            ]
            yield file_id, index + 1, name, (
                valid_types[0] if values and valid_types else "string"
            ), len(values)


def csv_strict_cast_failures(files):
    for file_id, schema, header, aligned in _align_records_by_header(files):
        for name in set(schema) & set(header):
            for number, record in aligned.items():
                if not fits(record[header.index(name)], schema[name]):
                    yield file_id, number, name, record[header.index(name)], schema[
                        name
                    ]


def landing_schema_drift(files):
    for file_id, schema, header, _ in _align_records_by_header(files):
        for name in {*schema, *header}:
            expected_pos, actual_pos = (
                names.index(name) + 1 if name in names else None
                for names in (list(schema), header)
            )
            if expected_pos != actual_pos:
                issue = (
                    "missing"
                    if not actual_pos
                    else "extra" if not expected_pos else "moved"
                )
                yield file_id, name, issue, expected_pos, actual_pos, not actual_pos


def row_count_reconcile(files):
    contents = {
        (file["delivery_id"], file["file_name"]): file["content"] for file in files
    }
    for delivery_id in {file["delivery_id"] for file in files}:
        for name, table in MANIFEST.items():
            content = contents.get((delivery_id, name), "")
            header, *records = parse_csv(content) or [[]]
            rows = [record for record in records if record]
            actual_count = (
                len(rows) if all(len(row) == len(header or [""]) for row in rows) else 0
            )
            if not content or actual_count != len(records):
                yield delivery_id, table, (
                    len(records) if content else None
                ), actual_count


def csv_load_declared(files):
    for file in files:
        rows = [record for record in parse_csv(file["content"])[1:] if record]
        if file["file_name"] == "category_translation.csv" and all(
            len(row) == 2 for row in rows
        ):
            yield from (
                (file["delivery_id"], name or None, english or None)
                for name, english in rows
            )


def csv_load_multiline_reviews(files):
    schema = SOURCE_TABLES["order_reviews"]
    for file in files:
        header, *records = parse_csv(file["content"]) or [[]]
        rows = [dict(zip(header, record)) for record in records if record]
        if (
            file["file_name"] == "order_reviews.csv"
            and all(header.count(name) == 1 for name in schema)
            and all(len(record) in (0, len(header)) for record in records)
            and all(
                fits(row[name], dtype) for row in rows for name, dtype in schema.items()
            )
        ):
            for row in rows:
                yield file["delivery_id"], *(
                    convert_field(row[name], dtype) for name, dtype in schema.items()
                )


def landing_backfill(files):
    for delivery_id in {file["delivery_id"] for file in files}:
        contents = {
            file["file_name"]: file["content"]
            for file in files
            if file["delivery_id"] == delivery_id
        }
        results = {
            table: _validate_and_parse(table, contents.get(name, ""))
            for name, table in MANIFEST.items()
        }
        unmapped = [
            name for name in contents if name.endswith(".csv") and name not in MANIFEST
        ]
        loaded = not unmapped and not any(error for error, _ in results.values())
        for table, (error, rows) in results.items():
            yield delivery_id, table, error, loaded, loaded * len(rows), loaded * sum(
                row.count("") for row in rows
            )


def _validate_and_parse(table, content):
    schema = SOURCE_TABLES[table]
    records = parse_csv(content)
    if not records:
        return "absent", []
    has_unclosed_quote = parse_csv(content + "\nend")[-1] != ["end"]
    if has_unclosed_quote or [] in records or len(set(map(len, records))) > 1:
        return "records", []
    header = list(schema) if table == "category_translation" else records[0]
    if len(header) != len(records[0]) or not set(schema) <= set(header):
        return "columns", []
    rows = [[record[header.index(name)] for name in schema] for record in records[1:]]
    return (
        None if all(all(map(fits, row, schema.values())) for row in rows) else "types"
    ), rows
