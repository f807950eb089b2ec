import random

import pytest
from tallyhouse.landing.backfill import DeliveryArchive
from tallyhouse.schemas import SOURCE_TABLES
from tests.support import START, make_arrow_table, collect_sorted_rows, write_tables

# Synthetic field values: valid examples of each type, followed by nearly valid edge cases.
VALID_VALUES = {
    "string": [
        "",
        "plain",
        " padded ",
        'a "quoted" word',
        '"',
        "a,b",
        "one\ntwo",
        "one\r\n\r\ntwo\r",
        "back\\",
        "$1",
    ],
    "bigint": [
        "",
        "5",
        "01037",
        "-0",
        "9223372036854775807",
        "-9223372036854775808",
        "0" * 30 + "1",
    ],
    "double": ["", "1", "-40.25", "9" * 30],
    "timestamp": ["", "2023-05-17 09:30:00", "2024-02-29 23:59:59"],
}
EDGE_CASE_VALUES = [
    *[
        "40.0",
        "+1",
        " 1",
        "1\n",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "9223372036854775808",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ],
    *[
        "2023-02-29 00:00:00",
        "2023-05-17 24:00:00",
        "2023-05-17 09:30:60",
        "2023-05-17T09:30:00",
        "2023-05-17",
    ],
]


def make_landing_file(delivery_id, file_name, content, file_id=None):
    file_id = delivery_id if file_id is None else file_id
    return {
        "file_id": file_id,
        "delivery_id": delivery_id,
        "file_name": file_name,
        "landed_at": START,
        "content": content,
    }


def generate_fuzzed_csv(rng, columns):
    """Generate CSV text in a random valid dialect, often with one or more injected defects."""

    def should_inject_defect():
        return rng.random() < 0.05

    header = [
        name.upper() if rng.random() < 0.01 else name
        for name in columns
        if rng.random() > 0.01
    ]
    header += [rng.choice(["extra", "with, comma", *columns])] * should_inject_defect()
    if should_inject_defect():
        rng.shuffle(header)
    records = [header]
    for _ in range(rng.randrange(5)):
        values = [
            rng.choice(
                EDGE_CASE_VALUES
                if should_inject_defect()
                else VALID_VALUES[columns.get(name, "string")]
            )
            for name in header
        ]
        records.append(
            rng.choice([[], values[1:], [*values, ""]])
            if should_inject_defect()
            else values
        )

    always_quote = rng.random() < 0.3
    line_break = rng.choice(["\n", "\r\n"])

    def format_field(field):
        return (
            '"' + field.replace('"', '""') + '"'
            if always_quote or set(field) & set(',"\r\n')
            else field
        )

    text = line_break.join(
        ",".join(map(format_field, record)) for record in records
    ) + rng.choice(["", line_break])
    text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + text
    return (
        text[: rng.choice([0, 1, *rng.choices(range(len(text)), k=6)])]
        if rng.random() < 0.15
        else text
    )


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    rng = random.Random(5)
    files = [
        make_landing_file(
            delivery_id,
            f"{table}.csv",
            generate_fuzzed_csv(rng, columns),
            delivery_id * 10 + index,
        )
        for delivery_id in range(200)
        for index, (table, columns) in enumerate(SOURCE_TABLES.items())
        if rng.random() < 0.95
    ]
    return write_tables(tmp_path_factory.mktemp("damaged"), landing_files=files)


def test_backfill_overwrites_delivery_only_when_replacement_is_valid(spark, tmp_path):
    def load_deliveries(sellers_by_delivery):
        files = [
            make_landing_file(
                delivery_id,
                f"{table}.csv",
                ",".join(columns) + "\n" + body * (table == "sellers"),
            )
            for delivery_id, body in sellers_by_delivery.items()
            for table, columns in SOURCE_TABLES.items()
        ]
        archive.load(spark.createDataFrame(make_arrow_table("landing_files", files)))

    archive = DeliveryArchive(spark, str(tmp_path))
    load_deliveries({1: 'a,01,5" pipe,""\n', 2: "b,2,,\n", 3: "c,3,,\n", 4: "d,4,,\n"})
    load_deliveries({2: "new,2,,\n", 3: "", 4: "damaged,four,,\n"})

    expected_sellers = [
        (1, "a", 1, '5" pipe', None),
        (2, "new", 2, None, None),
        (4, "d", 4, None, None),
    ]
    assert collect_sorted_rows(archive.table("sellers")) == expected_sellers
    rejected_files = collect_sorted_rows(
        archive.report().filter("fault IS NOT NULL"),
        "delivery_id",
        "file_name",
        "fault",
        "bad_columns",
    )
    assert rejected_files == [(4, "sellers.csv", "types", ["seller_zip_code_prefix"])]
