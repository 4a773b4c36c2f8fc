"""Small synthetic test tables covering edge cases that are rare in real exports.

They include nulls, NaN, infinities, signed zeros, exact ties, boundary values, confusable strings, duplicates and
one hot sensor key. Malformed lines and fields are intentional.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from depmine.sources.schemas import ATTRIBUTES

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "a",
    "A",
    "a ",
    "a,b",
    "é",
    "e\u0301",
    "～",
    "\U0001f600",
    "x" * 300,
]
EDGE_CASE_FIELDS = [
    *[
        "",
        "nan",
        "12abc",
        " 5",
        "5 ",
        "\t5",
        "5.",
        ".5",
        "1e3",
        "１２",
        "1234567890123456789",
    ],
    *[
        "+5.10",
        "5.100",
        "-0.0004",
        "-0",
        "1234567.0005",
        "123456789012345678.123456789012345678",
    ],
    *[
        "2018-02-30T08:15:00",
        "2018-01-01T24:00:00",
        "2018-01-01 10:00:00",
        "2018-01-01T10:00:00Z",
    ],
    "2020-02-29T00:00:00",
]

# Near a daylight saving time transition, near midnight at the end of the training period, and in the last month.
TIMES = [
    datetime(2018, 3, 11, 2, 29, 54),
    datetime(2018, 9, 30, 23, 59, 54),
    datetime(2018, 12, 31, 10),
]
HEADER = "," + ",".join(ATTRIBUTES)


def write_edge_case_tables(output_dir: Path, like: Path, seed: int) -> None:
    """Write edge-case data for every job input table, using the table schemas in the `like` directory."""
    rng = EdgeCaseSampler(seed)
    schemas = {path.stem: pq.read_schema(path) for path in like.glob("*.parquet")}
    tables = {
        "readings": readings(rng),
        "readings_text": [
            {"row_id": n, **to_raw_fields(rng, row)}
            for n, row in enumerate(generate_attribute_rows(rng, 60))
        ],
        "reading_lines": generate_lines(rng),
        "reading_feed": feed(rng),
        "mixed_samples": generate_samples(rng),
        "inspections": inspections(rng),
        "uploads": uploads(rng),
        "dependency_log": log(rng),
        "declared_rules": rules(rng, schemas),
    }
    for name, n_rows in {
        "orders": 200,
        "customer": 100,
        "nation": 25,
        "region": 5,
        "lineitem": 60,
    }.items():
        rows = pq.read_table(like / f"{name}.parquet").slice(0, n_rows).to_pylist()
        tables[name] = [
            row | {key: rng.odd(row[key], [None], 0.02) for key in list(row)[1:]}
            for row in rows
        ]
    tables["lineitem"] *= 2
    for name, rows in tables.items():
        schema = pa.schema([field.with_nullable(True) for field in schemas[name]])
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )


def write_monthly_files(
    archive_path: str, output_dir: Path, months: list[str] | None = None
) -> None:
    """Rebuild the CSV files for the given months (all by default) from a table of raw lines."""
    output_dir.mkdir(exist_ok=True)
    for line in pq.read_table(archive_path).sort_by("line_no").to_pylist():
        if months is None or line["file_name"][5:7] in months:
            with open(
                output_dir / line["file_name"], "a", encoding="utf-8", newline=""
            ) as file:
                file.write(line["raw_line"] + "\n")


def write_empty_tables(output_dir: Path, like: Path) -> None:
    """Write an empty table with the same schema for each table in the `like` directory."""
    for path in like.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)


class EdgeCaseSampler(Random):
    """Random generator that replaces a value with an edge case at a given probability."""

    def odd(
        self, default: object, edge_cases: list, probability: float = 0.05
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default


def generate_attribute_rows(rng: EdgeCaseSampler, n_rows: int) -> list[dict]:
    rows: list[dict] = []
    while len(rows) < n_rows:
        sensor = rng.odd(rng.randrange(-2, 14), [1], 0.33)
        location = rng.odd(sensor, [sensor + 1, sensor + 1, sensor + 2], 0.15)
        offset = timedelta(
            hours=rng.randrange(3), seconds=rng.choice([0, 5, 6, 11, 60, 66, 606])
        )
        row = {
            "sensor_id": rng.odd(sensor, [None]),
            "location_id": None if location == 3 else location,
            "lat": rng.odd(
                round(44.1225 + location / 1000, 5),
                [*EDGE_CASE_NUMBERS, 44.12251, -0.0004],
            ),
            "lon": {0: rng.choice([0.0, -0.0]), 4: math.nan, 5: None}.get(
                location, location // 2 - 0.5
            ),
            "ts": rng.odd(rng.choice(TIMES) + offset, [None]),
            "pressure": rng.odd(95_000.1 + 25 * rng.randrange(400), EDGE_CASE_NUMBERS),
            "temperature": rng.odd(
                rng.choice([2.1, 2.15, 2.2, 2.2, 2.2]),
                [*EDGE_CASE_NUMBERS, 2.3, 2.2000001],
                0.1,
            ),
            "humidity": rng.odd(float(rng.randrange(40)), EDGE_CASE_NUMBERS),
        }
        rows += [row] * rng.choice([1, 1, 1, 4]) + rng.odd(
            [], [[row | {"humidity": None}]], 0.1
        )
    return rows


def readings(rng: EdgeCaseSampler) -> list[dict]:
    rows = generate_attribute_rows(rng, 240)
    return [
        {"reading_id": n - 5, "file_month": rng.choice(["01", "02", "12"]), **row}
        for n, row in enumerate(rows)
    ]


def to_raw_fields(rng: EdgeCaseSampler, row: dict) -> dict:
    fields = {
        name: None if value is None else str(value).replace(" ", "T")
        for name, value in row.items()
    }
    return {
        name: rng.odd(text, EDGE_CASE_FIELDS, 0.04) for name, text in fields.items()
    }


def generate_lines(rng: EdgeCaseSampler) -> list[dict]:
    rows = []
    for name, n_rows in {
        "2018-01_a.csv": 50,
        "2018-01_b +%.csv": 30,
        "2018-02_a.csv": 50,
        "2018-03_a.csv": 0,
    }.items():
        line_ending, lines = rng.choice(["", "\r"]), ["\ufeff" + HEADER]
        for index, row in enumerate(generate_attribute_rows(rng, n_rows)):
            line = ",".join(
                [
                    str(index // 2),
                    *[text or "" for text in to_raw_fields(rng, row).values()],
                ]
            )
            lines.append(
                rng.odd(
                    line,
                    ["", " ", HEADER, line + ",", line[:20], line + "\r", ",,,,,,,,"],
                    0.15,
                )
            )
        rows += [
            {"file_name": name, "line_no": n, "raw_line": text + line_ending}
            for n, text in enumerate(lines, 1)
        ]
    return [{"line_id": n, **row} for n, row in enumerate(rows)]


def feed(rng: EdgeCaseSampler) -> list[dict]:
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-60, 0, 0, 5.5, 86_400, 86_400.000001, 900_000)
    ]
    rows = [
        row
        | {
            "delivery_id": n,
            "received_at": (row["ts"] or TIMES[0]) + rng.choice(delays),
        }
        for n, row in enumerate(generate_attribute_rows(rng, 150))
    ]
    rows = [row | {"lon": rng.odd(row["lon"], [9.5])} for row in rows]
    return rows + rng.choices(rows, k=30)


def generate_samples(rng: EdgeCaseSampler) -> list[dict]:
    rows: list[dict] = []
    while len(rows) < 150:
        specimen = rng.odd(rng.randrange(len(EDGE_CASE_TEXTS)), [4], 0.33)
        kind = rng.odd(0, [1, 2, 3], 0.25)
        measurement = round(specimen + rng.choice([0.1, 0.15, 0.2]), 2)
        row = {
            "i1": {0: None, 1: -(2**63), 2: 2**63 - 1}.get(specimen, specimen),
            "i2": kind or None,
            "s1": EDGE_CASE_TEXTS[specimen],
            "s2": EDGE_CASE_TEXTS[-kind],
            "n1": rng.odd(measurement, EDGE_CASE_NUMBERS[:4]),
            "n2": rng.odd(round(measurement + kind / 10, 2), EDGE_CASE_NUMBERS),
        }
        rows += [row] * rng.choice([1, 1, 4])
    return [{"sample_id": n - 5, **row} for n, row in enumerate(rows)]


def inspections(rng: EdgeCaseSampler) -> list[dict]:
    rows = []
    for visit in range(70):
        sensor = rng.odd(rng.randrange(24), [1], 0.33)
        start = rng.choice(TIMES) + timedelta(minutes=visit)
        firmware = rng.choice(["1.1", "1.10", None])
        location = sensor // 2
        for test_index in rng.sample(range(3), rng.choice([1, 2, 3])):
            row = {
                "visit_id": visit,
                "sensor_id": sensor,
                "location_id": None if location == 5 else location,
                "postcode": rng.odd(
                    EDGE_CASE_TEXTS[location // 2 + 1], [None] * 9 + ["other"], 0.4
                ),
                "district": rng.odd(EDGE_CASE_TEXTS[location // 4 + 4], [None], 0.7),
                "area": rng.odd(["north", "North"][location // 8], [None], 0.5),
                "device_model": EDGE_CASE_TEXTS[sensor % 4],
                "maker": rng.odd(EDGE_CASE_TEXTS[sensor % 2 + 8], EDGE_CASE_TEXTS, 0.2),
                "firmware": firmware,
                "interval_s": (
                    None if firmware is None else 60 * (sensor % 2 + len(firmware))
                ),
                "mount": ["wall", "pole", None][sensor % 3],
                "power_source": ["mains", "solar"][sensor // 12],
                "indoor": [True, False, None][sensor // 8],
                "service_class": "AB"[sensor % 3 == 0 and test_index == 0],
                "test_type": ["leak", "zero", ""][test_index],
                "urgent": rng.choice([True, False, None]),
                "fee": [0.0, math.nan, None][test_index],
                "height_m": rng.odd(
                    round(sensor + rng.choice([0.1, 0.2]), 1), EDGE_CASE_NUMBERS[:4]
                ),
                "checked_at": rng.odd(
                    start + timedelta(seconds=[0, 5.999999, 6][test_index]), [None]
                ),
                "remark": rng.odd(None, EDGE_CASE_TEXTS, 0.3),
            }
            rows.append({"inspection_id": len(rows), **row})
    return rows


def uploads(rng: EdgeCaseSampler) -> list[dict]:
    bodies = [
        "",
        "\ufeff",
        "a,b",
        "a,a\n1,2",
        "a\n1\n\n2\n",
        "\n1\n",
        ",b\r\n1,\r\n2,\r",
        "a,b\n1\n1,2,3\n",
    ]
    value_pools = [
        ["1", "+1", "01", "2", "3", ""],
        ["1.5", "1.50", "2", "-0.0", "0", "9007199254740992", "9007199254740993"],
        ["2018-01-01T00:00:00", "2018-03-11T02:30:00"],
        ["1.5", "1.50", "x", "X", " x", "2018-02-30T00:00:00"],
        [""],
    ]
    for n_columns in (2, 3, 4, 5, 8, 9):
        names = rng.sample(
            ["a", "A", "b c", "d.e", "`", "é", "～", "\U0001f600", "10", "2"], n_columns
        )
        columns = [rng.choice(value_pools) for _ in names]
        rows = [
            ",".join(rng.odd(pool[0], pool, 0.4) for pool in columns)
            for _ in range(rng.choice([1, 12, 40]))
        ]
        bodies.append(
            rng.choice(["", "\ufeff"])
            + rng.choice(["\n", "\r\n"]).join([",".join(names), *rows])
        )
    return [
        {"upload_id": n, "file_name": "same.csv", "body": body}
        for n, body in enumerate([*bodies, bodies[-3]])
    ]


def log(rng: EdgeCaseSampler) -> list[dict]:
    columns = ["a", "A", "a b", "ab", "c", "d", "～", "\U0001f600"]
    rows = []
    for entry_id in range(400):
        lhs = rng.choices(columns, k=rng.choice([1, 2, 2, 3, 3, 5]))
        row = {
            "dataset_id": rng.odd(rng.randrange(-5, 8), [1], 0.33),
            "run_no": rng.choice([1, 2, 5, 5]),
            "kind": rng.choice(["exact", "exact", "exact", "soft", "delta"]),
            "lhs": rng.odd(lhs, [None, [], [*lhs, None]]),
            "rhs": rng.odd(rng.choice(columns), [None]),
            "n_rows": rng.choice([0, 100, 1000]),
            "n_groups": rng.choice([None, 0, 10, 100, 2000]),
            "accepted": rng.choice([True, False, None]),
        }
        rows.append({"entry_id": entry_id, **row})
    return rows


def rules(rng: EdgeCaseSampler, schemas: dict[str, pa.Schema]) -> list[dict]:
    rows = []
    for rule_id in range(60):
        table = rng.choice(["readings", "mixed_samples", "inspections"])
        columns = schemas[table].names
        row = {
            "table_name": rng.odd(table, [None, "orders"]),
            "kind": rng.odd(rng.choice(["exact", "soft", "delta"]), [None, "Exact"]),
            "lhs": rng.odd(
                rng.choices(columns, k=rng.choice([1, 2, 4])),
                [None, [], [None], [columns[1].upper()]],
                0.1,
            ),
            "rhs": rng.odd(rng.choice(columns), [None, "unknown"]),
            "threshold": rng.choice([None, None, 0.0, 0.1, 0.5, 1.0, 2.0, -1.0]),
        }
        rows.append({"rule_id": rule_id, **row})
    return rows
