"""Builders for small test extracts. All people, products and malformed lines are synthetic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.operators.frames import create_literal_df
from starmill.schemas import BRONZE, DELIVERY_LINES, to_ddl
from starmill.sources.delivery import FEED_FILES
from starmill.sources.extracts import DELIVERY_TABLE

EXTRACT_COLUMNS = {**BRONZE, DELIVERY_TABLE: DELIVERY_LINES}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_MALFORMED_FIELDS = [
    *(
        "x",
        " 1",
        "1 ",
        "+1",
        "-",
        "1.0",
        "1e3",
        "٣",
        "-0",
        "007",
        "2147483648",
        "NULL",
        '"a"',
    ),
    *(
        "9223372036854775808",
        "2023-02-29",
        "2024-2-01",
        "0000-01-01",
        "2024-01-01T00:00:00",
    ),
    *("2024-01-01 24:00:00", "2024-01-01 10:00", "2024-02-29 23:59:59", "1\r", "a,b"),
]


def write_extracts(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every extract as a Parquet file. Omitted tables are written with no rows."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in EXTRACT_COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv_files(output_dir: Path, lines: Sequence[tuple]) -> str:
    """Reconstruct the source CSV files from delivery lines."""
    lines_by_path = defaultdict(list)
    for file_name, _, _, text in sorted(lines):
        lines_by_path[output_dir / file_name].append(text + "\n")
    for path, file_lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(file_lines).encode())
    return str(output_dir)


def make_raw_df(spark: SparkSession, table: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the given extract."""
    return create_literal_df(spark, rows, to_ddl(EXTRACT_COLUMNS[table]))


def make_sales_row(
    order="SO1", product="P1", customer=1, day=20240115, quantity=1, price=10
) -> tuple:
    """Build a valid raw order line whose ship and due dates equal its order date."""
    return (order, product, customer, day, day, day, quantity * price, quantity, price)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build extracts with nulls, ties, duplicates, hot keys, extreme values and malformed CSV lines."""
    rng = Random(seed)
    tables = _random_tables(rng)
    tables[DELIVERY_TABLE] = _to_delivery_lines(_random_tables(rng), rng)
    return tables


def _random_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_rows(count: int, *column_values: Sequence) -> list[tuple]:
        """Generate rows plus duplicates. Each column takes its first value about a third of the time."""
        rows = [
            tuple(sample_value(values) for values in column_values)
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10) + [rows[0]] * (count // 20)

    def sample_value(values: Sequence):
        draw = rng.random()
        return None if draw < 0.06 else values[0] if draw < 0.39 else rng.choice(values)

    def add_dirty_variants(keys: list[str]) -> list[str]:
        variants = [
            variant
            for key in keys[:8]
            for variant in (key.lower(), f" {key}", f"{key} ")
        ]
        return keys + variants + ["", "  "]

    customer_ids = [*range(1, 50), *rng.sample(range(50, 70), 8), -3, 2**40, 2**63 - 1]
    customer_numbers = [f"KN{number:08d}" for number in range(1, 30)]
    product_numbers = [f"PN-{number:03d}" for number in range(1, 25)]
    product_keys = [
        f"{rng.choice(['AA-BB', 'CC-DD', 'EE-FF'])}-{number}"
        for number in product_numbers
    ]
    first_names = [
        "Ana",
        "Anna",
        " Ana ",
        "ANA",
        "Anä",
        "An🌲",
        "Ана",
        "Bo",
        "Bob\t",
        "\xa0Bo",
        "",
        " ",
    ]
    create_dates = [
        date(2020, 1, 1),
        date(2020, 1, 2),
        date(2024, 2, 29),
        date.min,
        date.max,
    ]
    timestamps = [
        datetime(year, 1, 1, hour)
        for year in (2020, 2022, 2024, 1500)
        for hour in (0, 9)
    ]
    birth_dates = [
        date(year, 1, 1) for year in (1980, 1900, 1924, 1925, 1975, 1995, 2006)
    ]
    birth_dates += [date(1924, 12, 31), date(2025, 4, 1), date(2025, 4, 2)]
    int_dates = [
        20240131,
        *(
            year * 10000 + month_day
            for year in range(2021, 2025)
            for month_day in (201, 715)
        ),
    ]
    int_dates += [
        20240229,
        20230229,
        20241301,
        20240100,
        20240431,
        0,
        -20240101,
        240101,
    ]
    int_dates += [10000101, 15821010, 99991231, 120240101]
    return {
        "crm_cust_info": generate_rows(
            150,
            customer_ids,
            add_dirty_variants(customer_numbers),
            [*first_names, "Long" * 80],
            ["Lee", "Lea", "Leeds", " Li", ""],
            ["M", "S", " m", "s ", "Married", ""],
            ["F", "M", " f ", "Male", "M\t", "?"],
            create_dates,
        ),
        "crm_prd_info": generate_rows(
            100,
            [*range(1, 90), 2**40],
            [
                *add_dirty_variants(product_keys),
                f"ZZ-ZZ-{product_numbers[1]}",
                "AA-B",
                "AA-BB-",
            ],
            [
                "Tent",
                " Tent ",
                "tent",
                "Mug",
                "Oar",
                "Écru Cot",
                "Map",
                "Ski",
                "",
                "  ",
            ],
            [5, 7, 0, -4, 300, 2**31 - 1],
            ["M ", "R", " s", "t ", "X", ""],
            timestamps,
            timestamps,
        ),
        "crm_sales_details": generate_rows(
            600,
            add_dirty_variants([f"SO{number}" for number in range(90)]),
            [*add_dirty_variants(product_numbers), "PN-404"],
            [*customer_ids, 404],
            int_dates,
            int_dates,
            int_dates,
            [20, 10, 51, 4000, 0, -7, -(2**31), 2**31 - 1],
            [2, 1, 3, 0, -1, 400],
            [10, 20, 9, 200, 1, 0, -10, -(2**31), 2**31 - 1],
        ),
        "erp_cust_az12": generate_rows(
            40,
            add_dirty_variants(
                [
                    f"ERX{number}" if i % 2 else number
                    for i, number in enumerate(customer_numbers)
                ]
            ),
            birth_dates,
            ["Male", "F", " female ", "m", "", "other"],
        ),
        "erp_loc_a101": generate_rows(
            40,
            add_dirty_variants(
                [
                    number.replace("KN", "KN-")
                    for number in [
                        customer_numbers[5],
                        *customer_numbers,
                        customer_numbers[0],
                    ]
                ]
            ),
            [
                "US",
                " usa ",
                "de",
                "GERMANY",
                "Norway",
                " norway",
                "US\t",
                "",
                "  ",
                "unknown",
            ],
        )
        + [("KN-00000001", "US")],
        "erp_px_cat_g1v2": [
            ("AA_BB", " Shelter", "Tents ", "Yes"),
            ("aa_bb ", "Shelter", "  ", " no"),
            ("CC_DD", "Sleep", "Cots", None),
            (" EE_FF", None, " Odd", "No"),
            (None, "Winter", "Skis", "No"),
        ],
    }


def _to_delivery_lines(tables: dict[str, list[tuple]], rng: Random) -> list[tuple]:
    lines = []
    for feed, rows in tables.items():
        for part in (1, 2):
            file_lines = ["\ufeff" + ",".join(BRONZE[feed]).upper(), "", " "]
            for row in rows[part - 1 :: 2]:
                fields = ["" if value is None else str(value) for value in row]
                if rng.random() < 0.3:
                    fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
                file_lines.append(",".join(fields))
            file_name = f"source/{FEED_FILES[feed]}_{part}.csv"
            lines += [
                (file_name, line_no, feed, text + rng.choice(["", "\r"]))
                for line_no, text in enumerate(file_lines, start=1)
            ]
    return [*lines, ("source/notes.csv", 2, "notes", "not,a,feed")]
