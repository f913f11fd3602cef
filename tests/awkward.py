"""A small export of edge cases. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    HEADER,
    make_csv,
    line,
    md5,
    order_id,
    make_orders_csv,
    sale,
    write_export,
)

EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2025",
    "2025-02",
    "2025-2-17",
    "2025-02-30",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10T12:00:00",
    "1970-01-01T00:00:00",
    "9999-12-31T23:59:59.9999999",
    "2025-02-17",
    "2025-02-17T",
    "2025-02-17Z",
    "2025-02-17 ",
    "2025-02-17T10",
    "2025-02-17 10:30",
    "2025-02-17T10:30Z",
    "2025-02-17T10:30.5",
    "2025-02-17T24:00:00",
    "2025-02-17T23:59:60",
    "2025-02-17T23:60:00",
    "2025-02-17T23:59:59.9999999",
    "2025-02-17T23:59:59.123456789012345",
    "2025-02-17T23:30:00-05:00",
    "2025-02-17T23:30:00+0530",
    "2025-02-17T10:00:00 UTC",
    "2025-02-17t10:00:00",
    "  2025-02-17T06:00:00 ",
    "\t2025-02-17T06:00:00",
    "2025-02-17T06:00:00\n",
    "2025-03-09T02:30:00",
    "٢٠٢٥-٠٢-١٧",
)

EDGE_CASE_NUMBERS = (
    "3.0",
    "2.7",
    "+3",
    " 4 ",
    "\t4",
    ".1",
    "5.",
    ".",
    "-0",
    "1.5e+01",
    "150E-1",
    "1e400",
    "1e-400",
    "0e-400",
    "2.99999999999999999",
    "3.00000000000000000001",
    "0.0000000000000000000030e+21",
    "2147483647",
    "2147483648",
    "-2147483648",
    "0000000000012",
    "1d",
    "0x10",
    "1_000",
    "inf",
    "two",
    "$4.99",
    "٣",
    "NA",
    '"7"',
    '""',
)

# U+FF21 sorts before the emoji by bytes, but after it by UTF-16 code units.
_EDGE_CASE_TEXTS = (None, "", " ", "Ａ", "😀", "é", "a,b", "x" * 5000)

_EDGE_CASE_VALUES = {
    "order_id": (
        None,
        "",
        order_id(0),
        f"{order_id(1)} ",
        f"{order_id(1)}\n",
        "ord1",
        "Ａ",
        "😀",
    ),
    "order_timestamp": EDGE_CASE_TIMESTAMPS,
    "customer_id": (None, "", "c00001", "C000011", "C٠٠٠٠١"),
    "product_id": (None, "", "p001", "P999"),
    "product_name": _EDGE_CASE_TEXTS,
    "category": (*_EDGE_CASE_TEXTS, "home", "Grocery"),
    "qty": (None, 0, -1, -3, 100, 101, 20_000),
    "unit_price": (
        *(
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -0.0,
            -2.5,
            0.005,
            0.00005,
            1.00005,
            2.675,
        ),
        *(0.01, 10_000.0, 10_000.01, 1e10, 9_999_999_999.99996, 1e-300),
    ),
    "discount_pct": (
        None,
        math.nan,
        math.inf,
        -0.1,
        1.0,
        0.33335,
        15.0,
        999.99996,
        1000.0,
    ),
    "region": (*_EDGE_CASE_TEXTS, "north", "North\xa0"),
}


def make_edge_case_files() -> dict[str, str]:
    columns = HEADER.split(",")

    def make_header(**renames: str) -> str:
        return ",".join(renames.get(name, name) for name in columns)

    def reverse_fields(csv_line: str) -> str:
        return ",".join(reversed(csv_line.split(",")))

    numeric_lines = [
        line(5000 + n, qty=x, unit_price=x, discount_pct=x)
        for n, x in enumerate(EDGE_CASE_NUMBERS)
    ]
    timestamp_lines = [
        line(5100 + n, order_timestamp=x) for n, x in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    product_names = [
        '"a, b"',
        '"27"""',
        '27"',
        'a""b',
        '""""',
        '"NA"',
        ' "a"',
        "a\\",
        '"a\\"',
    ]
    product_names += ["#a", "\x0b"]
    product_names += [
        '"' + 'x"",' * 5000 + '"',
        "a\u2028b",
        "a\x85b",
        "a\x00b",
        " \t",
        "\xa0",
        " NA",
    ]
    product_lines = [
        line(2000 + n, product_name=x) for n, x in enumerate(product_names)
    ]
    return {
        "a_2025-03-01.csv": make_orders_csv(range(1000, 1100)),
        "late_arrivals/a_2025-03-01.csv": make_orders_csv(range(1090, 1110), qty=2),
        "a_2025-03-02.csv": make_csv(*numeric_lines, *timestamp_lines),
        "a_2025-03-03.csv": make_csv(*product_lines),
        "a_2025-03-04.csv": "\ufeff"
        + make_orders_csv(range(5, 15)).replace("\n", "\r\n"),
        "a_2025-03-05.csv": f"\n   \r{HEADER}\r{line(2100)}\r\r  \n\t\n,\n{HEADER}\n{line(2101)}",
        "a_2025-03-06.csv": make_csv(
            *[line(2200, qty=n) for n in (1, 1, " 1", 2)], "NA", ",x"
        ),
        "a_2025-03-07.csv": make_orders_csv([2300, 2301]),
        "late_arrivals/a_2025-03-07.csv": make_orders_csv([2300, 2301]),
        "a_2025-03-07 (1).csv": make_orders_csv([2300, 2301]),
        "a_2025-02-17.csv": make_orders_csv([2400]),
        "a_2025-02-16.csv": make_orders_csv([2401, 20]),
        "late_arrivals/a_2025-02-17.csv": make_orders_csv([2400, 2402]),
        "b_2025-03-01.csv": "",
        "b_2025-03-02.csv": "",
        "b_2025-03-03.csv": "\ufeff \r\n\n",
        "b_2025-03-04.csv": HEADER,
        "b_2025-03-05.csv": make_csv(line(3000), line(3001) + ","),
        "b_2025-03-06.csv": make_csv(
            line(3002) + ",extra", line(3003, region='"North')
        ),
        "b_2025-03-07.csv": make_csv(line(3004, product_name='"two\nlines"')),
        "b_2025-03-08.csv": make_csv(line(3005, product_name='"a" ')),
        "b_2025-03-09.csv": make_csv(line(3006), header=make_header(qty='"qty')),
        "b_2025-03-10.csv": '"order_id";"order_timestamp"\n"1";"2025-03-10"\n',
        "b_2025-03-11.csv": '"order_i',
        "b_2025-03-12.csv": '"',
        "c_2025-03-01.csv": make_csv(
            reverse_fields(line(4000)), header=reverse_fields(HEADER)
        ),
        "c_2025-03-02.csv": make_csv(
            line(4001, qty=None), header=make_header(qty="units", region="Ａ")
        ),
        "c_2025-03-03.csv": make_csv(
            line(4002), header=make_header(qty=" qty ", region='" region"')
        ),
        "c_2025-03-04.csv": make_csv(
            line(4003), header=make_header(product_name="product_id")
        ),
        "c_2025-03-05.csv": make_csv(line(4004) + ",web", header=HEADER + ",channel"),
        "c_2025-03-06.csv": make_csv(line(4005) + ",7", header=HEADER + ",qty"),
        "c_2025-03-07.csv": make_csv(line(4006)[:-6], header=HEADER[:-7]),
        "c_2025-03-08.csv": make_orders_csv([4007]).replace(",", ";"),
        "c_2025-03-09.csv": make_csv(
            line(4008), header=make_header(qty="", category="😀", region="Ａ")
        ),
        "late_arrivals/c_2025-03-12.csv": make_csv(
            line(4020), line(1000), header=make_header(qty="n")
        ),
        "c_2025-03-12.csv": make_csv(
            line(4020), line(1000), header=make_header(qty="n")
        ),
        "c_2025-03-13.csv": make_header(qty="n"),
        "c_2025-03-10.csv": make_csv(line(4009), header=HEADER + ","),
        "c_2025-03-11.csv": "\ufeff\ufeff" + make_orders_csv([4010]),
        "_2025-03-12.csv": make_orders_csv([4011]),
        "Süd [1]: 100%25 {a,b}*_2025-03-13.csv": make_orders_csv([4012]),
        "a_b_2025-03-14.csv": make_orders_csv([4013]),
        "a_2025-03-32.csv": make_orders_csv([4014]),
        "a.gz.csv": make_orders_csv([4015]),
        ".a_2025-03-15.csv": make_orders_csv([9000]),
        "a_2025-03-15.CSV": make_orders_csv([9001]),
        "a_2025-03-15.csv\n": make_orders_csv([9002]),
        "old/a_2025-03-15.csv": make_orders_csv([9003]),
        "late_arrivals/old.csv/a_2025-03-15.csv": make_orders_csv([9004]),
        "../a_2025-03-15.csv": make_orders_csv([9005]),
    }


def make_edge_case_raw_rows(count: int = 1500, seed: int = 7) -> list[dict]:
    """Generate orders with many duplicates and ties. About one value in fifteen is an edge case."""
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(10 * count), count):
        day = rng.randint(10, 20)
        product = rng.randint(1, 15)
        row = sale(
            rng.randint(0, count),
            order_timestamp=f"2025-02-{day}T0{rng.randint(6, 8)}:00:00",
            customer_id=f"C{rng.randint(0, 40):05d}",
            product_id=f"P{product:03d}",
            qty=rng.randint(1, 3),
            unit_price=rng.choice([4.99, 4.99, 4.99, 5.0]) + product % 3,
            discount_pct=rng.choice([0.0, 0.0, 0.125, 0.5]),
            region=rng.choice(["North", "South", "East"]),
        )
        for column, edge_values in _EDGE_CASE_VALUES.items():
            if rng.random() < 1 / 15:
                row[column] = rng.choice(edge_values)
        filenames = (
            f"a_2025-02-{day}.csv",
            f"b_2025-02-{day}_2025-02-17.csv",
            f"plain{row_id % 300}",
        )
        lineage = {
            "_source_file": rng.choice(filenames),
            "_file_hash": rng.choice("01"),
            "_loaded_at": datetime(2025, 2, 18, 12)
            + timedelta(hours=12 * rng.randint(-4, 4)),
        }
        rows.append({"row_id": row_id, **row, **lineage})
    return rows


def write_edge_case_export(folder: Path) -> str:
    rng = random.Random(11)
    files = make_edge_case_files()
    latest_run = datetime(2025, 2, 20, 2)
    registered_files = {
        "a_2025-02-17.csv": md5(files["a_2025-02-17.csv"]),
        "z_renamed.csv": md5(files["a_2025-03-01.csv"]),
        "a_2025-02-16.csv": "0",
        "a_2025-02-15.csv": "1",
        "b_2025-02-16_2025-02-17.csv": "0",
        "b_2025-02-17_2025-02-17.csv": "0",
        "2025-02-2025-02-18": "0",
    }
    log_rows = [
        {
            "run_ts": latest_run - timedelta(hours=rng.choice([0, 24, 48, 48.001, 72])),
            "check_name": rng.choice(
                ["Parse", "Duplicates (intra-file)", "duplicates"]
            ),
            "status": rng.choice(["PASS", "WARN", "FAIL", "fail", ""]),
            "detail": rng.choice(["10 duplicate rows", "0 duplicate rows", ""]),
            "file": rng.choice(["", "_x", "logged-only_1.csv", *registered_files]),
        }
        for _ in range(300)
    ]
    arrival_times = [
        datetime(2025, 3, day, hour) for day in (2, 8, 10, 19, 25) for hour in (2, 4, 5)
    ]
    return write_export(
        folder,
        landing_files=[
            {"path": path, "arrived_at": rng.choice(arrival_times), "content": content}
            for path, content in files.items()
        ],
        raw_sales=make_edge_case_raw_rows(),
        loaded_files=[
            {"filename": name, "file_hash": file_hash, "loaded_at": latest_run}
            for name, file_hash in registered_files.items()
        ],
        dq_log=log_rows,
        product_catalog=[
            {
                "product_id": f"P{number:03d}",
                "product_name": "Lamp" if number % 5 else None,
            }
            for number in range(1, 15)
        ],
    )
