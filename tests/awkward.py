"""Synthetic edge-case test data: ties, extreme values, heavily duplicated rows and malformed text."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfspace.sources.tables import SCHEMAS

MIDNIGHT = datetime(2025, 3, 25)
LAST_INSTANT = datetime(2025, 3, 24, 23, 59, 59, 999_999)
LONG_AGO = datetime(1969, 12, 31, 23, 59, 59)

# Maps each CSV line to its expected parse status, assuming it is not the first line of its file.
CSV_LINES = {
    "0.25 , -0.5 , 1\r": "ok",
    "\t+.5\t,\t5.e-1\t,\t1.0": "ok",
    "1E-400,-0,-0.0 # 1,2,3": "ok",
    "0.1,0.2,10e-1": "ok",
    "": "blank",
    " \t\r": "blank",
    "# 0.1,0.2,1": "blank",
    "feature1,feature2,label": "not_number",
    "0.1,0.2": "field_count",
    "0.1,0.2,1,": "field_count",
    "0.1;0.2;1": "field_count",
    "0.1,0.2#,1": "field_count",
    "\x0b": "field_count",
    "0.1,0.2,1\r" * 3000: "field_count",
    ",,": "not_number",
    "nan,0.2,1": "not_number",
    "0.1,-inf,1": "not_number",
    "1e999,0.2,1": "not_number",
    "0.1,0.2,1e999": "not_number",
    "0.25d,0.2,1": "not_number",
    "0x1p-1,0.2,1": "not_number",
    "−0.1,0.2,1": "not_number",
    "١,0.2,1": "not_number",
    "0.1,0.2,1 ": "not_number",
    "0.1, 0.2,1": "not_number",
    '"0.1","0.2","1"': "not_number",
    "0.1 0.2,0.3,1": "not_number",
    ".,1e,1": "not_number",
    "9" * 5000 + "x,0.2,1": "not_number",
    "0.1,0.2,2": "bad_label",
    "0.1,0.2,0.5": "bad_label",
}

_HALVES = [0.5] * 39

EXTRA_ROWS = {
    "animal_readings": [
        *[(-1, -1, None, MIDNIGHT, MIDNIGHT, 6.5, 6.5, 1)] * 900,
        *[
            (-1000 - n, -2, -7, LAST_INSTANT, MIDNIGHT, 5.0 + n % 4, 8.0 - n % 3, n % 2)
            for n in range(600)
        ],
        (-2, -1, -7, None, LAST_INSTANT, 7.0, 6.0, 0),
        (-3, -3, -8, None, MIDNIGHT, 0.0, -0.0, 0),
        (-4, -3, -9, LONG_AGO, MIDNIGHT, 40.0, -30.0, 0),
        (-5, -4, -10, MIDNIGHT, MIDNIGHT, nan, 5.0, 1),
        (-6, -4, -7, MIDNIGHT, MIDNIGHT, -50.0, inf, None),
        (-7, -5, -7, MIDNIGHT, MIDNIGHT, None, None, 7),
        (2**63 - 1, -5, -10, MIDNIGHT, LONG_AGO, 8.0, 5.0, 1),
    ],
    "shelters": [
        (-7, "a", "", "pets_diagonal"),
        (-8, "b", "Coast", "ring_main"),
        (-9, "c", None, "PETS_MAIN"),
    ],
    "ring_points": [
        *[(-100 - n, None, 0.75, -0.75, 1) for n in range(150)],
        (-1, -1, 0.0, 0.0, 1),
        (-2, -2, -0.9, 0.999, 0),
        (-3, -2, 5e-324, -0.0, 1),
        (-4, -3, nan, -inf, 1),
        (-5, -3, None, inf, None),
        (-6, -3, 1.25, 0.1 + 0.2, 9),
    ],
    "csv_lines": [
        *[
            ("odd lines.csv", line_no, text)
            for line_no, text in enumerate(CSV_LINES, start=1)
        ],
        ("_hidden/../name:%20+.csv", 1, " feature1 ,feature2,\tlabel\r # header"),
        ("_hidden/../name:%20+.csv", 2, "0.5,0.5,0"),
        ("capitals.csv", 1, "Feature1,Feature2,Label"),
        ("", 1, ""),
    ],
    "positive_points": [
        (-1, -1, 0, 0),
        (-2, -2, 3, 3),
        (-3, -3, None, 1),
        (-4, -1, 0, 0),
    ],
    "negative_points": [(-1, -1, 0, 0), (-2, -4, -3, 2), (-3, -3, 1, None)],
    "feature_rows": [
        (-1, None),
        (-2, []),
        (-3, [1.0]),
        (-4, [*_HALVES, 0.5, -0.0]),
        (-5, [*_HALVES, None, 1.0]),
        (-6, [None, *_HALVES[1:], nan, 1.0]),
        (-7, [*_HALVES, -inf, None]),
        (-8, [*_HALVES, 0.5, None]),
        (-9, [*_HALVES, 0.5, nan]),
        (-10, [*_HALVES, 0.5, 1.0, None]),
        (-11, [*_HALVES, 25.0, 1.0]),
    ],
    "employees": [
        *[(-1, None, None, None, None, None, None)] * 200,
        (-2, "\U0001f31f", "a`b.c", "", -10, nan, 1),
        (-3, "～", "A`B.C", " ", 9, 3.0, 0),
        (-4, "null", "x" * 700, "", 2**62, inf, 0),
    ],
    "new_hires": [
        *[(-1, None, None, None, None, 1.0)] * 3,
        (-2, "～", "never seen", "nor this", 9, 2.0),
        (-3, "never seen", "A`B.C", " ", 9, 2.0),
        (-4, "null", "a`b.c", "", 9, nan),
    ],
    "linear_models": [
        ("pets_thirds", "pets", 1, [0.0, 0.3, -0.3]),
        ("ring_steep", "ring", 1, [0.0, 4096.0, 4096.0]),
    ],
    "candidate_lines": [
        (-2, 0.0, -0.7, 0.7),
        (-1, 0.0, -0.7, 0.7),
        (-3, 0.0, 0.0, 0.0),
    ],
    "embeddings": [
        (-1, None, 1),
        (-2, [0.1] * 63, 1),
        (-3, [0.1] * 63 + [None], 1),
        (-4, [0.1] * 64, -5),
    ],
    "lineitem": [(-1, None, 0.1), (-1, 50_000.0, 0.0), (-1, 60_000.0, nan)],
}


def write_awkward_tables(source_dir: Path, target_dir: Path) -> None:
    for name, schema in SCHEMAS.items():
        columns = [field.split()[0] for field in schema.split(", ")]
        table = pq.read_table(source_dir / f"{name}.parquet", columns=columns)
        edge_cases = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in EXTRA_ROWS[name]],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
