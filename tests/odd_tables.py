"""Build a copy of the smallest tables with extra nulls, non-finite numbers, hot keys and handwritten edge cases.

All added rows, including the malformed CSV records and dates, are synthetic test data.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "air_readings": ["reading_id", "station_id"],
    "store_demand": ["row_id", "store_id", "item_id"],
    "meal_orders": ["row_id", "center_id", "meal_id"],
    "retail_months": ["row_id"],
    "user_activity": [
        "row_id",
        "user_id",
        "sessions",
        "active_days",
        "is_churner",
        "d3_come",
        "is_purchaser",
    ],
    "factory_orders": [
        "row_id",
        "expected_qty",
        "last_year_qty",
        "next_day_qty",
        "backlog_qty",
        "planned_qty",
    ],
    "csv_records": ["record_id", "file_id", "dataset_key", "record_text"],
    "scored_values": [
        "score_id",
        "model_id",
        "split_name",
        "step_no",
        "actual",
        "predicted",
    ],
    "scored_labels": ["score_id", "model_id", "split_name"],
    "run_configs": ["run_id"],
    "press_cycles": ["row_id", "ticket_no", "line_no", "press_id"],
}

HOT_KEYS = {
    "air_readings": {"station_id": 1},
    "store_demand": {"store_id": 1, "item_id": 100},
    "meal_orders": {"center_id": 100, "meal_id": 100, "week_no": 7},
    "retail_months": {"supplier": 'Hot, "Quoted" `Ltd.`\\ '},
    "scored_labels": {"model_id": 1},
    "press_cycles": {"press_id": 1},
}

MALFORMED_RECORDS = [
    'M-1,2021-01-01 00:00:00,1e3,+5,TRUE,"a ""b"", c\nd"',
    '"M-2","NA","","null",,\\',
    "M-3,2021-02-30 00:00:00",
    "M-4,2021-01-01 24:00:00",
    "M-5,,.5,9223372036854775808",
    "M-6,, 1.5",
    "M-7,,Infinity",
    'M-8,,1.,"7\n"',
    'M-9,ab"c',
    '"M-10"x,',
    '"M-11',
    "M-12,,,,,,",
    ",",
    '""',
    'M-13,,,,,"' + 'long "" text, ' * 20_000 + '"',
]
EDGE_CASE_FILES = [
    ("power", ["meter,read time,load,amps,on peak,remark", *MALFORMED_RECORDS]),
    ("power", ["", "M-1,,2.5"]),
    ("air", ['bad"header,x', "1,2"]),
    (
        "air",
        ["a___b,a__ b,, x'y,n", "01,1,,True,0", "02,2,,1,1", "", "3,3,3,3,3,3", "03,3"],
    ),
    ("air", ["n,m", "0,1", "1,2", "1,2"]),
]
EDGE_CASE_SIGNUPS = [
    "2020-2-29",
    "2021-2-29",
    "13/1/2021 23:59:59",
    "12/13/2021",
    "13/13/2021",
    "2021/01-01",
    "0999-01-01",
    "2021-01-01 24:00:00",
    "2021-01-01 1:00:00",
    "2021-01-01\n",
    "0/1/2021",
    "1:2:2021",
    "２０２１-01-01",
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write an edge-case copy of each table as a directory of two Parquet files, in random row order."""
    rng = np.random.default_rng(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        key = table.column_names[0]
        rows = list({row[key]: row for row in table.to_pylist()}.values())
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(HOT_KEYS.get(name, {}))
            for field in table.schema:
                if field.name not in non_null_columns and rng.random() < 0.04:
                    special_values = (
                        [None, np.nan, np.inf, -np.inf]
                        if pa.types.is_floating(field.type)
                        else [None]
                    )
                    row[field.name] = special_values[rng.integers(len(special_values))]
        next_id = max(row[key] for row in rows) + 1
        rows += [
            {**rows[0], **overrides, key: next_id + n}
            for n, overrides in enumerate(_edge_case_rows(name))
        ]
        if key == "score_id":
            rows += rows[::9] + [rows[3]] * (len(rows) // 2)
        shuffled = pa.Table.from_pylist(rows, table.schema).take(
            rng.permutation(len(rows))
        )
        (table_dir := target_dir / f"{name}.parquet").mkdir()
        pq.write_table(shuffled[: len(rows) // 2], table_dir / "first.parquet")
        pq.write_table(shuffled[len(rows) // 2 :], table_dir / "second.parquet")


def _edge_case_rows(table_name: str) -> list[dict]:
    if table_name == "csv_records":
        return [
            {"file_id": -1 - n, "dataset_key": key, "record_text": text}
            for n, (key, texts) in enumerate(EDGE_CASE_FILES)
            for text in texts
        ]
    if table_name == "user_activity":
        return [
            {"signup_text": text, "tier": "", "d3_come": 10 if len(text) > 9 else 2}
            for text in EDGE_CASE_SIGNUPS
        ]
    if table_name == "factory_orders":
        date_times = [
            ("2021-03-14", "02:30:00"),
            ("2021-1-1", None),
            ("2021-01-01", "25:00:00"),
            ("2021-01-01", ""),
        ]
        return [{"order_date": date, "order_time": time} for date, time in date_times]
    if table_name == "retail_months":
        return [
            {"supplier": text, "item_code": text}
            for text in ("", "￿", "\U0001f600", "line\nbreak", "${x}")
        ]
    if table_name == "scored_values":
        scores = [
            (-1, "val", 5.0, 5.0),
            (-1, "val", 5.0, 5.0),
            (-1, "Test", None, 1.0),
            (-2, "test", np.inf, 1.0),
        ]
        scores += [
            (-3, "test", 0.0, 0.0625),
            (-4, "holdout", 1.0, 2.0),
            (-5, "train", 1.0, np.nan),
        ]
        return [
            {
                "model_id": model,
                "split_name": split,
                "step_no": step,
                "actual": actual,
                "predicted": predicted,
            }
            for step, (model, split, actual, predicted) in enumerate(scores)
        ]
    if table_name == "scored_labels":
        return [
            {"actual_label": "", "predicted_label": "macro avg"},
            {"model_id": -1, "split_name": "test"},
        ]
    if table_name == "run_configs":
        valid_config = {
            "task_type": "regression",
            "model_kind": "boosted",
            "source_table": "store_demand",
        }
        valid_config |= {
            "target_col": "units",
            "drop_cols": None,
            "date_col": None,
            "n_hist": 1,
            "fw_steps": 0,
        }
        overrides = [
            {},
            {"train_ratio": np.nan},
            {"val_ratio": 0.0},
            {"drop_cols": [None]},
            {"date_col": ""},
        ]
        return [
            {**valid_config, "train_ratio": 0.9, "val_ratio": 0.1, **override}
            for override in overrides
        ]
    return []
