"""Generate small synthetic input tables with a high rate of edge cases.

Values have low cardinality, so keys repeat and collide. The data includes nulls in every nullable
column, a date shared by train and test, and one skewed wave with a third of the actions.
"""

import csv
import io
import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from nextstop.schemas import ACTION, COURIER, DISTANCE, ORDER
from nextstop.sources.inputs import SCHEMAS

DAYS = {
    "train": ["20240220", "20240228", "20240229", "20240301"],
    "test": ["20240301", "20240303"],
}
WAVES = [(12, 11), (121, 1), (12, 0), (-3, 2), (2**62 + 1, 0)]
HOT_WAVE = ("train", "20240228", 12, 0)

EDGE_CASE_ACTION_TYPES = [None, "pickup", "PICKUP ", "", "nan", 'a,"b"', "two\nlines"]
TEXTS = [
    None,
    "",
    " ",
    "nan",
    "all",
    "Z",
    "b",
    "10",
    "9",
    "é",
    "～",
    "🌧",
    "back\\slash",
]
LENGTHS = [None, 0.0, -5.0, 0.25, 100.0, 100.0, 400.0, 499.0, 500.0, 1200.0, 250_000.0]
COORDINATES = [None, 0.0, -140.123456, 1.25e-7, 3e21]
BAD_NUMBERS = [
    "1.5x",
    " 7",
    "7 ",
    "nan",
    "inf",
    "1e999",
    "9223372036854775808",
    "1d",
    "٣",
    "+",
]
MISSING_LINE_NUMBERS = (30, 31)
EDGE_CASE_FILE_NAMES = [
    "_20240223.txt",
    ".action_20240223.txt",
    "action_20240224.txt._COPYING_",
    "action_20240224_10:30%3A.txt",
    "action_20240225.txt.bz2",
    "=action_20240225.txt=",
]

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def write_tables(folder, tables):
    """Write a mapping of table name to row dicts as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.replace("`", "").split() for column in ddl.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    actions = []
    distances = []
    orders = []
    couriers = []
    for dataset, days in DAYS.items():
        for day in days:
            for courier, wave in WAVES:
                key = dict(
                    dataset=dataset, file_date=day, courier_id=courier, wave_index=wave
                )
                wave_actions = _generate_wave(rng, key)
                actions += wave_actions
                distances += _generate_legs(rng, key, wave_actions)
                orders += _generate_orders(rng, wave_actions)
                couriers += _generate_couriers(rng, key)
    rng.shuffle(actions)
    for i, row in enumerate(actions):
        row["line_id"] = 3 * i - 50
    rng.shuffle(actions)
    entities = [
        (ACTION, actions),
        (DISTANCE, distances),
        (ORDER, orders),
        (COURIER, couriers),
    ]
    tables = {
        "wave_actions": actions,
        "stop_distances": distances,
        "delivery_orders": orders,
        "courier_days": couriers,
        "file_lines": _generate_line_archive(rng, entities),
        "action_outcomes": _generate_reports(rng, actions),
    }
    write_tables(folder, tables)


def _maybe_edge_case(rng, default, edge_cases, probability=0.07):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_time(rng, day):
    midnight = datetime.strptime(day, "%Y%m%d").replace(tzinfo=timezone.utc).timestamp()
    timestamp = (
        int(midnight) + 72_000 + 1800 * rng.randrange(12) + rng.choice([0, 0, 1])
    )
    return _maybe_edge_case(rng, timestamp, [None, 0, -4])


def _generate_wave(rng, key):
    is_hot_key = tuple(key.values()) == HOT_WAVE
    n_rows = 150 if is_hot_key else rng.choice([1, 5, 6, 7, 9, 12, 16, 20])
    order_ids = rng.sample(range(60), 8 if is_hot_key else n_rows // 2 + 1)
    pending_rate = rng.choice([0, 0.5, 0.6, 0.7, 1]) if key["dataset"] == "test" else 0
    return [
        {
            **key,
            "courier_id": _maybe_edge_case(rng, key["courier_id"], [None], 0.02),
            "wave_index": _maybe_edge_case(rng, key["wave_index"], [None], 0.02),
            "tracking_id": _maybe_edge_case(rng, rng.choice(order_ids), [None]),
            "courier_wave_start_lng": rng.choice(COORDINATES),
            "courier_wave_start_lat": rng.choice(COORDINATES),
            "action_type": _maybe_edge_case(
                rng, rng.choice(["PICKUP", "DELIVERY"]), EDGE_CASE_ACTION_TYPES, 0.12
            ),
            "expect_time": _maybe_edge_case(
                rng, _random_time(rng, key["file_date"]), [0], pending_rate
            ),
        }
        for _ in range(n_rows)
    ]


def _generate_legs(rng, key, actions):
    stops = [
        *dict.fromkeys((row["tracking_id"], row["action_type"]) for row in actions)
    ]
    stops.append((999, "PICKUP"))
    repeat_counts = rng.choice([[0, 0, 0, 1], [0, 1, 1, 2], [1, 1, 1, 2]])
    columns = ("tracking_id", "source_type", "target_tracking_id", "target_type")
    return [
        {
            **key,
            **dict(zip(columns, source + target)),
            "leg_distance": rng.choice(LENGTHS),
        }
        for source in stops
        for target in stops
        for _ in range(rng.choice(repeat_counts))
    ]


def _generate_orders(rng, actions):
    orders = []
    for action in rng.sample(actions, min(len(actions), 3)):
        order = {
            **action,
            **{
                name: rng.choice(TEXTS)
                for name in ("weather_grade", "aoi_id", "shop_id")
            },
            "promise_deliver_time": _random_time(rng, action["file_date"]),
            "estimate_pick_time": _random_time(rng, action["file_date"]),
            "order_note": rng.choice(
                [None, 'ring "twice", then wait\\', '"', "x," * 3000]
            ),
        }
        orders += [order] * rng.choice([1, 1, 1, 2])
    return orders


def _generate_couriers(rng, key):
    return [
        {
            **key,
            "courier_id": _maybe_edge_case(rng, key["courier_id"], [None]),
            "courier_level": rng.choice([None, 2, 2, 10]),
            "courier_speed": rng.choice([None, 0.0, 4.5, 4.5, 4.5]),
            "vehicle": rng.choice(["bike", "e-bike, cargo"]),
        }
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _generate_reports(rng, actions):
    """Generate reports with missing rows, duplicates, tied or null times, and non-pending stops."""
    reports = [
        row for row in actions for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]
    return [
        {
            **row,
            "report_id": 2 * i - 99,
            "done_time": _random_time(rng, row["file_date"]),
        }
        for i, row in enumerate(rng.sample(reports, len(reports)))
    ]


def _generate_line_archive(rng, entities):
    files = {
        "train/action/action_20240222.txt": [",".join(ACTION.columns)],
        "train/courier/courier_20240230.txt": ["courier_id", "5"],
        "test/action/undated.txt": ["courier_id,wave_index,expect_time", "1,0,0"],
        **{
            f"train/action/{name}": ["courier_id,wave_index", "1,0", "2,0"]
            for name in EDGE_CASE_FILE_NAMES
        },
        "train/action/old/action_20240228.txt": ["courier_id", "1"],
        "train/_notes/.a b+c%41.v2.txt": ["a note"],
        "train/backup/action_20240228.txt.bak": ["a backup"],
        "test/readme.TXT": ["a note"],
    }
    for entity, rows in entities:
        rows_by_file = {}
        for row in rows:
            name = (
                f"{entity.name}_{row['file_date']}{rng.choice(['', '', '_é +1'])}.txt"
            )
            rows_by_file.setdefault(
                f"{row['dataset']}/{entity.name}/{name}", []
            ).append(row)
        files.update(
            {
                path: _lines(rng, entity, file_rows)
                for path, file_rows in rows_by_file.items()
            }
        )
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if line_no not in MISSING_LINE_NUMBERS
    ]


def _lines(rng, entity, rows):
    """Generate CSV lines with schema drift and deliberately malformed records."""
    header = [
        *entity.columns,
        *rng.choice([[], ["vehicle"], ["export.batch", "Line_No"]]),
    ]
    if rng.random() < 0.3:
        header = rng.sample(header, len(header) - rng.randrange(2))
    lines = [",".join(header)]
    for row in rows:
        fields = [
            _maybe_edge_case(rng, row.get(name), BAD_NUMBERS, 0.01) for name in header
        ]
        buffer = io.StringIO()
        quoting = _maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        line = buffer.getvalue().replace("\n", " ")
        lines.append(_maybe_edge_case(rng, line, ["", " ", f"{line},", "1", lines[0]]))
    return lines
