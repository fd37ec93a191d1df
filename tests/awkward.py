"""Small synthetic test tables covering the edge cases that the source data contracts allow.

They include malformed text, ties, duplicates, negative keys, timestamps before 1970 and in a daylight-saving gap, and
heavy skew towards one line, one timestamp and one record.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_KEY = pa.int64()
_DESCRIPTION_FIELDS = dict.fromkeys(
    ("line", "status", "reason", "delay_time", "route"), _TEXT
)
TABLE_SCHEMAS = {
    "status_records": {"timedetails": _TEXT, **_DESCRIPTION_FIELDS, "landed_at": _TIME},
    "curated_history": {
        "record_id": _KEY,
        "timedetails": _TEXT,
        **_DESCRIPTION_FIELDS,
        "ingestion_timestamp": _TIME,
    },
    "status_snapshot": {"uid": _KEY, "timestamp": _TEXT, **_DESCRIPTION_FIELDS},
    "status_increments": {"uid": _KEY, "timestamp": _TEXT, **_DESCRIPTION_FIELDS},
    "status_archive": {"timestamp": _TIME, **_DESCRIPTION_FIELDS},
    "export_lines": {"file_name": _TEXT, "line_no": _KEY, "content": _TEXT},
    "live_feed": {
        "message_id": _KEY,
        "line": _TEXT,
        "linestatus": pa.list_(_TEXT),
        "timedetails": _TEXT,
        "received_at": _TIME,
    },
}

# Each burst of observations starts shortly before a boundary: a new year or month, the Unix epoch or a DST transition.
BURST_START_TIMES = [
    datetime(1969, 12, 31, 22),
    datetime(2024, 2, 29, 22),
    datetime(2024, 7, 31, 22),
    datetime(2024, 12, 31, 22),
    datetime(2025, 1, 2, 22),
    datetime(2025, 2, 28, 22),
    datetime(2025, 3, 29, 23),
]
LINES = ["Hot"] * 8 + [
    "Amber",
    "Amber",
    "Birch",
    "Birch",
    "amber",
    "Birch ",
    "Étoile",
    "￮",
    "🚇",
    "N/A",
    "",
    None,
]
STATUSES = (
    ["Good Service"] * 5
    + ["Severe Delays"] * 3
    + ["Suspended", "Minor Delays", "good service", "N/A", "", None]
)
REASONS = [
    "N/A",
    "N/A",
    "Signal fault",
    '"Signal fault"',
    'King\'s, "x"',
    "a\\b\r\nc\t",
    "?!",
    "é",
    " n/a",
    "",
    None,
]
DELAYS = [
    "N/A",
    "3 min",
    "12 min",
    "'7 min'",
    "0 min",
    "9999 min",
    "10000 min",
    "-3 min",
    "٣ min",
    "3 min\n",
    "",
    None,
]
DELAYS += ["5-10 min", "1h 20m", " 2.5 MIN"]
ROUTES = [
    "X to Y",
    "X to Y",
    '"X to Y"',
    "Y to Z",
    "Z's to W",
    "'N/A'",
    "N/A",
    '""',
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "31/02/2024 10:00",
    "01/01/2024 24:00",
    "1/1/2024 10:00",
    "01/01/2024 10:00\n",
    "01/01/2024 10:00:30",
    "01/01/0000 10:00",
    "2024/02/30 10:00",
    "2024-01-01T10:00:60Z",
    "2024-01-01T10:00:00+1:00",
    "2024-01-01T10:00:00.Z",
    "2024-01-01 10:00:00",
]
HEADERS = [
    "status_log.timestamp,status_log.line,status_log.status,status_log.reason,status_log.delay_time,status_log.route",
    'route,"status_log.line",desk,timestamp,status,delay_time,reason,desk',
    "timestamp,line,status,reason,delay_time",
    "timestamp,line,status,reason,delay_time,route,status_log.route",
    'timestamp,line,status,reason,delay_time,route,"desk',
    "Timestamp,line,status,reason,delay_time,route",
    "\ufefftimestamp,line,status,reason,delay_time,route",
]
BADLY_QUOTED_LINES = ['a,b"c', 'a,"b', '"a"b,c', "a,b\nc", 'a,"b\r"', "a\r"]
EDGE_CASE_CSV_LINES = [
    *BADLY_QUOTED_LINES,
    "",
    " ",
    ",",
    "," * 9,
    '"",N/A,"N/A",""""',
    HEADERS[0],
]


class _RowGenerator(random.Random):
    def moment(self):
        if self.random() < 0.2:
            return datetime(2025, 3, 30, 1, 30)
        step = self.choice([1, 60, 900])
        return self.choice(BURST_START_TIMES) + timedelta(
            seconds=self.randrange(0, 5 * 3600, step)
        )

    def time_text(self, timestamp, time_format):
        return (
            self.choice(INVALID_TIMESTAMPS)
            if self.random() < 0.1
            else timestamp.strftime(time_format)
        )

    def description(self):
        return tuple(
            self.choice(values) for values in (LINES, STATUSES, REASONS, DELAYS, ROUTES)
        )

    def record(self, time_format="%d/%m/%Y %H:%M"):
        event_time = self.moment()
        lag = timedelta(
            seconds=self.choice(
                [-30, 0, 0.5, 60, 3600, 3601, 7200, 7200.5, 86400, 86401, 10**7]
            )
        )
        return (
            self.time_text(event_time, time_format),
            *self.description(),
            event_time.replace(second=0) + lag,
        )

    def message(self, message_id):
        event_time = self.moment()
        offset_minutes, suffix = self.choice(
            [(0, ""), (0, "Z"), (0, ".9999999999Z"), (90, "+01:30"), (-330, ".5-05:30")]
        )
        formatted_time = self.time_text(
            event_time + timedelta(minutes=offset_minutes), f"%Y-%m-%dT%H:%M:%S{suffix}"
        )
        sampled_statuses = self.choices(STATUSES, k=self.choice([0, 1, 1, 1, 1, 3]))
        statuses = [status and f'[\\"{status}\\"]' for status in sampled_statuses]
        return (
            message_id,
            self.choice(LINES),
            None if self.random() < 0.05 else statuses,
            formatted_time,
            event_time,
        )

    def export_line(self):
        if self.random() < 0.3:
            return self.choice(EDGE_CASE_CSV_LINES)
        fields = [value or "" for value in self.record()[:6]]
        return ",".join(
            '"' + value.replace('"', '""') + '"' if self.random() < 0.7 else value
            for value in fields
        )


def generate_edge_case_rows(rows, seed=7):
    generator = _RowGenerator(seed)
    records = [generator.record() for _ in range(rows)]
    hot_record = (
        "30/03/2025 01:30",
        "Hot",
        "Suspended",
        None,
        "5 min",
        "X to Y",
        datetime(2025, 3, 30, 2),
    )
    records += [hot_record] * (rows // 3)
    records += records[: rows // 10]

    history = [generator.record() for _ in range(rows // 3)] + records[: rows // 10]
    history = [
        record for record in history + history[: rows // 20] if record[5] is not None
    ]
    snapshot = [(3 * i - 50, *generator.record()[:6]) for i in range(rows // 3)]
    increments = [
        (2 * i + rows - 150, *generator.record("%Y/%m/%d %H:%M")[:6])
        for i in range(rows // 3)
    ]
    if rows:
        snapshot[0] = (-50, "05/03/2024 10:07", "N/A", "same", None, "", "X to Y")
        increments.append((-50, "2024/03/05 10:07", None, "same", "N/A", "", "X to Y"))

    messages = [generator.message(5 * i - 20) for i in range(rows)]
    messages += messages[: rows // 10] + messages[:1] * (rows // 5)

    files = {
        f"file {i}+%.csv": [header] for i, header in enumerate(HEADERS if rows else [])
    }
    for lines in files.values():
        lines += [generator.export_line() for _ in range(rows // 15)]
    exports = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    if rows:
        exports += [
            ("_again.csv", line_no, line)
            for name, line_no, line in exports
            if name.startswith("file 0")
        ]
        exports += [
            ("only header.csv", 1, HEADERS[0]),
            ("no header.csv", 2, HEADERS[0]),
            ("no header.csv", 3, "a,b"),
        ]

    tables = {
        "status_records": records,
        "curated_history": [(i**5 - 3, *record) for i, record in enumerate(history)],
        "status_snapshot": snapshot,
        "status_increments": increments,
        "status_archive": [
            (generator.choice([None, generator.moment()]), *generator.description())
            for _ in range(rows // 10)
        ],
        "export_lines": exports,
        "live_feed": messages,
    }
    for table in tables.values():
        generator.shuffle(table)
    return tables


def write_edge_case_tables(output_dir, rows=1500, seed=7):
    for name, table in generate_edge_case_rows(rows, seed).items():
        schema = pa.schema(TABLE_SCHEMAS[name])
        row_dicts = [dict(zip(schema.names, row)) for row in table]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
