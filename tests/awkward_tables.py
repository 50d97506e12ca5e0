"""Small synthetic raw tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates, gaps and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from monthmill.functions.calendar import first_day, month_range
from monthmill.jobs.raw import COLUMNS

TICK = timedelta(microseconds=1)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded  ",
    "NULL",
    "null",
    "\\N",
    '"',
    '""',
    'a,"b"\nc',
    "first\r\nsecond",
    "lone\rreturn",
    "ends in a return\r",
    "\n",
    "backslash\\",
    'escaped\\"quote',
    "tab\tand;semicolon",
    "#not a comment",
    "nul\x00byte",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "確認済み 🙂\N{LINE SEPARATOR}",
    "long " * 9000,
]

MONTHS = month_range(202312, 202502)
DAYS = [None, -3, 0, 0, 0, 1, 30, 31, 90, 91, 2**31 - 1, -(2**31)]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.01", "-15.33", "100", "100", "655.36", "999999999999.99"]),
]
CUSTOMERS = [-1, 0, *range(1, 24), *[7] * 12]
CONTRACTS = [*range(70), *[5] * 20, 9000, 9001]
PRODUCTS = ["P1", "P2", "P3", "P4", "P5", "P6", "p1", " P1", "P404", "", None]


def _string_struct(*names):
    return pa.struct([(name, pa.string()) for name in names])


ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "array<string>": pa.list_(pa.string()),
    COLUMNS["web_events"]["device"]: _string_struct("category", "os", "app_version"),
    COLUMNS["web_events"]["params"]: pa.list_(
        _string_struct("param_key", "param_value")
    ),
    COLUMNS["table_specs"]["partitions_types"]: pa.list_(
        _string_struct("col_name", "col_type")
    ),
}


def write_tables(folder, **rows_by_table):
    """Write every raw table from tuples in column order; omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder, seed=1):
    """Write all raw tables with a few hundred rows each."""
    generator = _RowGenerator(seed)
    return write_tables(
        folder, **{name: getattr(generator, name)() for name in COLUMNS}
    )


class _RowGenerator(random.Random):
    def moment(self):
        """Return a timestamp at or near a month, session, week or datetime range boundary."""
        if self.random() < 0.03:
            return self.choice([datetime.min, datetime.max])
        month_start = datetime.combine(
            first_day(self.choice(MONTHS)), datetime.min.time()
        )
        days = timedelta(days=self.choice([0, 0, 2, 7, 9, 14, 30]))
        minutes = timedelta(minutes=self.choice([-30, 0, 0, 30, 45, 60]))
        return month_start + days + minutes + self.choice([-1, 0, 0, 1]) * TICK

    def rows(self, n_rows, *column_specs, copies=True):
        """Generate rows with shuffled IDs, adding duplicate rows if ``copies`` is set.

        Each column spec is either a list to sample from or a callable that returns a value.
        """
        rows = [
            (
                row_id,
                *(
                    spec() if callable(spec) else self.choice(spec)
                    for spec in column_specs
                ),
            )
            for row_id in self.sample(range(n_rows), n_rows)
        ]
        if copies:
            rows += [*self.choices(rows, k=n_rows // 5), *[rows[0]] * (n_rows // 3)]
        return self.sample(rows, len(rows))

    def publico_layout9(self):
        months = [
            *MONTHS[:-1] * 3,
            "202413",
            "2024-1",
            "202411 ",
            "202412\n",
            "0",
            "a/b=c",
        ]
        load_times = [
            datetime(2024, 12, 1) - TICK,
            datetime(2024, 12, 1),
            datetime(2025, 1, 1),
        ]
        due_dates = [None, date(2024, 2, 29), date(1, 1, 1)]
        customers = [*CUSTOMERS, None, None]
        ratings = ["A", "B", "E", "e", "", None]
        return self.rows(
            900,
            CONTRACTS,
            customers,
            months,
            PRODUCTS,
            DAYS,
            AMOUNTS,
            due_dates,
            ratings,
            load_times,
        )

    def publico_layout7(self):
        months = [
            *(int(m) for m in MONTHS if m != "202408"),
            0,
            -202411,
            202413,
            20241,
            2024110,
        ]
        balances = [None, 0, 1, 10000, 65536, -1533, 10**14 - 1, 10**14, -(10**15)]
        load_times = [datetime(2024, 12, 1), datetime(2025, 2, 1)]
        products = ["P1   ", " P1 ", "P5\t", "   ", None]
        valid_dates = [None, "29/02/2024", "05/10/1582"]
        rows = self.rows(
            400,
            CONTRACTS,
            [*CUSTOMERS, None],
            months,
            products,
            DAYS,
            balances,
            valid_dates,
            load_times,
        )
        invalid_dates = [
            "",
            "5/1/25",
            "30/02/2024",
            "01/01/0000",
            "01/01/2025\n",
            "١٠/01/2025",
        ]
        return rows + [
            (
                1000 + i,
                i,
                3,
                self.choice([202406, 202412]),
                "P1",
                0,
                0,
                text,
                load_times[-1],
            )
            for i, text in enumerate(invalid_dates)
        ]

    def credit_contracts(self):
        rates = [None, 0.0, 0.1 + 0.2, 1e-300, -0.05]
        channels = [
            *["dealer's desk"] * 3,
            "Dealer's Desk",
            "dealer's desk ",
            "web",
            None,
        ]
        rows = self.rows(
            70,
            CUSTOMERS,
            PRODUCTS,
            self.moment,
            AMOUNTS,
            [None, 12],
            rates,
            channels,
            copies=False,
        )
        chain = {i: i + 1 for i in range(33)}
        branches_and_cycles = {
            40: 3,
            41: 3,
            42: 9000,
            43: 42,
            44: 44,
            45: 46,
            46: 47,
            47: 45,
            48: 45,
        }
        parents = chain | branches_and_cycles
        return [
            (*r, parents.get(r[0]), EDGE_CASE_STRINGS[r[0] % len(EDGE_CASE_STRINGS)])
            for r in rows
        ]

    def credit_products(self):
        families = ["personal", "vehicle", "card", "unknown", "home", "Payroll"]
        return [(f"P{i}", family, None) for i, family in enumerate(families, start=1)]

    def payments(self):
        due_dates = [None, *(self.moment().date() for _ in range(30))]
        methods = [
            "slip",
            "slip",
            "SLIP",
            " slip ",
            "debit",
            "\tdebit",
            "cash",
            "",
            " ",
            None,
        ]
        branches = ["01", "1", "007", "", "n/a", "hq=2 sul", "50%2F", None]
        return self.rows(
            900,
            CONTRACTS,
            due_dates,
            self.moment,
            self.moment,
            AMOUNTS,
            methods,
            branches,
        )

    def customer_versions(self):
        start_times = [datetime(2019, 1, 1), *(self.moment() for _ in range(15))]
        segments = ["retail", "Retail ", None]
        return self.rows(
            80,
            CUSTOMERS[4:],
            start_times,
            segments,
            ["01", None],
            AMOUNTS,
            copies=False,
        )

    def web_events(self):
        edge_case_times = [
            None,
            datetime(1970, 1, 1),
            datetime(1970, 1, 1) - TICK,
            datetime(2031, 1, 1),
        ]
        event_names = [
            "page_view",
            "Page_View",
            "simulation",
            "proposal",
            "renegotiation_view",
        ]
        devices = [
            None,
            (None, None, None),
            ("mobile", "", "1"),
            ("Mobile", "os", None),
        ]
        values = [
            None,
            "",
            "5",
            "0009",
            "9" * 18,
            "1" * 19,
            "-7",
            "1.5",
            "70\n",
            "٧٠",
            "P1",
            "p1",
        ]
        params = [
            None,
            *((k, v) for k in ("amount", "product", "Amount", None) for v in values),
        ]
        rows = self.rows(
            1500,
            [None],
            [*CUSTOMERS, *[None] * 6],
            lambda: (
                self.moment() if self.random() < 0.9 else self.choice(edge_case_times)
            ),
            self.moment,
            event_names,
            [None, "https://portal.example/?q=a%20b"],
            EDGE_CASE_STRINGS[:-1],
            [None, 0, 2**31 - 1],
            devices,
            lambda: self.choice([None, self.choices(params, k=self.randrange(5))]),
        )
        return [(row[0], _assign_browser_id(row[0], row[2]), *row[2:]) for row in rows]

    def score_lines(self):
        csv_lines = [
            "customer_id;score;scored_on;remark",
            "",
            " ",
            '007;0500;2024-02-29; "kept" ',
            "1;;2024-12-31;\n2;10000;2024-12-31;\r\n3;1;2023-02-29;",
            "4;5;2024-01-01;a;b",
        ]
        json_lines = [
            "  ",
            '{"customer_id": -1, "scored_on": "2024-02-29", "remark": ""}',
            '{"customer_id": "2", "scored_on": "2024-02-29"}\n{"customer_id": 3',
            '{"customer_id": 4, "score": 2147483648, "scored_on": "2024-02-29"}',
        ]
        lines = [
            *(("csv", text) for text in csv_lines),
            *(("json", text) for text in json_lines),
        ] * 2
        return [(i, i % 3, *line) for i, line in enumerate(lines)]

    def build_log(self):
        tables = [
            *(f"t{i}" for i in range(0, 40, 3)),
            "T3",
            "raw",
            "é",
            "🙂",
            "￮",
            "a,b",
            "",
        ]
        states = ["success", "success", "success", "ok", "fail", "FAIL", ""]
        times = [datetime(2025, 1, 1), datetime(2025, 1, 1) + TICK]
        runs = [*range(12), *[0] * 6]
        return self.rows(300, runs, tables, MONTHS[:2], states, times, [None, "x"])

    def table_specs(self):
        names = [f"t{i}" for i in range(40)]
        chain = {i: [names[i - 1], names[0]] for i in range(1, 22)}
        cycles = {
            22: ["t22"],
            23: ["t24", "t5"],
            24: ["t25"],
            25: ["t23"],
            26: ["t25"],
            27: None,
        }
        rows = self.rows(
            len(names),
            [*["parquet"] * 4, "csv", "json", "PARQUET", None],
            ["snappy", "gzip", "bzip2", None, None, "zstd", ""],
            ["overwrite", "append", "append", "append ", None],
            [None, [], ["anomes"], [None]],
            [None, [], [("anomes", "string")], [None]],
            ["s3://lake.invalid/t", "s3://", "S3://lake.invalid/t", None],
            copies=False,
        )
        dependencies = {
            i: self.choices([*names[:i], "raw", None], k=i % 4)
            for i in range(len(names))
        }
        dependencies |= chain | cycles
        return [
            (names[i], path, *settings, dependencies[i]) for i, *settings, path in rows
        ]


def _assign_browser_id(event_id, customer_id):
    """Return a browser ID. Shared IDs link customers 1 to 12 in a chain; others get their own."""
    if customer_id is None:
        return ["", "anonymous", "shared-3", "own-20-0"][event_id % 4]
    if 1 <= customer_id <= 12:
        return f"shared-{customer_id + event_id % 2}"
    return f"own-{customer_id}-{event_id % 2}"
