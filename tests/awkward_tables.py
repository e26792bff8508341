"""Small test tables of edge-case values that tend to break jobs.

All data here, including the malformed CSV and JSON lines, is synthetic.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyframe.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import arrow_table

NAN, INFINITY = float("nan"), float("inf")
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

INVOICES = [
    "536365",
    "0536365",
    " 536365",
    "C536365",
    "+7",
    "\t-8\n",
    "9.0",
    "1e3",
    "٣",
    "",
    None,
]
CODES = [
    "DOT",
    "DOT",
    "dot",
    "DOT ",
    "85123A",
    "22",
    "9" * 20,
    "null",
    "é",
    "🎁",
    "￿",
    "",
    None,
]
DESCRIPTIONS = [
    "WHITE METAL LANTERN",
    " WHITE  METAL LANTERN ",
    "DOTCOM POSTAGE",
    "LAYERED BLUEBELL GREEN GREEN",
    "🎁 BLACKWHITE",
    "two-tone red\tjug ",
    'SPOOL 12", A\\B/C\nBOXED',
    "Straße İADE",
    "LONG" * 2000 + " RED",
    "   ",
    "",
    None,
]
QUANTITIES = [1, 1, 2, 3, 12, 0, -4, 2**31 - 1, -(2**31), None]
PRICES = [
    2.5,
    3.5,
    -2.5,
    1.005,
    0.49999999999999994,
    0.0,
    -0.0,
    250.0,
    600.0,
    600.01,
    1e-7,
]
PRICES += [NAN, INFINITY, -INFINITY, None]
CUSTOMERS = [7, 7, 7, 8, 9, 10, 11, 12, 0, -1, 2**53 + 1, None]
COUNTRIES = ["USA", "usa", "Velmora", "Velmora ", "Velmora_", "St. Orrivan"]
COUNTRIES += ["`a`", "null", "", None]
DATE_TEXTS = [
    "12/6/2011 8:26",
    "12/06/2011 08:26",
    "12/5/2011 23:59",
    "3/13/2011 2:30",
    "2/29/2012 0:00",
    "2/29/2011 0:00",
    "13/6/2011 9:00",
    "12/6/2011 24:00",
    "12/6/2011 9:60",
    "12/6/2011 9:5",
    "12/6/11 9:00",
    "12/6/0000 9:00",
    "1/1/0001 0:00",
    "10/10/1582 0:00",
    "12/6/2011 8:26\n",
    " 12/6/2011 8:26",
    "12/6/2011 8:26:00",
    "2011-12-06 08:26:00",
    "2011-12-06 08:26:60",
    "2011-12-06T08:26:00",
    "2011-12-06",
    "2011",
    "",
    None,
]
TIMES = [
    datetime(2011, 3, 13, 2, 30),
    datetime(2011, 3, 13, 23, 59, 59, 999999),
    datetime(2011, 3, 14),
    datetime(1969, 12, 31, 23, 59),
    datetime(1500, 3, 1),
    None,
]
FLIGHT_COUNTRIES = [
    "United States",
    "United States",
    "Croatia",
    "CROATIA",
    "Île",
    "A",
    "B",
    "🎁",
    "",
    None,
]
COUNTS = [1, 1, 1, 0, -3, 2, 17, 2**40, None]
ENTRY_TEXTS = [
    "2016-01-01",
    "2017-05-22",
    "2016-02-29",
    "2017-02-28",
    "2017-01-31",
    "2017-20-12",
]
ENTRY_TEXTS += [
    "2017-12-12",
    "2017-13-12",
    "2018-1-1",
    "2018-31-02",
    "+2018-01-01",
    "2018-01-01 ",
]
ENTRY_TEXTS += ["2018-01-01 00:00:00", "2099-12-31", "to be agreed", "", None]

CSV_LINES = [
    HEADER,
    "",
    " ",
    ",,,,,,,",
    '"","","","","","","",""',
    '1,DOT,"POSTAGE, ""FAST""",1,{time},700,17850.0,"Tavessa, Republic of"',
    '2,DOT,,"-2",{time},+.5,-3,A\\',
    '3,B,"ENDS IN \\",+2147483647,{time},1e-3,9223372036854775807.0, padded ',
    'C4,,12" RULER,007,,5.,,🎁',
    ',,"""",1,{time},1,1,X',
    '5,B,"' + 'LONG, ""TEXT"" ' * 2000 + '",1,{time},1,1,X',
    '6,B,"left open,1,{time},1,1,X',
    '6,B,x,1,{time},1,1,"left open',
    '6,B,"goes" on,1,{time},1,1,X',
    "6,B,x,1,{time},1,1",
    "6,B,x,1,{time},1,1,X,",
    "7,B,x,2147483648,junk,free,guest,X",
    "7,B,x,1.0,{time},1,1,X",
    "7,B,x, 1,{time},1,1,X",
    "8,B,x,1,2011-02-30 10:00:00,1,1,X",
    "8,B,x,1,2011-02-03,1,1,X",
    "8,B,x,1,1/1/0001 0:00,1,1,X",
    "9,B,x,1,{time},NaN,1,X",
    "9,B,x,1,{time},1d,1,X",
    "9,B,x,1,{time},.,1,X",
    "10,B,x,1,{time},1,1.5,X",
    "10,B,x,1,{time},1,1.00,X",
    "10,B,x,1,{time},1,.0,X",
    "10,B,x,1,{time},1,9223372036854775808,X",
]
CSV_FILES = [
    "s/a.csv",
    "b.csv",
    "s 1/c+%20[1].csv",
    "s/a.csv.tmp",
    "s.csv/a",
    "s/A.CSV",
]

FLIGHT_LINES = [
    '{"DEST_COUNTRY_NAME":"A","ORIGIN_COUNTRY_NAME":"A","count":1}',
    ' { "count" : 0 , "ORIGIN_COUNTRY_NAME" : "Croatia" } ',
    '{"count":-9223372036854775808,"ORIGIN_COUNTRY_NAME":"\\u00cele \\"x\\" \\\\"}',
    '{"\\u0063ount":3,"DEST_COUNTRY_NAME":"","ORIGIN_COUNTRY_NAME":"12","":true}',
    '{"count":4,"DEST_COUNTRY_NAME":"{\\"a\\":1}","inner":{"count":"x"},"list":[1,"s"]}',
    '{"count":9223372036854775808,"mixed":1,"share":1}',
    '{"count":12.0,"mixed":"1","share":0.5}',
    '{"count":1e2,"never":null}',
    '{"count":"12"}',
    '{"count":true}',
    '{"count":null,"DEST_COUNTRY_NAME":"B"}',
    '{"Count":5,"DEST_COUNTRY_NAME":null}',
    '{"count":5,"DEST_COUNTRY_NAME":7}',
    '{"count":5,"ORIGIN_COUNTRY_NAME":["A"]}',
    "{}",
    "",
    " \t",
]
BROKEN_JSON = [
    '{"count":1,"myJSONKey":{"myJSONValue":[1,2]}',
    '{"count":1,"myJSONKey":1} and more',
    '{"count":1}{"count":2}',
    '{"count":1},{"count":2}',
    '{"count":1}]}',
    '{"count":1,}',
    '{"count":01}',
    '{"count":NaN}',
    '{"count":1,"a":"raw\ttab"}',
    '{"count":1,"a":"cut\t}',
    '{"count":1,"a":["\\x"]}',
    "{'count':1}",
    "{count:1}",
    '[{"count":1}]',
    "null",
    "12",
    '"text"',
    "# transfer resumed",
]
JSON_FILES = ["r/2015-summary.json", "2010-summary.json", "r/x2015-summary.json"]
JSON_FILES += [
    "r/all-summary.json",
    "r/2015-summary.json.old",
    "2011/2012-summary.json",
]

MESSAGES = [
    '{"InvoiceNo":"1","Description":" a\\n\\u00e9 ","myJSONKey":{"myJSONValue":[1,2,3]}}',
    '{ "myJSONKey" : { "z" : "a b", "myJSONValue" : [ 1, { "b" : 1, "a" : [ ] } ] } }',
    '{"InvoiceNo":4,"Description":{"b":true,"a":null},"myJSONKey":{"myJSONValue":[1,null]}}',
    '{"invoiceno":"5","replaces":{"InvoiceNo":"6"},"myJSONKey":{"myJSONValue":[1,"null"]}}',
    '{"InvoiceNo":"","Description":null,"myJSONKey":{"myJSONValue":[1]}}',
    '{"myJSONKey":{"myJSONValue":"[1,2]"}}',
    '{"myJSONKey":{"myJSONValue":{"1":2}}}',
    '{"myJSONKey":{"myjsonvalue":[1,2]}}',
    '{"myJSONKey":"{\\"myJSONValue\\":[1,2]}"}',
    '{"myJSONKey":[{"myJSONValue":[1,2]}]}',
    '{"myJSONKey":""}',
    '{"myJSONKey":null}',
    "{}",
    "",
    None,
]


def write_table(data_dir: Path, name: str, rows: list[tuple], files: int = 1) -> None:
    """Write rows to a table declared in ``TABLE_SCHEMAS``, split across ``files`` Parquet files."""
    path = Path(table_path(data_dir, name))
    path.mkdir(parents=True)
    for part in range(files):
        table = arrow_table(rows[part::files], TABLE_SCHEMAS[name])
        pq.write_table(table, path / f"part-{part}.parquet")


def write_empty_tables(data_dir: Path) -> None:
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(11)

    def sample_rows(count: int, *choices: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
        return rows + rows[: count // 10] + [rows[0]] * (count // 2)

    def add_ids(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(range(-50, 10**12), len(rows))
        return [(row_id, *row) for row_id, row in zip(sorted(ids), rows)]

    def make_file_rows(
        names: list[str], lines: list[str], basename: str
    ) -> list[tuple]:
        single_line_files = [
            (f"alone/{i}/{basename}", line) for i, line in enumerate(lines)
        ]
        return add_ids(
            [(name, line) for name in names for line in lines] + single_line_files
        )

    def make_csv_rows(time: str) -> list[tuple]:
        return make_file_rows(
            CSV_FILES, [line.format(time=time) for line in CSV_LINES], "a.csv"
        )

    before_date = (INVOICES, CODES, DESCRIPTIONS, QUANTITIES)
    after_date = (PRICES, CUSTOMERS, COUNTRIES)
    null_or_nan_rows = [(None,) * 8, (None,) * 8, (None,) * 5 + (NAN, None, None)]
    delivery_dates = [date(2011, 3, 13), date(2011, 6, 1), date(2999, 1, 1)]
    unreachable_routes = [
        ("Far", "Farther", 5, 2015),
        ("Farther", "Far", 5, 2015),
        ("End", "B", 1, 2015),
    ]
    messages = add_ids([(text,) for text in MESSAGES + BROKEN_JSON])
    tables = {
        "invoice_lines": sample_rows(2000, *before_date, DATE_TEXTS, *after_date)
        + null_or_nan_rows,
        "day_lines": add_ids(
            sample_rows(1000, delivery_dates, *before_date, TIMES, *after_date)
        ),
        "flight_counts": sample_rows(
            1000, FLIGHT_COUNTRIES, FLIGHT_COUNTRIES, COUNTS, [2009, 2010, 2015]
        )
        + unreachable_routes,
        "day_csv_lines": make_csv_rows("2011-03-13 02:30:00"),
        "history_csv_lines": make_csv_rows("3/13/2011 2:30"),
        "flight_json_lines": make_file_rows(
            JSON_FILES, FLIGHT_LINES + BROKEN_JSON, "2013-summary.json"
        ),
        "json_messages": messages + messages[:3],
        "date_entries": add_ids(
            sample_rows(300, ENTRY_TEXTS, ENTRY_TEXTS, ENTRY_TEXTS)
        ),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows, files=3)
