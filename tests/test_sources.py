"""Tests for reading payloads and CSV. All test data, including malformed input, is synthetic."""

import csv
import io
from datetime import date

import pytest
from tests.support import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_candle,
    make_coin,
    rows,
    table,
)
from wickline.schemas import COINS_SCHEMA, PRICES_SCHEMA, TABLE_SCHEMAS
from wickline.sources.csv import (
    get_invalid_records,
    get_valid_records,
    parse_csv_texts,
    read_csv,
)

PAYLOADS = [
    ("coin", ' {"id": "a", "symbol": "", "extra": [1], "name": 5} \n', "sound", 1),
    (
        "coin",
        '{"description": "flat", "links": [], "id": "a", "symbol": "s"}',
        "sound",
        1,
    ),
    ("coin", '{"id": 5, "symbol": "s"}', "wrong_shape", None),
    ("coin", '{"ID": "a", "symbol": "s"}', "wrong_shape", None),
    ("coin", '[{"id": "a", "symbol": "s"}]', "wrong_shape", None),
    ("coin", "{'id': 'a', 'symbol': 's'}", "not_json", None),
    ("ohlc", "[]", "sound", 0),
    ("ohlc", "[[1, 2, null, 4e-3, -5], [2.0, 1, 1, 1, 1]]", "sound", 2),
    ("ohlc", "[[1, 2, 3, 4]]", "wrong_shape", None),
    ("ohlc", "[[1.5, 2, 3, 4, 5]]", "wrong_shape", None),
    ("ohlc", "[[null, 2, 3, 4, 5]]", "wrong_shape", None),
    ("ohlc", '[[1, 2, 3, 4, "5"]]', "wrong_shape", None),
    ("ohlc", '[[1, 2, 3, 4, "NaN"]]', "wrong_shape", None),
    ("ohlc", "[[1, 2, 3, 4, true]]", "wrong_shape", None),
    ("ohlc", "[null]", "wrong_shape", None),
    ("ohlc", "null", "wrong_shape", None),
    ("ohlc", "[[1, 2, 3, 4, NaN]]", "not_json", None),
    ("ohlc", "[] []", "not_json", None),
    ("ohlc", "[],[]", "not_json", None),
    ("ohlc", "[]]", "not_json", None),
    ("ohlc", " ", "not_json", None),
    ("ohlc", None, "not_json", None),
    (
        "market_chart",
        '{"total_volumes": [[1, null]], "market_caps": [], "prices": 0}',
        "sound",
        1,
    ),
    (
        "market_chart",
        '{"total_volumes": [[1, "x"]], "market_caps": []}',
        "wrong_shape",
        None,
    ),
    ("market_chart", '{"total_volumes": []}', "wrong_shape", None),
    ("OHLC", "[]", "wrong_shape", None),
]

EDGE_CASE_TEXTS = [
    ' a,"b" ',
    "x\r\ny\rz\n",
    "\\",
    '\\"',
    '""',
    "#x",
    "\n\n",
    "\r",
    "軽 🪙",
    "null",
]
EDGE_CASE_TEXTS += ["a\uffffb", '\uffff,"']


def test_csv_round_trip_preserves_special_characters_and_float_precision(
    spark, warehouse
):
    numbers = [
        5e-324,
        1 / 3,
        1.2345678901234567e-11,
        1.7976931348623157e308,
        1e23,
        None,
    ]
    records_by_table = {
        "coin_metadata": [
            make_coin(text, description=text, homepage=text) for text in EDGE_CASE_TEXTS
        ],
        "historical_prices": [
            make_candle(text, 1, value) for text, value in zip(EDGE_CASE_TEXTS, numbers)
        ],
    }
    for table_name, records in records_by_table.items():
        output = warehouse.csv(table_name)
        output.replace(table(spark, table_name, records))
        reloaded_df = get_valid_records(
            read_csv(spark, output.path, TABLE_SCHEMAS[table_name])
        )
        assert rows(reloaded_df) == rows(make_arrow_table(table_name, records))


@pytest.fixture(params=["column", "file"])
def records_of(request, spark, tmp_path):
    """Return a function that parses CSV text from a column or a file; both must behave the same."""

    def read_records(text, schema):
        if request.param == "column":
            files_df = table(spark, "csv_files", [{"file_id": 1, "csv_text": text}])
            return parse_csv_texts(files_df, schema)
        (tmp_path / "file.csv").write_bytes(text.encode())
        return read_csv(spark, str(tmp_path / "file.csv"), schema)

    return read_records


def test_quoted_fields_are_preserved(records_of):
    texts = [*EDGE_CASE_TEXTS, '"' * 20_000 + "long\n" * 20_000]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n\n")
    writer.writerow(COINS_SCHEMA.names)
    writer.writerows(
        [value, "s", "n", "7.0", value, "", "", "", BASE_TIMESTAMP] for value in texts
    )
    valid_df = get_valid_records(records_of(buffer.getvalue().rstrip(), COINS_SCHEMA))
    actual_rows = rows(
        valid_df, "coin_id", "description", "market_cap_rank", "homepage"
    )
    assert sorted(actual_rows) == sorted((value, value, 7, None) for value in texts)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_rejected_with_reason(records_of, line_end):
    lines = [
        ",".join(PRICES_SCHEMA.names),
        f'A ,2024-01-01,"1",1e-5,,NaN,-1,0,"{BASE_TIMESTAMP}"',
        "",
        ",,,,,,,,",
        f"short,2024-01-01,1,1,1,1,{BASE_TIMESTAMP}",
        f"long,2024-01-01,1,1,1,1,1,1,{BASE_TIMESTAMP},",
        f"a,2024-02-30,1,1,1,1,1,1,{BASE_TIMESTAMP}",
        f'a,2024-01-01,1,1,1,1,"1,204.5",1,{BASE_TIMESTAMP}',
        "a,2024-01-01,1,1,1,1,1,1,last night",
    ]
    records_df = records_of(line_end.join(lines), PRICES_SCHEMA)
    assert rows(get_valid_records(records_df)) == [
        ("A ", date(2024, 1, 1), 1, 1e-5, None, None, -1, 0, BASE_TIMESTAMP),
        (None,) * 9,
    ]
    reasons = ["wrong_field_count"] * 2 + [
        f"unreadable_{column}" for column in ("date", "volume_usd", "extracted_at")
    ]
    assert dict(rows(get_invalid_records(records_df), "record", "reason")) == dict(
        zip(lines[4:], reasons)
    )
