"""Tests for lossless CSV parsing and invalid record rejection. Malformed records are synthetic."""

import gzip
import random
from datetime import date
from decimal import Decimal

import pytest

from stallhouse.session import settings
from stallhouse.sources import landing
from stallhouse.sources.extracts import read_extract, write_extract
from stallhouse.sources.records import read_delivery, split_records
from tests.odd_rows import csv_record
from tests.support import (
    assert_same_rows,
    collect_by_key,
    build_landing_records,
    create_source_df,
    collect_rows,
    shuffles,
    collect_values,
)

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}

parametrize_line_breaks = pytest.mark.parametrize(
    "breaks", [False, True], ids=["single lines", "line breaks"]
)


def generate_edge_case_reviews(count, include_line_breaks):
    rng = random.Random(count)
    tokens = ['"', '""', ",", " ", "\t", "\0", "\\", "#", "\\N", "null", "é🙂"]
    tokens += ["\n", "\r\n", "\r", "\n\n"] * include_line_breaks

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(tokens, k=n)) for n in (0, 1, 3, 6))]
        )

    timestamp = "2017-10-15 00:30:00.000123"
    return [
        (random_text(), random_text(), i, random_text(), random_text(), timestamp, None)
        for i in range(count)
    ]


def read(spark, path, table):
    return read_extract(spark, str(path), table).drop("source_file")


@parametrize_line_breaks
def test_round_trip_preserves_strings(spark, tmp_path, breaks):
    reviews = [
        *generate_edge_case_reviews(2000, breaks),
        (None,),
        ("long", "x," * 100_000),
    ]
    df = create_source_df(spark, "raw_reviews", reviews)
    write_extract(df, str(tmp_path / "reviews.csv"))
    assert_same_rows(read(spark, tmp_path / "reviews.csv", "raw_reviews"), df)


def test_round_trip_preserves_decimal_precision(spark, tmp_path):
    points = [
        (2**63 - 1, "1e-20", "-999.99999999999999999999", " ", " "),
        (0, 0, 0, "", ""),
    ]
    df = create_source_df(spark, "raw_geolocation", points)
    write_extract(df, str(tmp_path / "points.csv"))
    assert_same_rows(read(spark, tmp_path / "points.csv", "raw_geolocation"), df)


@parametrize_line_breaks
@pytest.mark.parametrize("name", ["reviews.csv", "reviews.txt", "reviews.csv.gz"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_files_written_by_other_tools(spark, tmp_path, breaks, name, ending):
    reviews = generate_edge_case_reviews(150, breaks)
    content = ending.join(["a,b,c,d,e,f,g", *map(csv_record, reviews)]).encode(
        "utf-8-sig"
    )
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    with settings(spark, TINY_SPLITS_CONF):
        loaded_df = read(spark, tmp_path / name, "raw_reviews")
        assert_same_rows(loaded_df, create_source_df(spark, "raw_reviews", reviews))


@parametrize_line_breaks
@pytest.mark.parametrize("ending", ['1,"1,5"', "1.5,2", "1", "1,2,3", '"1,2'])
def test_read_fails_on_invalid_record(spark, tmp_path, breaks, ending):
    valid_record = csv_record(["o", "01", "x" + "\n" * breaks, 1, 2])
    (tmp_path / "payments.csv").write_text(
        f"a,b,c,d,e\n{valid_record}\no,1,x,{ending}\n"
    )
    with pytest.raises(Exception, match="payments.csv"):
        read(spark, tmp_path / "payments.csv", "raw_payments").collect()


def test_read_fails_on_unterminated_quote_in_last_field(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text('a,b,c,d\ns,1,x,"S\nt,2,y,RJ\n')
    with pytest.raises(Exception, match="sellers.csv"):
        read(spark, tmp_path / "sellers.csv", "raw_sellers").collect()


@pytest.mark.parametrize(
    "moment", ["2018", "2018-01-01", "2018-01-01 00:00:00.1234567"]
)
def test_read_fails_on_invalid_timestamp_format(spark, tmp_path, moment):
    (tmp_path / "orders.csv").write_text(f"header\no,c,s,{moment},,,,\n")
    with pytest.raises(Exception, match="order_purchase_timestamp"):
        read(spark, tmp_path / "orders.csv", "raw_orders").collect()


@parametrize_line_breaks
def test_read_fails_on_quotes_in_unquoted_field_regardless_of_other_rows(
    spark, tmp_path, breaks
):
    valid_record = csv_record(["t", 2, "x" + "\n" * breaks, "RJ"])
    (tmp_path / "sellers.csv").write_text(f'header\ns,1,a"b"c,SP\n{valid_record}\n')
    with pytest.raises(Exception, match="line 2 of"):
        read(spark, tmp_path / "sellers.csv", "raw_sellers").collect()


@pytest.mark.parametrize("stray", ['bad,1,5" pipe,SP', 'bad,1,"5 pipe,SP'])
@pytest.mark.parametrize("last", ["z,1,plain,SP", 'z,1,"two\nlines",SP'])
def test_rejects_only_the_record_with_an_unbalanced_quote(spark, tmp_path, stray, last):
    valid_records = [*(f"s{i},1,town,SP" for i in range(200)), last]
    (tmp_path / "sellers.csv").write_text("\n".join(["header", stray, *valid_records]))
    with settings(spark, TINY_SPLITS_CONF):
        records_df = landing.validate(
            read_delivery(spark, str(tmp_path), date(2019, 1, 8))
        )
        reasons = collect_by_key(records_df, "record_text", "reject_reason")
    assert reasons == dict.fromkeys(["header", *valid_records]) | {stray: "malformed"}


def test_large_multiline_field_with_embedded_csv_is_not_split(spark, tmp_path):
    message = f"r,o,5,,{'x' * 1000},,\n" * 18_000
    review = csv_record(["real", "o", 1, None, message, None, None])
    (tmp_path / "reviews.csv").write_text(f"header\n{review}\nnext,o,2,,,,\n")
    loaded_df = read(spark, tmp_path / "reviews.csv", "raw_reviews")
    assert collect_by_key(loaded_df, "review_id", "review_comment_message") == {
        "real": message,
        "next": None,
    }


def test_only_records_that_cross_splits_are_shuffled(spark, tmp_path):
    records = [f's{i},1,"two\nlines",SP\nt{i},1,town,SP' for i in range(3000)]
    (tmp_path / "sellers.csv").write_text("\n".join(["header", *records]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}), shuffles(
        spark
    ) as shuffle_writes:
        assert (
            len(collect_rows(read(spark, tmp_path / "sellers.csv", "raw_sellers")))
            == 6000
        )
    assert sum(shuffle_writes) < 30


def get_quote_state_after(line, state):
    """Scan a line and return "open" (ends inside quotes), "broken" (bad continuation) or "closed"."""
    is_continued_field = state == "open"
    for character in line.removesuffix("\r"):
        if state == "open":
            state = "quote" if character == '"' else "open"
        elif character == ",":
            state, is_continued_field = "start", False
        elif character == '"' and state in ("start", "quote"):
            state = "open"
        elif is_continued_field:
            return "broken"
        else:
            state = "plain"
    return "open" if state == "open" else "closed"


def parse_records_sequentially(lines):
    records, start = {}, 0
    while start < len(lines):
        stop = start + 1
        state = get_quote_state_after(lines[start], "start")
        while state == "open" and stop < len(lines):
            state = get_quote_state_after(lines[stop], "open")
            stop += state != "broken"
        span = (
            ["\n".join(lines[start:stop])] if state == "closed" else lines[start:stop]
        )
        records |= {
            line_no: text.removesuffix("\r")
            for line_no, text in enumerate(span, start + 1)
        }
        start = stop
    return {line_no: text for line_no, text in records.items() if text}


@pytest.mark.parametrize("split_bytes, batch_lines", [("61", "10000"), ("1m", "3")])
def test_parsed_records_are_independent_of_split_and_batch_size(
    spark, tmp_path, split_bytes, batch_lines
):
    tokens = ['"', '"', '""', ",", ",", "a", "\n", "\n", "\r\n", "b\n" * 9]
    text = "".join(random.Random(4).choices(tokens, k=2500))
    (tmp_path / "a.csv").write_bytes(text.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with settings(spark, split_conf):
        records = collect_by_key(
            split_records(spark, [str(tmp_path)]), "record_no", "record_text"
        )
    assert records == parse_records_sequentially(text.split("\n"))


def test_read_delivery_assigns_target_tables_and_record_numbers(spark, tmp_path):
    (tmp_path / "order_items_002.csv").write_text('head\n"two\nlines"\nlast\n')
    (tmp_path / "orders.csv").write_text("head\n")
    records_df = read_delivery(spark, str(tmp_path), date(2019, 1, 8))
    rows = collect_rows(
        records_df, "record_id", "target_table", "record_no", "record_text"
    )
    assert [row[1:] for row in rows] == [
        ("raw_order_items", 1, "head"),
        ("raw_order_items", 2, '"two\nlines"'),
        ("raw_order_items", 4, "last"),
        ("raw_orders", 1, "head"),
    ]
    next_day_df = read_delivery(spark, str(tmp_path), date(2019, 1, 9))
    assert min(collect_values(next_day_df, "record_id")) > rows[-1][0]


def validate_delivery(spark, **texts):
    return landing.validate(
        create_source_df(
            spark, "landing_records", build_landing_records("2019-01-08", **texts)
        )
    )


def test_validation_assigns_first_matching_reject_reason(spark):
    max_amount = "9999999999999999.99"
    valid_records = [
        ",,,,",
        '"o","+1","a,""b""\n",-0,"007.005"',
        f"o,-2147483648,\\,1,{max_amount}4",
    ]
    bad_field_count_records = ["", "o,x,y,1", "o,1,x,1,2,"]
    bad_quote_records = [
        f"o,1,{field},1,2" for field in ('a"b', '"a"b', ' "a"', '"a', "a\nb", "a\r")
    ]
    invalid_amounts = [f"{max_amount}5", " 2", "2.", ".5", "1e3", "٢", '"2\n"', "NaN"]
    bad_value_records = [f"o,1,x,1,{amount}" for amount in invalid_amounts]
    bad_value_records += [f"o,{count},x,1,2" for count in ("2147483648", '""', "1.0")]

    valid_timestamps = [
        "2020-02-29 00:00:00",
        "2017-10-15 00:30:00",
        "1582-10-10 23:59:59",
    ]
    out_of_range_timestamps = [
        "2019-02-29 00:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01 23:59:60",
    ]
    bad_format_timestamps = ["2019-01-01", "2019-1-1 0:0:0", "2019-01-01T00:00:00"]
    expected = {
        "raw_payments": dict.fromkeys(valid_records)
        | dict.fromkeys(bad_field_count_records + bad_quote_records, "malformed")
        | dict.fromkeys(bad_value_records, "bad_value"),
        "raw_orders": {
            f"o,c,s,{timestamp},,,,": (
                None if timestamp in valid_timestamps else "bad_value"
            )
            for timestamp in valid_timestamps
            + out_of_range_timestamps
            + bad_format_timestamps
        },
        "RAW_ORDERS": {'"': "unknown_table"},
    }
    records_df = validate_delivery(spark, **expected).filter(landing.IS_DATA_RECORD)
    assert collect_by_key(records_df, "record_text", "reject_reason") == {
        text: reason
        for reasons in expected.values()
        for text, reason in reasons.items()
    }


def test_accepted_fields_are_cast_and_otherwise_unchanged(spark):
    texts = ['"",+1," a,""b""\r\n",,-0.005', f',{"0" * 50}2,\\N,"3",1.004{"9" * 50}']
    parsed_df = landing.parse_accepted_records(
        validate_delivery(spark, raw_payments=texts), "raw_payments"
    )
    assert collect_rows(parsed_df.drop(*landing.LINEAGE_COLUMNS)) == [
        (None, 2, "\\N", 3, Decimal("1.00")),
        ("", 1, ' a,"b"\r\n', None, Decimal("-0.01")),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    message = 'ab"c,\n' * 50_000
    records_df = validate_delivery(
        spark, raw_reviews=[csv_record(["r", "o", 1, None, message, None, None])]
    )
    parsed_df = landing.parse_accepted_records(records_df, "raw_reviews")
    assert collect_values(parsed_df, "review_comment_message") == [message]
