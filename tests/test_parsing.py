"""Tests for line parsing and quarantine. The malformed lines are synthetic test data."""

import pytest
from pyspark.sql.functions import col

from ludorec.functions.grades import binary_rating
from ludorec.operators import parsing
from ludorec.plans import ingest
from ludorec.runtime.files import Location
from ludorec.runtime.small_tables import create_local_relation
from ludorec.sources.quarantine import MalformedInputError, quarantine_table
from tests.support import append_rows, collect_sorted_rows, run_sql

RATINGS_BY_VALID_LINE = {
    "1,90,1000": (1, 90, 1.0),
    '1,"78",999.99': (1, 78, 0.0),
    "2,90,2500,x,y": (2, 90, 1.0),
    "+2,-078,-5": (2, -78, 0.0),
    "3,90,1e3": (3, 90, 1.0),
    "3,78,\x01 1200f\t": (3, 78, 1.0),
    "4,90,NaN": (4, 90, 0.0),
    "4,91,Infinity,,": (4, 91, 1.0),
    "0" * 40 + "5,1," + "9" * 400: (5, 1, 1.0),
}
INVALID_LINES_BY_REASON = {
    parsing.SHORT: ["", "5,78,", ",,,,", "1::90::5::978300760"],
    parsing.BAD_AMOUNT: [
        "pub_id,game_id,saving",
        '5,90,"1500"',
        "1,2,,x",
        "1,2,inf",
        "1,2,1e",
    ],
    parsing.BAD_ID: [
        "x,90,5",
        '"6",90,5',
        "6, 90,5",
        "2147483648,90,5",
        "6 ,90,5",
        ",1,5",
    ],
}


def make_lines_df(spark, lines):
    return create_local_relation(
        spark, enumerate(lines), "line_id BIGINT, line_text STRING"
    )


def read_quarantine(spark, output_dir):
    return quarantine_table(Location(spark, str(output_dir))).read()


def test_parses_valid_interactions(spark):
    parsed_df = parsing.filter_valid_rows(
        parsing.parse_lines(
            make_lines_df(spark, RATINGS_BY_VALID_LINE), parsing.INTERACTIONS
        )
    )
    ratings_df = parsed_df.select(
        "line_id", "pub_id", "game_id", binary_rating(col("amount"))
    )
    assert [row[1:] for row in collect_sorted_rows(ratings_df)] == list(
        RATINGS_BY_VALID_LINE.values()
    )


def test_invalid_lines_have_expected_status(spark):
    expected = {
        line: status
        for status, lines in INVALID_LINES_BY_REASON.items()
        for line in lines
    }
    parsed_df = parsing.parse_lines(
        make_lines_df(spark, expected), parsing.INTERACTIONS
    )
    assert dict(parsed_df.select("line_text", "status").collect()) == expected


def test_activity_requires_exactly_four_fields(spark):
    expected = {
        "1,2,3,4,,": parsing.VALID,
        "1,2,3": parsing.SHORT,
        "1,2,3,4,,5": parsing.LONG,
        "1,2,,4": parsing.BAD_AMOUNT,
    }
    parsed_df = parsing.parse_lines(make_lines_df(spark, expected), parsing.ACTIVITY)
    assert dict(parsed_df.select("line_text", "status").collect()) == expected


def test_extract_digit_fields_drops_invalid_lines(spark):
    lines = ["123,,٣,x", ",,", "1,2", "-1,2,3", "1.5,2,3", " 1,2,3", "1,2,3\u0085"]
    valid_df = parsing.extract_digit_fields(
        make_lines_df(spark, lines), ["a", "b", "c"]
    )
    assert collect_sorted_rows(valid_df.select("a", "b", "c")) == [
        ("", "", ""),
        ("123", "", "٣"),
    ]


def test_non_header_activity_lines_are_parsed_or_quarantined(spark, odd_dir, tmp_path):
    parsed_df = ingest.parse_activity(spark, odd_dir, output=str(tmp_path))
    data_lines = run_sql(
        "SELECT line_id FROM activity_lines WHERE line_text <> '7,1,2,3'", odd_dir
    )
    processed_df = parsed_df.select("line_id").union(
        read_quarantine(spark, tmp_path).select("line_id")
    )
    assert [line_id for line_id, in collect_sorted_rows(processed_df)] == sorted(
        data_lines["line_id"].to_pylist()
    )


@pytest.mark.parametrize(
    ("job", "example"),
    [
        (ingest.parse_interactions, "guest,90,5"),
        (ingest.parse_wide_interactions, "x,2,F,sea,ink,solo,idle,,1,1000"),
        (ingest.parse_star_ratings, "anon::2::3"),
    ],
)
def test_strict_load_raises_and_quarantines_invalid_lines(
    spark, odd_dir, tmp_path, job, example
):
    with pytest.raises(MalformedInputError, match="quarantine"):
        job(spark, odd_dir, output=str(tmp_path), strict=True)
    quarantined = dict(
        read_quarantine(spark, tmp_path).select("line_text", "status").collect()
    )
    assert example in quarantined and set(quarantined.values()) == {parsing.BAD_ID}


def test_strict_load_ignores_headers(spark, tmp_path):
    lines = ["pub_id,game_id,saving", "1,2,3", ""]
    append_rows(
        tmp_path,
        "saving_lines",
        [(n, "a.txt", line, "in") for n, line in enumerate(lines)],
    )
    assert collect_sorted_rows(
        ingest.parse_interactions(spark, str(tmp_path), strict=True)
    ) == [(1, 1, 2, 3.0)]


def test_validation_quarantines_all_rejected_lines(spark, odd_dir, tmp_path):
    file_stats = ingest.validate_input_files(
        spark, odd_dir, output=str(tmp_path)
    ).collect()
    n_rejected = sum(stats.n_lines - stats.n_valid for stats in file_stats)
    assert read_quarantine(spark, tmp_path).count() == n_rejected
