"""All pages and deliberately corrupted archives in these tests are synthetic."""

import gzip

import pytest

from ludorec.llm import definitions, jobs
from ludorec.llm.warc import (
    Layout,
    framing,
    read_archives,
    resolve_revisits,
    write_archives,
)
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nhello\r\nA \r\n, \r\nworld!\r\n0\r\nTrailer: y\r\n\r\n"
)


def make_pages_df(spark, rows):
    schema = "page_id BIGINT, url STRING, html STRING"
    return with_conflicting_columns(create_local_relation(spark, rows, schema))


def make_segmented_records(record_id, block, total_length=None):
    """Split a response into three WARC segment records."""
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    length_header = {"WARC-Segment-Total-Length": total_length or len(block)}
    return [
        framing.record(first_headers, block[:20]),
        framing.record(
            {**continuation_headers, "WARC-Segment-Number": 2}, block[20:55]
        ),
        framing.record(
            {**continuation_headers, "WARC-Segment-Number": 3, **length_header},
            block[55:],
        ),
    ]


def test_round_trip_with_segments_across_multiple_files(spark, tmp_path, any_size):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        warc_like_payload,
        generate_text(0, 30_000),
        *(generate_text(n, n) for n in range(3, 30)),
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    output_dir = tmp_path / "new"
    layout = Layout(segment_bytes=97, chunk_bytes=31, records_per_file=300)
    write_archives(make_pages_df(spark, rows), output_dir.as_uri(), layout)
    records_df = read_archives(spark, output_dir.as_uri()).select(
        "page_id", "url", "payload", "problem"
    )
    assert collect_sorted_rows(records_df) == [
        (n, url, html.encode(), None) for n, url, html in rows
    ]
    archives = [
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    ]
    assert len(archives) > 5 and all(
        content.startswith(b"WARC/1.1\r\n") for content in archives
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    rows = [(n, f"a b\r\n{n}", "same") for n in (7, 3, 9, None)] + [
        (3, "a b\r\n3", "same")
    ]
    rows += [(1, None, None), (2, None, ""), (4, "", "x"), (5, "", "x")]

    def write_and_collect_index(dir_name, layout):
        write_archives(make_pages_df(spark, rows), str(tmp_path / dir_name), layout)
        index_df = resolve_revisits(read_archives(spark, str(tmp_path / dir_name)))
        columns = ["page_id", "record_type", "original_page", "payload_bytes", "url"]
        return collect_sorted_rows(index_df.select(columns))

    default_index = write_and_collect_index("all", Layout())
    assert [row[:4] for row in default_index] == [
        (None, "revisit", 3, 4),
        (1, "response", None, 0),
        (2, "revisit", 1, 0),
        (3, "response", None, 4),
        (4, "response", None, 1),
        (5, "revisit", 4, 1),
        (7, "revisit", 3, 4),
        (9, "revisit", 3, 4),
    ]
    assert (default_index[1][4], default_index[3][4]) == ("about:blank", "a%20b%0D%0A3")
    min_size_index = write_and_collect_index("large", Layout(min_revisit_bytes=4))
    assert [
        page_id
        for page_id, record_type, *_ in min_size_index
        if record_type == "revisit"
    ] == [None, 7, 9]


def test_reads_third_party_archives_and_reports_each_corruption_type(spark, tmp_path):
    valid_segments = make_segmented_records("sound", CHUNKED_RESPONSE)
    response_headers = {"WARC-Type": "response"}
    records = [
        framing.record({"WARC-Type": "warcinfo"}, b"software: other"),
        *[valid_segments[2], valid_segments[1], valid_segments[1]],
        *make_segmented_records("gap", CHUNKED_RESPONSE)[::2],
        *make_segmented_records("headless", CHUNKED_RESPONSE)[1:],
        *make_segmented_records("endless", CHUNKED_RESPONSE)[:2],
        *make_segmented_records("", CHUNKED_RESPONSE),
        *make_segmented_records("length", CHUNKED_RESPONSE, 999),
        *make_segmented_records("chunks", CHUNKED_RESPONSE.replace(b"A ", b"B ")),
        framing.record(
            {**response_headers, "WARC-Record-ID": "\r\n plain"},
            b"HTTP/1.0 200 OK\n\n5\r\n",
        ),
        framing.record(
            {
                **response_headers,
                "WARC-Record-ID": "digest",
                "WARC-Payload-Digest": "sha1:" + "A" * 32,
            },
            CHUNKED_RESPONSE,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_segments[0]) + gzip.compress(valid_segments[1])[:-30]
    )
    records_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert collect_sorted_rows(records_df) == [
        (None, None, "broken compression"),
        *[(None, None, "segment without an origin")] * 2,
        ("", None, "segment without an origin"),
        ("chunks", None, "broken chunks"),
        ("digest", None, "wrong digest"),
        ("endless", None, "missing or conflicting segments"),
        ("gap", None, "missing or conflicting segments"),
        ("headless", None, "missing or conflicting segments"),
        ("length", None, "wrong total length"),
        ("plain", b"5\r\n", None),
        ("sound", b"hello, \r\nworld!", None),
    ]


@pytest.mark.parametrize(
    "archive",
    [
        b"junk",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\nab",
    ],
)
def test_malformed_archive_raises_format_error(archive):
    with pytest.raises(framing.WarcFormatError):
        list(framing.iter_records(archive))


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    for name in ("crawl[1]", "crawl1"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(
            b"".join(make_segmented_records(name, CHUNKED_RESPONSE))
        )
    records_df = read_archives(spark, str(tmp_path / "crawl[1]"))
    assert collect_sorted_rows(records_df.select("record_id", "problem")) == [
        ("crawl[1]", None)
    ]


def test_round_trip_with_empty_input(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "new"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "new"))).collect() == []


def test_job_matches_sql_definition(spark, larger_sample_dir):
    expected = run_sql(definitions.WARC_ROUND_TRIP, larger_sample_dir)
    assert_same_rows(jobs.warc_round_trip(spark, larger_sample_dir).toArrow(), expected)
