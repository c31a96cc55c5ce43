"""Tests for lossless CSV parsing. All corrupted records are synthetic."""

import csv
import io
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallydock.functions.file_names import parse_file_name, parse_file_name_columns
from tallydock.operators.csv_records import (
    malformed,
    parse_csv_records,
    select_well_formed,
)
from tallydock.operators.landing_checks import infer_types, validate_files
from tallydock.plans.archive import QUARANTINE
from tallydock.plans.feeds import import_feed
from tallydock.plans.ingest import ImportFailedError, import_file
from tallydock.queries.landing import feed_import
from tallydock.session import create_report_df
from tallydock.sources.landing_capture import LandingCapture
from tallydock.sources.landing_folder import LandingFolder
from tests.odd_rows import MALFORMED_CSV_LINES
from tests.support import (
    build_landing_rows,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    write_files,
    write_tables,
)

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "1",
}
EDGE_CASE_TEXT = st.text(
    alphabet=[*'ab ,,""\n\n\r\t\\#\0é🔧', "\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}"],
    max_size=12,
)


def read_landed_records(landing, file_name: str):
    file = landing.file(file_name)
    return parse_csv_records(landing, [file], file.header)


@pytest.fixture(params=["whole pieces", "by line"])
def folder_of(request, spark, tmp_path, spark_settings):
    """Yield a factory that builds a landing folder from raw bytes, for both whole-file and line-by-line reads."""

    def create_landing_folder(**contents: bytes) -> LandingFolder:
        for name, content in contents.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content)
        if request.param == "whole pieces":
            return LandingFolder(spark, tmp_path)
        return LandingFolder(
            spark, tmp_path, max_text_bytes=max(map(len, contents.values())) - 1
        )

    with spark_settings(SMALL_SPLIT_CONF):
        yield create_landing_folder


@pytest.mark.parametrize("max_text_bytes", [10**6, 200])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=70,
        max_size=90,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_arbitrary_text_round_trips(
    spark, spark_settings, tmp_path_factory, max_text_bytes, rows, quoting, line_end
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [("x", "y", "z"), *rows]
    )
    folder = tmp_path_factory.mktemp("csv")
    (folder / "f.csv").write_bytes(buffer.getvalue().encode())
    with spark_settings(SMALL_SPLIT_CONF):
        parsed_df = read_landed_records(
            LandingFolder(spark, folder, max_text_bytes=max_text_bytes), "f.csv"
        )
        assert collect_sorted_rows(parsed_df.select("row.*", "reason")) == sort_rows(
            [*(v or None for v in row), None] for row in rows
        )


def test_handles_bom_crlf_and_missing_trailing_newline(folder_of):
    landing = folder_of(f=b'\xef\xbb\xbfname,sku\r\n"a\r\nb",1\r\nc,2')
    assert collect_sorted_rows(
        select_well_formed(read_landed_records(landing, "f"))
    ) == [("a\r\nb", 1), ("c", 2)]


def test_keeps_record_identical_to_header(folder_of):
    assert collect_sorted_rows(
        select_well_formed(read_landed_records(folder_of(f=b"x,y\nx,y\n1,2\n"), "f"))
    ) == [("1", "2"), ("x", "y")]


def test_multiline_quoted_field_is_not_split_into_records(folder_of):
    landing = folder_of(
        f=b'x,y\n1,"first\n' + b"2,looks like a record\n" * 20 + b'last"\n3,plain\n'
    )
    assert [
        x
        for x, _ in collect_sorted_rows(
            select_well_formed(read_landed_records(landing, "f"))
        )
    ] == ["1", "3"]


@pytest.mark.parametrize(
    "strays", [['9,12" pipe'], ['9,"never closed'], ['8,3" nail', '9,12" pipe']]
)
def test_unbalanced_quotes_and_blank_lines_do_not_affect_other_records(
    folder_of, strays
):
    lines = [
        "x,y",
        strays[0],
        *(f"{n},fine" for n in range(30)),
        "",
        *strays[1:],
        "7,fine",
    ]
    parsed_df = read_landed_records(
        folder_of(f="".join(f"{line}\n" for line in lines).encode()), "f"
    )
    assert select_well_formed(parsed_df).count() == 31
    assert collect_sorted_rows(malformed(parsed_df).select("record_text")) == sort_rows(
        [line] for line in ["", *strays]
    )


def reference_split_records(lines: list[str]) -> list[str]:
    """Group lines into CSV records, as a reference for the Spark implementation.

    Each record is the shortest sequence of lines with balanced quotes if that is valid CSV, otherwise a single line.
    """
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    records, start = [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]) for end in range(start + 1, len(lines) + 1)
        )
        candidate = next(
            (candidate for candidate in candidates if candidate.count('"') % 2 == 0),
            lines[start],
        )
        records.append(
            candidate
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", candidate)
            else lines[start]
        )
        start += records[-1].count("\n") + 1
    return records


@pytest.mark.parametrize(
    ("max_text_bytes", "split_bytes"), [(10**6, 10**6), (1, 10**6), (1, 61)]
)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rng=st.randoms(use_true_random=True))
def test_mixed_quoting_matches_reference_at_any_split_size(
    spark, spark_settings, tmp_path_factory, max_text_bytes, split_bytes, rng
):
    sample_lines = [
        '1,12" pipe',
        '2,"first',
        "3,inner",
        'last"',
        '"',
        '","',
        '",x',
        '4,"',
        'a""b',
        '5,"whole"',
        "",
        "6," * 40,
    ]
    lines = [*rng.choices(sample_lines, k=150), *rng.choices(['"', "7,plain"], k=40)]
    folder = write_files(tmp_path_factory.mktemp("csv"), {"f": ["x,y", *lines]})
    landing = LandingFolder(spark, folder, max_text_bytes=max_text_bytes)
    with spark_settings(
        SMALL_SPLIT_CONF | {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        actual = collect_sorted_rows(landing.records([landing.file("f")]))
    assert actual == sort_rows(
        ("f", record) for record in reference_split_records(lines)
    )


def test_unbalanced_quote_preserves_later_record_boundaries(folder_of):
    parsed_df = read_landed_records(
        folder_of(f=b'x,y\n1,12" pipe\n2,"first\n3,inner\nlast"\n4,"a\nb"\n'), "f"
    )
    assert collect_sorted_rows(select_well_formed(parsed_df)) == [
        ("2", "first\n3,inner\nlast"),
        ("4", "a\nb"),
    ]
    assert collect_sorted_rows(malformed(parsed_df).select("record_text")) == [
        ('1,12" pipe',)
    ]


def test_oversized_first_line_is_not_read_as_header(spark, tmp_path):
    landing = LandingFolder(
        spark, write_files(tmp_path, {"dump": ["x" * (3 << 20), "1"]})
    )
    assert landing.file("dump").header_line == ""
    assert collect_sorted_rows(validate_files(landing)) == [("dump", "stray", 1, None)]


def test_part_files_are_combined_and_require_matching_headers(warehouse, folder_of):
    landing = folder_of(
        **{"f/1": b"x,y\n1,2\n", "f/2": b"x,y\n3,4\n", "f/_SUCCESS": b"ok"}
    )
    assert collect_sorted_rows(import_file(warehouse.begin(), landing, "f", "t")) == [
        ("1", "2"),
        ("3", "4"),
    ]
    with pytest.raises(ImportFailedError, match="different headers"):
        import_file(warehouse.begin(), folder_of(**{"f/3": b"y,x\n6,5\n"}), "f", "t")


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_non_utf8_record_is_flagged_malformed_with_bytes_preserved(folder_of, line_end):
    lines = [
        b"x,y",
        "1,café".encode(),
        "2,café".encode("latin-1"),
        '3,"two\nlinés"'.encode(),
        b"",
    ]
    parsed_df = read_landed_records(folder_of(f=line_end.join(lines)), "f")
    assert collect_sorted_rows(select_well_formed(parsed_df)) == [
        ("1", "café"),
        ("3", "two\nlinés"),
    ]
    assert collect_sorted_rows(
        malformed(parsed_df).selectExpr("binary(record_text)")
    ) == [(lines[2],)]


@pytest.mark.parametrize("seed", [0, 1])
def test_unexpected_binary_file_does_not_abort_validation(folder_of, seed):
    landing = folder_of(
        **{"notes.xlsx": b'PK\0\r\xff"' + random.Random(seed).randbytes(2000)}
    )
    assert collect_sorted_rows(validate_files(landing).select("status")) == [("stray",)]


@pytest.mark.parametrize("max_text_bytes", [10**7, 1000])
def test_parses_million_character_field(spark, tmp_path, max_text_bytes):
    value = 'say "hi",\n' * 100_000
    write_files(tmp_path, {"f": ["x,y", '1,"' + value.replace('"', '""') + '"']})
    landing = LandingFolder(spark, tmp_path, max_text_bytes=max_text_bytes)
    assert collect_sorted_rows(
        select_well_formed(read_landed_records(landing, "f"))
    ) == [("1", value)]


def test_values_must_match_format_and_range_of_column_type(spark, tmp_path):
    header = "id,customer_product_id,order_quantity,line_total,transaction_id,account_id,ordered_at,received_at"
    valid_line = '" a ",b\\,-007,"1.500","",9223372036854775807,2024-02-29T23:59:59Z,'
    landing = LandingCapture.read(
        spark,
        write_tables(
            tmp_path,
            build_landing_rows({"f": [header, valid_line, *MALFORMED_CSV_LINES]}),
        ),
    )
    parsed_df = read_landed_records(landing, "f")

    leap_day = datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)
    assert collect_sorted_rows(select_well_formed(parsed_df)) == [
        (" a ", "b\\", -7, Decimal("1.50"), None, 2**63 - 1, leap_day, None)
    ]
    errors_by_record = {
        text: (reason, column)
        for _, text, reason, column in collect_sorted_rows(malformed(parsed_df))
    }
    assert set(errors_by_record) == set(MALFORMED_CSV_LINES)
    assert errors_by_record['X,P"1,1,1.00,T,1,,'] == ("bad_shape", None)
    assert errors_by_record["X,P-1,2.5,oops,T,1,,"] == ("bad_value", "order_quantity")


def test_single_nonconforming_value_changes_inferred_type(spark, tmp_path):
    typical_lines = ["1,1,1,2025-01-31T08:05:00Z,2025-01-31T08:05:00Z,"] * 50
    edge_case_lines = ['"-2",9223372036854775808,1e3,,5,', "wrong,field,count"]
    landing = LandingFolder(
        spark,
        write_files(tmp_path, {"f": ["a,b,c,d,e,f", *typical_lines, *edge_case_lines]}),
    )
    inferred_types = infer_types(landing, landing.file("f"))
    assert [inferred_types[name] for name in "abcdef"] == [
        "bigint",
        "double",
        "string",
        "timestamp",
        "string",
        "string",
    ]


def test_unknown_feed_infers_lossless_types_and_applies_table_overrides(
    spark, warehouse, tmp_path
):
    store_lines = [
        "n,code,card,price,power,opened,region,Region",
        "1,007,9300000000000007919,1.5,1E3,2025-01-31T08:05:00Z,East,1",
        "-2,12,1,-20.125,+999,,West,2",
        "too,few",
    ]
    files = {
        "sales-2025-03-05-store.csv": store_lines,
        "sales-2025-03-05-item.csv": ["n", "1", ""],
        "notes.txt": ["x"],
    }
    run = warehouse.begin()
    import_feed(
        run,
        LandingFolder(spark, write_files(tmp_path / "feed", files)),
        {"item": {"n": "string"}},
    )
    assert run.table("store").dtypes == [
        ("n", "bigint"),
        ("code", "string"),
        ("card", "decimal(38,0)"),
        ("price", "decimal(18,3)"),
        ("power", "string"),
        ("opened", "timestamp"),
        ("region", "string"),
        ("Region#8", "bigint"),
    ]
    assert collect_sorted_rows(run.table("store"))[1][:4] == (
        1,
        "007",
        9300000000000007919,
        Decimal("1.5"),
    )
    assert collect_sorted_rows(run.table("item")) == [("1",), (None,)]
    assert collect_sorted_rows(run.table(QUARANTINE, ["record_text"])) == [("too,few",)]


def test_feed_import_reports_every_sample_column(spark, empty_dir):
    headers_sql = (
        "SELECT file_name, unnest(string_split(header_line, ',')) FROM feed_file"
    )
    columns_df = feed_import(spark, sample_dir("sf0.001")).select(
        "file_name", "column_name"
    )
    assert collect_sorted_rows(columns_df) == collect_sorted_rows(
        run_sql(sample_dir("sf0.001"), headers_sql)
    )
    assert collect_sorted_rows(feed_import(spark, empty_dir)) == []


def test_large_file_listing_is_filtered_before_collect(spark, table):
    file_name_expr = (
        "if(id = 7, 'sales-2025-01-01-account.csv', string(id)) AS file_name"
    )
    listing_df = spark.range(200_000).selectExpr(
        file_name_expr, "now() AS landed_at", "'account_id' AS header_line"
    )
    landing = LandingCapture(listing_df, table("landing_record", [])).lay_out_drops(
        "2025-01-01"
    )
    assert list(landing.files) == ["sales-2025-01-01-account.csv"]


def test_materialized_files_match_source_capture(spark):
    capture = LandingCapture.read(spark, sample_dir("sf0.001"))
    folder = capture.lay_out(capture.files, records_per_piece=100)
    assert folder.files == capture.files
    assert collect_sorted_rows(validate_files(folder)) == collect_sorted_rows(
        validate_files(capture)
    )
    files = capture.drop_files(drop_date="2025-01-29")
    assert collect_sorted_rows(folder.records(files)) == collect_sorted_rows(
        capture.records(files)
    )


def test_file_names_parse_identically_in_python_and_spark(spark):
    expected = {
        "sales-2025-02-12-product_data.csv": ("2025-02-12", "product_data"),
        "old-sales-2025-99-99-a.csv.csv": ("2025-99-99", "a"),
        "sales-2025-02-12-two\nlines.csv": ("2025-02-12", "two\nlines"),
        "sales-2025-02-12-account.CSV": None,
        "sales-2025-02-12-.csv.csv": None,
        "account.csv": None,
    }
    assert {name: parse_file_name(name) for name in expected} == expected
    parsed_df = create_report_df(
        spark, [[name] for name in expected], "name string"
    ).select("name", *parse_file_name_columns("name"))
    assert collect_sorted_rows(parsed_df) == sort_rows(
        (name, *(parts or (None, None))) for name, parts in expected.items()
    )
