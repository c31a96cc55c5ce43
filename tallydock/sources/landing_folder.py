"""A landing zone backed by a folder of CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.csv_fields import (
    closes_record,
    continues_record,
    opens_record,
    split_records,
)
from tallydock.functions.file_names import DEFAULT_PREFIX
from tallydock.functions.sql_text import literal
from tallydock.session import materialize, create_report_df, run_concurrently
from tallydock.sources.landing import Landing, LandingFile
from tallydock.sources.paths import SharedPath

MAX_TEXT_BYTES = 32 << 20
# A first line that reaches this limit is not a valid header. Reading stops there and the file has no columns to import.
MAX_HEADER_BYTES = 1 << 20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_STRIP_CARRIAGE_RETURN_EXPR = r"if(endswith(text, '\r'), string(substr(binary(text), 1, octet_length(text) - 1)), text)"


class LandingFolder(Landing):
    """UTF-8 CSV files on any Hadoop file system. A large file may be a folder of chunks, each starting with the header.

    A record spans multiple lines only if its quoting is well-formed. Any other line is a single-line record, and the
    next record starts on the next line. This rule applies at any file size. `max_text_bytes` only selects the read
    strategy: chunks up to that size are read whole and split into records; larger ones are read by line, in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = DEFAULT_PREFIX,
        max_text_bytes: int = MAX_TEXT_BYTES,
    ):
        super().__init__(spark, prefix)
        self.folder = SharedPath(spark, folder)
        self.max_text_bytes = max_text_bytes

    @cached_property
    def files(self) -> dict[str, LandingFile]:
        names = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        return dict(
            zip(names, run_concurrently(self.spark, self.file, names), strict=True)
        )

    def file(self, name: str) -> LandingFile | None:
        path = self.folder / name
        if not path.exists():
            return None
        chunk = path.any_data_file()
        header_line = (
            chunk.first_line(MAX_HEADER_BYTES).removeprefix(_BYTE_ORDER_MARK)
            if chunk
            else None
        )
        return self._describe(name, path.modified_micros(), header_line)

    def records(self, files: Sequence[LandingFile]) -> DataFrame:
        file_dfs = run_concurrently(
            self.spark, self._file_records, [file for file in files if file.header]
        )
        if not file_dfs:
            return create_report_df(
                self.spark, [], "file_name string, record_text string"
            )
        return reduce(DataFrame.union, file_dfs)

    def _file_records(self, file: LandingFile) -> DataFrame:
        path = self.folder / file.name
        if self._has_large_piece(path):
            records_df = _assemble_multiline_records(
                file, self._read_text(path, lineSep="\n")
            )
        else:
            records_df = _split_records(self._read_text(path, wholetext=True)).filter(
                _build_header_filter(file, "position = 0")
            )
        # A trailing carriage return in the header indicates CRLF line endings.
        text_expr = (
            _STRIP_CARRIAGE_RETURN_EXPR if file.header_line.endswith("\r") else "text"
        )
        return records_df.selectExpr(
            f"{literal(file.name)} AS file_name", f"{text_expr} AS record_text"
        )

    def _read_text(self, path: SharedPath, **options) -> DataFrame:
        return self.spark.read.text(path.literal, recursiveFileLookup=True, **options)

    def _has_large_piece(self, path: SharedPath) -> bool:
        if path.size() <= self.max_text_bytes:
            return False
        return (
            not self._read_text(path)
            .filter(f"_metadata.file_size > {self.max_text_bytes}")
            .isEmpty()
        )


def _split_records(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk's `value` into one row per record, with its `position` and `text`."""
    strip_bom_expr = f"if(startswith(value, '{_BYTE_ORDER_MARK}'), string(substr(binary(value), 4)), value)"
    # A regex would silently replace invalid UTF-8, so decode such text as ISO-8859-1 to preserve its bytes.
    decode_expr = "if(is_valid, whole, decode(binary(whole), 'ISO-8859-1'))"
    return (
        chunks_df.selectExpr(
            f"{strip_bom_expr} AS whole", "is_valid_utf8(value) AS is_valid"
        )
        .selectExpr(
            "is_valid", f"posexplode({split_records(decode_expr)}) AS (position, text)"
        )
        .selectExpr(
            "position", "if(is_valid, text, string(encode(text, 'ISO-8859-1'))) AS text"
        )
    )


def _build_header_filter(file: LandingFile, is_first: str) -> str:
    """Build a SQL predicate that drops each chunk's first record and raises if it does not match the file's header."""
    # The regex replaces invalid UTF-8 in the same way as the file listing does.
    normalized_text = "regexp_extract(text, '(?s).*', 0)"
    return f"""
        CASE
            WHEN NOT {is_first} THEN true
            WHEN if(octet_length(text) < {MAX_HEADER_BYTES}, {normalized_text}, '') = {literal(file.header_line)} THEN false
            ELSE raise_error({literal(f"the pieces of {file.name} have different headers")})
        END"""


def _assemble_multiline_records(file: LandingFile, lines_df: DataFrame) -> DataFrame:
    """Return the `text` of each record after the header. Lines are shuffled only if one opens a multi-line record."""
    lines_df = lines_df.selectExpr(
        "_metadata.file_path AS piece",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
        f"{opens_record('value')} AS opens",
        f"if({continues_record('value')}, NULL, {closes_record('value')}) AS closes",
    ).withColumn("restarts", F.expr("closes IS NOT NULL AND NOT (opens AND closes)"))
    is_header = f"text = {literal(file.header_line)}"
    split_stats_df = materialize(_summarize_splits(lines_df, is_header))
    if split_stats_df.filter(
        "openers > 0 OR headers != int(split = 0) OR (split = 0 AND NOT header_first)"
    ).isEmpty():
        return lines_df.filter(f"NOT {is_header}")
    numbered_df = _assign_record_numbers(lines_df, split_stats_df)
    concatenated_text = F.expr(
        r"array_join(sort_array(collect_list(struct(split, line, text))).text, '\n') AS text"
    )
    lines_by_record = numbered_df.filter("record IS NOT NULL").groupBy(
        "piece", "record"
    )
    multiline_df = lines_by_record.agg(
        concatenated_text, F.expr("any(is_first) AS is_first")
    )
    records_df = (
        numbered_df.filter("record IS NULL")
        .select("text", "is_first")
        .union(multiline_df.select("text", "is_first"))
    )
    return records_df.filter(_build_header_filter(file, "is_first"))


def _summarize_splits(lines_df: DataFrame, is_header: str) -> DataFrame:
    """Return one row per input split, with the statistics `_assign_record_numbers` needs across split boundaries."""
    split_stats_df = lines_df.groupBy("piece", "split").agg(
        F.expr(f"count_if({is_header}) AS headers"),
        F.expr(f"min_by({is_header}, line) AS header_first"),
        F.expr("count_if(opens) AS openers"),
        F.expr(
            "min_by(closes, line) FILTER (WHERE closes IS NOT NULL) AS first_closes"
        ),
        F.expr("max(if(restarts, line, NULL)) AS last_restart"),
        F.expr("collect_list(if(opens, line, NULL)) AS opening"),
    )
    return split_stats_df.selectExpr(
        "* EXCEPT (last_restart, opening)",
        "if(last_restart IS NULL, NULL, size(filter(opening, line -> line < last_restart))) AS before_restart",
    )


def _assign_record_numbers(lines_df: DataFrame, split_stats_df: DataFrame) -> DataFrame:
    """Assign the same `record` number to all lines of a multi-line record; single-line records get null.

    `closes` is null on continuation lines, so an open record is well-formed if the next non-null `closes` is true.
    Lines that can either close or open a record alternate between the two, so a record is open wherever the number of
    `opens` lines since the last `restarts` line is odd.
    """
    preceding_splits = "OVER (PARTITION BY piece ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    split_offsets_df = split_stats_df.selectExpr(
        "*", f"coalesce(sum(openers) {preceding_splits}, 0) AS carried"
    ).selectExpr(
        "piece",
        "split",
        "carried",
        f"coalesce(max(carried + before_restart) {preceding_splits}, 0) AS carried_restart",
        "lead(first_closes) IGNORE NULLS OVER (PARTITION BY piece ORDER BY split) AS closes_later",
    )
    split_window = "PARTITION BY piece, split ORDER BY line"
    preceding_lines = (
        f"OVER ({split_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    record_number_expr = """
        CASE
            WHEN is_open AND coalesce(closes, will_close) THEN opened
            WHEN opens AND will_close THEN opened + 1
        END"""
    return (
        lines_df.join(split_offsets_df, ["piece", "split"])
        .selectExpr(
            "*",
            f"carried + count_if(opens) {preceding_lines} AS opened",
            f"coalesce(lead(closes) IGNORE NULLS OVER ({split_window}), closes_later) AS will_close",
            f"split = 0 AND row_number() OVER ({split_window}) = 1 AS is_first",
        )
        .selectExpr(
            "*",
            f"greatest(carried_restart, max(if(restarts, opened, NULL)) {preceding_lines}) AS at_restart",
        )
        .selectExpr("*", "(opened - at_restart) % 2 = 1 AS is_open")
        .selectExpr(
            "piece",
            "split",
            "line",
            "text",
            "is_first",
            f"{record_number_expr} AS record",
        )
    )
