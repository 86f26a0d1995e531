"""Compare the CSV readers with a reference parser on synthetic, often deliberately malformed files."""

from __future__ import annotations

import bz2
import gzip
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quejario import model
from quejario.functions import csv
from quejario.registry import QUERIES
from quejario.session import settings
from quejario.sources.csv_records import read_delivery_records, read_csv_records
from tests import plain_csv
from tests.builders import make_df
from tests.comparing import assert_same_rows, measured_work, to_tuples

EDGE_CASE_FILES = [
    "",
    "\ufeff",
    " \t\r\n\n",
    '\ufeff"a",b\r\n1,"x\r\ny"\r\n',
    'a,b\n"e\\",2\n',
    'a,b\n5" nail,"say ""hi"""\n',
    'a,b\n"x"tail"more,"\n\n \n"\n',
    "a,b\r1,2\r\r3\r",
    '"a\nb",c\n"",\n,\n""\n',
    'a,b\n1,"never closed\n2,3\n',
    '"never closed',
    'a\n"' + 'long ""text"", ' * 20_000 + '"\n' + "," * 5_000,
]


def generate_csv_contents(count: int, token_limit: int) -> list[str]:
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "é",
        "\\",
        "\x85",
    ]
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def assert_matches_reference_parser(records_df, contents: list[str]) -> None:
    def normalize_newlines(fields):
        return [field.replace("\r\n", "\n").replace("\r", "\n") for field in fields]

    rows_by_file = defaultdict(dict)
    parsed_df = records_df.withColumn("fields", csv.split_values(F.col("text")))
    for row in parsed_df.toArrow().to_pylist():
        assert row["record_no"] not in rows_by_file[row["file_id"]]
        rows_by_file[row["file_id"]][row["record_no"]] = row

    for file_id, content in enumerate(contents, 1):
        expected, has_unclosed_quote = plain_csv.split(content)
        rows = rows_by_file[file_id]
        assert sorted(rows) == list(range(max(len(expected), 1))), repr(content)
        assert {row["size_bytes"] for row in rows.values()} == {len(content.encode())}
        assert [i for i in rows if rows[i]["unclosed"]] == [
            len(expected) - 1
        ] * has_unclosed_quote
        assert (rows[0]["header"] is None) == (not expected)
        for i, fields in enumerate(expected[: -1 if has_unclosed_quote else None]):
            assert normalize_newlines(rows[i]["fields"]) == normalize_newlines(
                fields
            ), repr(content)
            assert normalize_newlines(rows[i]["header"]) == normalize_newlines(
                expected[0]
            )


def test_delivery_records_match_reference_parser(spark):
    contents = EDGE_CASE_FILES + generate_csv_contents(2000, 40)
    rows = [(file_id, "f.csv", content) for file_id, content in enumerate(contents, 1)]
    records_df = read_delivery_records(make_df(spark, model.DELIVERY_SCHEMA, rows))
    assert_matches_reference_parser(records_df, contents)


@pytest.mark.parametrize("count", [1, 2, 3, 5_000, 5_001])
def test_has_more_fields_agrees_with_split_values(spark, count):
    rows = [
        (0, "f.csv", content)
        for content in EDGE_CASE_FILES + generate_csv_contents(2000, 40)
    ]
    records_df = read_delivery_records(make_df(spark, model.DELIVERY_SCHEMA, rows))
    text = F.col("text")
    expected = F.array_size(csv.split_values(text)) > count
    assert records_df.where(
        ~csv.has_more_fields(text, count).eqNullSafe(expected)
    ).isEmpty()


def test_parsing_is_independent_of_partition_boundaries(spark, tmp_path, any_scale):
    contents = EDGE_CASE_FILES[:-1] + generate_csv_contents(25, 300)
    for i, content in enumerate(contents):
        (tmp_path / f"año #{i:03}+%20&.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "23"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 100
        with settings(spark, {"spark.sql.files.maxPartitionNum": "16"}):
            records_df = read_csv_records(spark, str(tmp_path))
    assert_matches_reference_parser(records_df, contents)
    assert records_df.where("file_id = 4").first().file_name == "año #003+%20&.csv"


def test_quote_state_carries_across_batches_without_shuffle(spark, tmp_path):
    contents = generate_csv_contents(5, 600)
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_reference_parser(
            read_csv_records(spark, str(tmp_path)), contents
        )

    (tmp_path / "plain.csv").write_text("a,b\n" * 10_000)
    with measured_work(spark) as metrics:
        assert read_csv_records(spark, str(tmp_path / "plain.csv")).count() == 10_000
    assert metrics["rows_shuffled"] < 100


@pytest.mark.parametrize(("suffix", "codec"), [("gz", gzip), ("bz2", bz2)])
def test_reads_compressed_files(spark, tmp_path, suffix, codec):
    raw_records = ["a,b", *[f'{i},"x\n{i**3}"' for i in range(20_000)]]
    path = tmp_path / f"a.csv.{suffix}"
    path.write_bytes(codec.compress("\n".join(raw_records).encode(), compresslevel=1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        records_df = read_csv_records(spark, str(path))
    assert_same_rows(
        records_df.select("record_no", "text"), list(enumerate(raw_records))
    )


@pytest.mark.parametrize("name", ["absent.csv", ""])
def test_missing_file_or_empty_directory_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_csv_records(spark, str(tmp_path / name))


class TestDeliveries:
    @pytest.fixture(params=["sample_dir", "awkward_dir"], autouse=True)
    def deliveries(self, request, spark):
        if request.param == "awkward_dir":
            request.getfixturevalue("large_scale")
        data_dir = request.getfixturevalue(request.param)
        self.rows = sorted(to_tuples(pq.read_table(f"{data_dir}/csv_files.parquet")))
        self.files = {
            file_id: plain_csv.parse_file(content) for file_id, _, content in self.rows
        }
        self.run = lambda name: QUERIES[name](spark, data_dir)

    def test_file_validation_results(self):
        expected = []
        for file_id, name, content in self.rows:
            file = self.files[file_id]
            size = content and len(content.encode())
            missing_columns = ",".join(sorted(set(model.COLUMNS) - set(file.header)))
            expected.append(
                (
                    file_id,
                    name,
                    file.verdict,
                    missing_columns if file.verdict == "missing_columns" else None,
                    len(file.records) if file.header else None,
                    None if content is None else size or 0,
                    None if content is None else ((size or 0) + 5_000) // 10_000 / 100,
                )
            )
        assert_same_rows(self.run("extract_source_files"), expected)

    def test_parsed_records(self):
        expected = [
            (file_id, record_no, *record.values())
            for file_id, file in self.files.items()
            for record_no, record in enumerate(file.records, 1)
            if file.verdict == "landed"
        ]
        assert_same_rows(self.run("read_csv_records"), expected)

    def test_header_drift(self):
        file_ids_by_header = defaultdict(list)
        for file_id, file in self.files.items():
            if file.header:
                file_ids_by_header[tuple(file.header)].append(file_id)
        expected = [
            (
                min(file_ids),
                max(file_ids),
                ",".join(header),
                len(file_ids),
                sum(len(self.files[file_id].records) for file_id in file_ids),
                ",".join(sorted(set(model.COLUMNS) - set(header))),
                ",".join(sorted(set(header) - set(model.COLUMNS))),
            )
            for header, file_ids in file_ids_by_header.items()
        ]
        assert_same_rows(self.run("csv_header_drift"), expected)

    def test_full_load(self):
        surrogate_keys = {dimension: {} for dimension in model.DIMENSIONS}
        expected = [
            (
                *[row[name] for name in model.CASE_COLUMNS],
                *[
                    ids.setdefault(
                        tuple(map(row.get, dimension.attributes)), len(ids) + 1
                    )
                    for dimension, ids in surrogate_keys.items()
                ],
            )
            for file in self.files.values()
            for row in file.clean
        ]
        assert_same_rows(self.run("refresh_from_csv_files"), expected)

    def test_date_format_detection(self):
        expected = []
        for file_id, file in self.files.items():
            parsed_dates = [
                (record_no, plain_csv.parse_date(record["fecha_ingreso"]))
                for record_no, record in enumerate(file.records, 1)
                if None not in map(record.get, model.MANDATORY_COLUMNS)
            ]
            format_counts = Counter(
                fmt for _, (fmt, _) in parsed_dates if fmt != "none"
            )
            detected_format = max(format_counts, key=format_counts.get, default="none")
            for (record_no, (fmt, timestamp)), row in zip(parsed_dates, file.clean):
                parsed_row = row | {
                    "fecha_ingreso": timestamp if fmt == detected_format else None
                }
                expected.append(
                    (file_id, record_no, detected_format, *parsed_row.values())
                )
        assert_same_rows(self.run("load_detected_dates"), expected)

    def test_storage_size(self):
        loaded = [
            row for row in self.rows if self.files[row[0]].load_verdict == "landed"
        ]
        (report,) = self.run("storage_size_report").collect()
        assert report.files == len(loaded)
        assert report.rows_written == sum(
            len(file.clean) for file in self.files.values()
        )
        assert report.csv_bytes == sum(
            len(content.encode()) for _, _, content in loaded
        )
        assert report.reduction == report.csv_bytes / report.parquet_bytes > 1

    def test_streaming_ingestion_log(self):
        expected = [
            (
                file_id,
                file.load_verdict,
                len(file.clean),
                (
                    len(file.records) - len(file.clean)
                    if file.load_verdict == "landed"
                    else 0
                ),
            )
            for file_id, file in self.files.items()
        ]
        assert_same_rows(self.run("stream_csv_arrivals"), expected)
