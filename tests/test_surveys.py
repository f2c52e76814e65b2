"""Survey file ingestion tests. The malformed and edge-case contents are synthetic."""

import random

import pytest

from tests import by_hand
from tests.awkward import RAW_SCORES, RAW_TIMES
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    read_table,
    settings,
    collect_tuples,
    write_tables,
)
from voxmart.errors import SourceError
from voxmart.runtime.session import get_shuffle_partitions
from voxmart.schema import SURVEY_FIELDS, SURVEY_FILES
from voxmart.sources.folders import list_files, scan_folder
from voxmart.sources.queries import survey_csv_scan, survey_file_validation
from voxmart.sources.surveys import scan_survey_files, parse_survey_fields
from voxmart.streaming.queries import stream_survey_ingest

HEADER = ",".join(SURVEY_FIELDS)
TIME = "2024-03-31T22:30:00-04:00"

EDGE_CASE_CONTENTS = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    "\n\r\n",
    HEADER,
    f"\N{BYTE ORDER MARK}\r\n{HEADER}\r\n\r\nid1,Ana,bien,5,{TIME},Ventas,SMS\r\n\r\n",
    f'{HEADER}\n id2 ,  " Ana "  ,"dijo ""no"",\r\n\nfin\\",4.125,{TIME},\tVentas\t,""',
    f"{HEADER}\nid3,Ana,corto,1,{TIME}\nid3,Ana,largo,9,{TIME},a,b,surplus,more",
    f"{HEADER}\nid4,Ana,bien,5,{TIME},a,b\n   \nid5,Ana",
    "Score,comment,comment,survey_id\n9,first,second,id6\n,,,",
    f'comment\n27" wide\nlone\rreturn\n""""\n""\n"{'a,""b' * 10_000}"',
]


def make_random_csv(choice, num_records: int, delimiter: str) -> str:
    def format_field(value):
        must_quote = value != value.strip(" ") or any(
            char in value for char in ('"', "\n", "\r", delimiter[0])
        )
        text = (
            '"' + value.replace('"', '""') + '"'
            if must_quote or choice([True, False, False])
            else value
        )
        return choice(["", "", " "]) + text + choice(["", "", "  "])

    def make_random_text():
        return "".join(
            choice([*'añ ,;|"\\\n\t🙂', "\r\n"]) for _ in range(choice(range(9)))
        )

    header = choice(
        [SURVEY_FIELDS, SURVEY_FIELDS[::-1], ("extra", *SURVEY_FIELDS[1:5])]
    )
    rows = [
        [
            {"score": "3.5", "created_at": TIME}.get(name) or make_random_text()
            for name in header
        ]
        for _ in range(num_records)
    ]
    return "".join(
        delimiter.join(map(format_field, row)) + choice(["\n", "\r\n", "\n\n"])
        for row in [header, *rows]
    )


def make_edge_case_files() -> list[tuple]:
    choice = random.Random(3).choice
    files = [(",", content) for content in EDGE_CASE_CONTENTS]
    files += [
        (";", f'score;created_at\n1;{TIME}\n"{score or ""}";{TIME}')
        for score in RAW_SCORES
    ]
    files += [
        (";", f"created_at;area\n{time or ''};x") for time in dict.fromkeys(RAW_TIMES)
    ]
    files += [
        (sep, make_random_csv(choice, 12, sep))
        for sep in 4 * [",", ";", "|", "\t", "^", "\\", "]", "::", "$"]
    ]
    return [
        (2**32 + i, at("2026-08-02"), f"{i}.csv", *file) for i, file in enumerate(files)
    ]


@pytest.fixture(scope="module", params=["sample", "odd", "none"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("files"),
        {SURVEY_FILES: make_edge_case_files() if request.param == "odd" else []},
    )


def test_scan_matches_reference_parser(spark, data_dir):
    expected = [
        row
        for file in read_table(data_dir, SURVEY_FILES)
        for row in by_hand.parse_survey_file(file)
    ]
    assert_same_rows(collect_dicts(survey_csv_scan(spark, data_dir)), expected)


def test_validation_matches_reference_parser(spark, data_dir):
    def validate_file(file):
        rows = by_hand.parse_survey_file(file)
        parsed = [
            (
                by_hand.parse_raw_score(row["score"]),
                by_hand.typed_time(row["created_at"]),
            )
            for row in rows
        ]
        invalid_record_nos = [
            record_no for record_no, values in enumerate(parsed, 1) if None in values
        ]
        header = (
            by_hand.split_csv(file["content"] or "", file["field_delimiter"]) or [[]]
        )[0]
        return dict(
            file_id=file["file_id"],
            verdict=(
                "missing_file"
                if file["content"] is None
                else "bad_records" if invalid_record_nos else "ok"
            ),
            record_count=len(rows),
            bad_records=len(invalid_record_nos),
            first_bad_record=min(invalid_record_nos, default=None),
            missing_columns=(
                None
                if file["content"] is None
                else ",".join(sorted(set(SURVEY_FIELDS) - set(header)))
            ),
        )

    expected = [validate_file(file) for file in read_table(data_dir, SURVEY_FILES)]
    assert_same_rows(collect_dicts(survey_file_validation(spark, data_dir)), expected)


def test_streaming_ingest_matches_batch_reference(spark, data_dir):
    records_by_file = {
        file["file_id"]: by_hand.survey_records(file)
        for file in read_table(data_dir, SURVEY_FILES)
    }
    expected = [
        dict(
            file_id=file_id,
            accepted=records is not None,
            staged_rows=len(records or []),
            distinct_ids=len({record["external_id"] for record in records or []}),
            score_sum=sum(record["score"] for record in records or []),
        )
        for file_id, records in records_by_file.items()
    ]
    assert_same_rows(collect_dicts(stream_survey_ingest(spark, data_dir)), expected)


def test_utc_offsets_are_valid_up_to_18_hours(spark):
    rows = [
        ("1", f"2024-03-01T18:00:00+{offset}") for offset in ("18:00", "18:01", "04:60")
    ]
    parsed_df = parse_survey_fields(
        spark.createDataFrame(rows, ["score", "created_at"])
    )
    assert collect_tuples(parsed_df, "typed_time") == [
        (None,),
        (None,),
        (at("2024-03-01"),),
    ]


@pytest.mark.parametrize(
    ("time_format", "text"),
    [
        ("dd/MM/yyyy HH:mm", "29/09/2024 02:30"),
        ("dd/MM/yyyy HH:mm X", "28/09/2024 22:30 -04"),
    ],
)
def test_custom_time_format_is_accepted_alongside_default(spark, time_format, text):
    raw_times = [
        text,
        "2024-09-29T02:30:00",
        "31/02/2024 02:30",
        "ayer",
        f"{text} y pico",
    ]
    raw_df = spark.createDataFrame(
        [(n, "1", time) for n, time in enumerate(raw_times)],
        ["n", "score", "created_at"],
    )
    parsed_times = [
        time
        for _, time in collect_tuples(
            parse_survey_fields(raw_df, time_format), "n", "typed_time"
        )
    ]
    assert parsed_times == [at("2024-09-29T02:30:00")] * 2 + [None] * 3


@pytest.mark.parametrize("large_file_bytes", [10**9, 2_000], ids=["whole", "in blocks"])
def test_scan_folder_reads_in_filename_order_with_per_file_headers(
    spark, tmp_path, large_file_bytes
):
    choice = random.Random(4).choice
    contents = [
        make_random_csv(choice, num_records, ";") for num_records in (3, 400, 0, 250)
    ]
    contents.append(
        '\N{BYTE ORDER MARK}comment;area\r\n"'
        + "longer than a block\r\n\n" * 200
        + '";x\r\nlast;y'
    )
    for file_id, content in enumerate(contents, 1):
        (tmp_path / f"día {file_id}.csv").write_bytes(content.encode())
    (tmp_path / "notes.txt").write_text("not;a\nsurvey;file")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_dicts(
            scan_folder(
                spark,
                str(tmp_path),
                SURVEY_FIELDS,
                ";",
                large_file_bytes=large_file_bytes,
            )
        )

    files = [
        dict(file_id=file_id, field_delimiter=";", content=text)
        for file_id, text in enumerate(contents, 1)
    ]
    expected = [row for file in files for row in by_hand.parse_survey_file(file)]
    assert_same_rows([row for row in actual if row["record_no"]], expected)


@pytest.mark.parametrize("large_file_bytes", [10**9, 0], ids=["whole", "in blocks"])
def test_parsed_records_are_independent_of_file_size_and_encoding(
    spark, tmp_path, large_file_bytes
):
    rng = random.Random(5)
    # When adjacent, the last three characters can form the byte sequence of a UTF-16 or UTF-32 line feed.
    fragments = [
        '"',
        '""',
        ",",
        " ",
        "x",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "🙂",
        "\u0100",
        "\u0a05",
        "\U000a0000",
    ]
    fuzz_inputs = [
        "comment,area\n" + "".join(rng.choices(fragments, k=rng.choice([6, 20, 150])))
        for _ in range(60)
    ]
    contents = [content[:400] for content in EDGE_CASE_CONTENTS[1:]] + [
        'comment\n"never closed\n""\nfine\n\r',
        *fuzz_inputs,
    ]
    encodings = ["UTF-8", "UTF-8", "UTF-16LE", "UTF-16BE", "UTF-32LE", "UTF-32BE"]
    files = [
        (file_id, encodings[file_id % 6], ",", content)
        for file_id, content in enumerate(["\n", *contents], 1)
    ]
    for file_id, encoding, _, content in files:
        bom = "\N{BYTE ORDER MARK}" if file_id % 6 != 1 else ""
        (tmp_path / f"{file_id:03}.csv").write_bytes(
            (bom + content.removeprefix(bom)).encode(encoding)
        )

    expected_df = scan_survey_files(
        spark.createDataFrame(
            files, ["file_id", "encoding", "field_delimiter", "content"]
        )
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "201",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual_df = scan_folder(
            spark, str(tmp_path), SURVEY_FIELDS, large_file_bytes=large_file_bytes
        )
    assert_same_rows(collect_dicts(actual_df), collect_dicts(expected_df))


def test_malformed_byte_does_not_fail_folder_scan(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("comment\nñ".encode("utf-16") + b"\x00")
    assert collect_tuples(
        scan_folder(spark, str(tmp_path), SURVEY_FIELDS), "comment"
    ) == [("ñ\N{REPLACEMENT CHARACTER}",)]


def test_scan_accepts_empty_folder_and_rejects_missing_path(spark, tmp_path):
    assert scan_folder(spark, str(tmp_path), SURVEY_FIELDS).count() == 0
    with pytest.raises(SourceError, match="does not exist"):
        scan_folder(spark, str(tmp_path / "absent.csv"), SURVEY_FIELDS)


def test_small_files_are_packed_into_fewer_partitions(spark, tmp_path):
    num_files = 3 * get_shuffle_partitions(spark)
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text(
            f"{HEADER}\nid{i},Ana,bien,5,{TIME},Ventas,SMS"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        for df in (
            list_files(spark, str(tmp_path)),
            scan_folder(spark, str(tmp_path), SURVEY_FIELDS),
        ):
            partition_ids = collect_tuples(df.selectExpr("spark_partition_id()"))
            assert len(partition_ids) == num_files and len(
                set(partition_ids)
            ) <= get_shuffle_partitions(spark)
