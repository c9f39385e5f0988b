"""Tests for the text formats. All malformed lines are synthetic test data."""

import gzip
from collections import Counter
from math import sqrt

import pytest
from pyspark.errors import PySparkException

from tasteloom.operators.ratings import deduplicate_ratings
from tasteloom.operators.sampling import sample_ratings
from tasteloom.plans.loading import BadLinesError, load_table
from tasteloom.session import session_settings
from tasteloom.sources.lines import (
    HiddenFilesError,
    read_lines,
    report_files,
    stream_lines,
)
from tasteloom.sources.text_formats import (
    ITEM_FEATURES,
    RATINGS,
    USER_FEATURES,
    read_item_catalog,
    read_user_catalog,
    write_fields,
    write_ratings,
)
from tasteloom.sources.versioned import read_table
from tests.support import LOG_SCHEMA, assert_same_rows, frame

# For each format, maps an input line to its parsed values, or None if the line is malformed.
PARSE_CASES = {
    RATINGS: {
        "000007,00000002,3.5": (7, 2, 3.5),
        "1,2,3,a remark\rwith,commas": (1, 2, 3.0),
        " +1\t, -2 ,\t-3.5e0 ": (1, -2, -3.5),
        "9223372036854775807,-9223372036854775808,.5": (2**63 - 1, -(2**63), 0.5),
        "1,2,4.": (1, 2, 4.0),
        **dict.fromkeys(
            [
                "",
                "user,item,rating",
                "1,2",
                "1,,3",
                "1,2,nan",
                "1,2,Infinity",
                "1,2,1e999",
                "1,2,4f",
            ]
        ),
        **dict.fromkeys(
            [
                "1.0,2,3",
                "9223372036854775808,2,3",
                '"1",2,3',
                "1;2;3",
                "١,2,3",
                "1,2,3\x0b",
                "1,2,3\x85",
            ]
        ),
    },
    USER_FEATURES: {
        "3,4,000004.jpg": (4, [3.0, 4.0]),
        "-5.": (-5, []),
        " 0 ,2e-1,\t7.JPG ": (7, [0.0, 0.2]),
        "1," * 20_000 + "8.jpg": (8, [1.0] * 20_000),
        **dict.fromkeys(
            [
                "",
                "1,123",
                "1,1.2.jpg",
                "1,me_12.jpg",
                "nan,1.jpg",
                ",1.jpg",
                "1e999,1.jpg",
                "1.jpg,",
            ]
        ),
    },
    ITEM_FEATURES: {
        "img_00000040.jpg,3,4,0": (40, [3.0, 4.0, 0.0]),
        "000046.jpg": (46, []),
        "v1.2/写真_7.p_g,1": (7, [1.0]),
        "8.jpg" + ",1" * 20_000: (8, [1.0] * 20_000),
        **dict.fromkeys(
            ["", "123,1", "img_1_2.jpg,1", "img_1.jpg.bak,1", "12.j_g,1", "img_.jpg"]
        ),
        **dict.fromkeys(["1.jpg,", "1.jpg,inf"]),
    },
}


@pytest.mark.parametrize(
    "text_format", PARSE_CASES, ids=lambda text_format: text_format.kind
)
def test_every_line_is_either_loaded_or_quarantined(spark, tmp_path, text_format):
    (tmp_path / "in put.csv").write_bytes(
        "\r\n".join(PARSE_CASES[text_format]).encode()
    )
    loaded_df = load_table(
        spark, text_format, f"{tmp_path}/in put.csv", f"{tmp_path}/out"
    )
    cases = list(enumerate(PARSE_CASES[text_format].items(), 1))
    assert_same_rows(
        loaded_df,
        [("in put.csv", line_no, *parsed) for line_no, (_, parsed) in cases if parsed],
    )
    quarantined_df = read_table(spark, f"{tmp_path}/out/quarantine/{text_format.kind}")
    assert_same_rows(
        quarantined_df,
        [
            ("in put.csv", line_no, line)
            for line_no, (line, parsed) in cases
            if not parsed
        ],
    )


def test_strict_load_reports_first_malformed_line_and_writes_no_table(spark, tmp_path):
    (tmp_path / "good.csv").write_text("1,2,3\n")
    (tmp_path / "bad.csv").write_text("1,2,3\n\n4,5\n")
    with pytest.raises(BadLinesError, match="Line 2 of bad.csv .* all 2 bad lines"):
        load_table(spark, RATINGS, f"{tmp_path}/*.csv", f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out/ratings").exists()
    assert (
        load_table(
            spark, RATINGS, f"{tmp_path}/good.csv", f"{tmp_path}/out", strict=True
        ).count()
        == 1
    )


def test_line_numbers_are_correct_for_split_multipart_and_compressed_files(
    spark, tmp_path
):
    def make_csv(line_numbers):
        return "".join(
            f"{line_no},1,{'x' if line_no in (1_700, 1_900) else 3}\n"
            for line_no in line_numbers
        )

    (tmp_path / "split.csv").write_text(make_csv(range(1, 2_001)))
    (tmp_path / "packed.gz").write_bytes(gzip.compress(make_csv(range(1, 51)).encode()))
    (tmp_path / "file_name=a%2Fb").mkdir()
    for part, line_numbers in (
        ("part-99999", range(1, 1_500)),
        ("part-100000", range(1_500, 1_801)),
    ):
        (tmp_path / "file_name=a%2Fb" / part).write_text(make_csv(line_numbers))

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = read_lines(spark, tmp_path).collect()
        report = report_files(spark, tmp_path, RATINGS.parse).collect()
    assert len(rows) == 3_850 and all(
        row.line.startswith(f"{row.line_no},") for row in rows
    )
    assert_same_rows(
        report,
        [
            ("split.csv", 2_000, 2, 1_700),
            ("packed.gz", 50, 0, None),
            ("a/b", 1_800, 1, 1_700),
        ],
    )


def test_catalogs_preserve_zero_padding_and_ignore_feature_values(spark, tmp_path):
    (tmp_path / "f").write_text(" img_007.jpg ,oops, 0012.png\n\n")
    blank_row = ("f", 2, "", None, None)
    assert_same_rows(
        read_item_catalog(spark, tmp_path),
        [("f", 1, "img_007.jpg", "007", 7), blank_row],
    )
    assert_same_rows(
        read_user_catalog(spark, tmp_path),
        [("f", 1, "0012.png", "0012", 12), blank_row],
    )


def test_write_ratings_writes_plain_text_and_overwrites_previous_export(
    spark, tmp_path
):
    lines = {
        (7, 2, 4.0): "000007,00000002,4",
        (-7, 123456789012, 0.25): "-000007,123456789012,0.25",
        (-(2**63), 0, 100.0): "-9223372036854775808,00000000,100",
        (1, 1, -0.0000004): "000001,00000001,0",
        (1, 2, -0.0078125): "000001,00000002,-0.007813",
        (1, 3, 0.0000005): "000001,00000003,0.000001",
        (1, 4, 1e40): "000001,00000004,1" + "0" * 40,
    }
    ratings_df = frame(
        spark,
        LOG_SCHEMA,
        [(1, *row) for row in [*lines, (None, 1, 3.0), (1, 1, float("nan"))]],
    )
    write_ratings(ratings_df, tmp_path)
    assert_same_rows(
        write_ratings(ratings_df, tmp_path), [(line,) for line in lines.values()]
    )
    assert_same_rows(
        RATINGS.read(spark, tmp_path).select("user_id", "item_id", "bad_line"),
        [(*row[:2], None) for row in lines],
    )


def test_readers_see_only_last_successful_export_and_sibling_files(spark, tmp_path):
    folder = tmp_path / "ratings"
    write_ratings(frame(spark, LOG_SCHEMA, [(1, 1, 1, 1.0)]), folder)
    (folder / "loose.csv").write_text("3,3,3\n")
    write_ratings(frame(spark, LOG_SCHEMA, [(1, 2, 2, 2.0)]), folder)
    with pytest.raises(PySparkException):
        write_fields(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id)"), folder
        )

    writer = (
        stream_lines(spark, str(folder))
        .select("line")
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{tmp_path}/streamed", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    batch = spark.read.text(str(folder), recursiveFileLookup=True)
    streamed = spark.read.parquet(f"{tmp_path}/streamed")
    for lines in (batch, streamed, read_lines(spark, folder).select("line")):
        assert_same_rows(lines, [("000002,00000002,2",), ("3,3,3",)])
    assert_same_rows(
        spark.read.text(str(folder)).select("value").filter("value != '3,3,3'"),
        [("000002,00000002,2",)],
    )


def test_every_file_is_read_reported_or_rejected(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "day1/r.csv": "1,2,3\n1,2,4\n",
        "day2/r.csv": "oops\n1,2,5\n",
        "em pty.csv": "",
        "_SUCCESS": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    ratings_df = RATINGS.read(spark, tmp_path, with_seq=True)
    expected = [
        ("day1/r.csv", 1, 1),
        ("day1/r.csv", 2, 2),
        ("day2/r.csv", 1, 3),
        ("day2/r.csv", 2, 4),
    ]
    assert_same_rows(ratings_df.select("file_name", "line_no", "seq"), expected)
    assert (
        "SortAggregate"
        not in deduplicate_ratings(ratings_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    (tmp_path / "_late.csv").write_text("oops\n")
    assert_same_rows(
        report_files(spark, tmp_path, RATINGS.parse),
        [
            ("day1/r.csv", 2, 0, None),
            ("day2/r.csv", 2, 1, 1),
            ("em pty.csv", 0, 0, None),
            ("_late.csv", *[None] * 3),
        ],
    )
    with pytest.raises(HiddenFilesError, match="_late.csv"):
        read_lines(spark, tmp_path)


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    entries = [
        ("b", 1, "03"),
        ("a", 2, "01"),
        ("a", 3, None),
        ("a", 10, "02"),
        ("b", 2, "03"),
    ]
    catalog = frame(spark, "file_name string, line_no bigint, id_text string", entries)
    n = 20_000
    samples = sample_ratings(catalog, catalog, n).collect()
    assert_same_rows(
        sample_ratings(catalog.repartition(3), catalog.coalesce(1), n), samples
    )
    assert sorted(sample.draw_no for sample in samples) == list(range(1, n + 1))

    probabilities = {"01": 0.25, "02": 0.25, "03": 0.5}
    counts = Counter(sample[1:] for sample in samples)
    expected = {
        (user, item, rating): n * probabilities[user] * probabilities[item] / 5
        for user in probabilities
        for item in probabilities
        for rating in range(1, 6)
    }
    assert counts == {
        outcome: pytest.approx(count, abs=4 * sqrt(count))
        for outcome, count in expected.items()
    }
    assert (
        sample_ratings(catalog, catalog.limit(0)).isEmpty()
        and sample_ratings(catalog, catalog, 0).isEmpty()
    )
