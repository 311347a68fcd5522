"""Test that CSV reads and writes are lossless, using plain Python I/O as the reference."""

import csv
import gzip
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.sources.csv import read_csv, read_numbered_csv, write_csv
from tests.support import assert_same_rows, rows

HEADER = ["first", "with.dot", 'a, "quoted" name']
# Synthetic text that exercises CSV edge cases.
TEXT_FRAGMENTS = [*"a,\"\n\r \t\\#'é🤒\x00", "\r\n", "NA", "null"]
_RNG = random.Random(6)
RECORDS = [
    tuple("".join(_RNG.choices(TEXT_FRAGMENTS, k=_RNG.randint(0, 4))) for _ in HEADER)
    for _ in range(3000)
] + [("", "", ""), ("007", "line\n" * 5000, "x" * 100_000), tuple(HEADER)]

ONE_LINE_RECORDS = [record for record in RECORDS if "\n" not in "".join(record)]

parametrize_split_files = pytest.mark.parametrize(
    "split_files", [False, True], ids=["whole", "split"]
)


@pytest.fixture(autouse=True)
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def quoted(cell):
    return '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\r\n') else cell


def write_file(path, records, header=HEADER, ending="\n", encoding="utf-8"):
    lines = (",".join(map(quoted, record)) + ending for record in [header, *records])
    path.write_bytes("".join(lines).encode(encoding))
    return path


def collect_in_file_order(df):
    sorted_rows = sorted(rows(df))
    assert len({row[0] for row in sorted_rows}) == len(sorted_rows)
    return [row[1:] for row in sorted_rows]


@parametrize_split_files
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_read_preserves_values_and_row_order(
    spark, tmp_path, split_files, ending, encoding
):
    records = ONE_LINE_RECORDS if split_files else RECORDS
    path = write_file(tmp_path / "in.csv", records, ending=ending, encoding=encoding)
    df = read_numbered_csv(spark, path, "position", split_files)
    assert df.dtypes == [("position", "bigint"), *((name, "string") for name in HEADER)]
    assert collect_in_file_order(df) == records
    assert df.count() == len(records)
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == split_files
    assert collect_in_file_order(df.select("position", "`with.dot`")) == [
        r[1:2] for r in records
    ]


@parametrize_split_files
def test_part_files_are_ordered_by_name(spark, tmp_path, split_files):
    records = (ONE_LINE_RECORDS if split_files else RECORDS)[:900]
    parts = {
        "part 1.csv": records[:10],
        "part 2 ç%.csv": records[10:],
        "part 3.csv": [],
    }
    for name, part in parts.items():
        write_file(tmp_path / name, part)
    assert (
        collect_in_file_order(read_numbered_csv(spark, tmp_path, "n", split_files))
        == records
    )


def test_existing_position_column_is_used_and_must_be_numeric(spark, tmp_path):
    path = write_file(
        tmp_path / "in.csv", [("x", "9"), ("y", "2")], header=["cell", "n"]
    )
    assert rows(read_numbered_csv(spark, path, "n")) == [(9, "x"), (2, "y")]
    path = write_file(tmp_path / "bad.csv", [("x", "")], header=["cell", "n"])
    with pytest.raises(Exception, match="no valid n"):
        read_numbered_csv(spark, path, "n").collect()


@parametrize_split_files
def test_blank_lines_are_skipped(spark, tmp_path, split_files):
    (tmp_path / "in.csv").write_text("a,b\n1,2\n\n3,4")
    assert_same_rows(read_csv(spark, tmp_path, split_files), [("1", "2"), ("3", "4")])


@parametrize_split_files
@pytest.mark.parametrize(
    "texts", [["a,b\n1,2,3\n"], ["a,b\n1\n"], ["a,b\n1,2\n", "b,a\n1,2\n"]]
)
def test_malformed_files_raise_instead_of_losing_data(
    spark, tmp_path, split_files, texts
):
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(Exception, match=r"(?i)malformed|header"):
        read_csv(spark, tmp_path, split_files).collect()


@parametrize_split_files
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "notes", [['tela de 15"', "b"], ['tela 15"', "b", 'régua 2" ou 3']]
)
def test_quote_in_unquoted_field_is_literal(
    spark, tmp_path, split_files, ending, notes
):
    records = [(str(index), note) for index, note in enumerate(notes)]
    lines = ["id,note", *map(",".join, records)]
    (tmp_path / "in.csv").write_bytes("".join(line + ending for line in lines).encode())
    assert_same_rows(read_csv(spark, tmp_path, split_files), records)


@parametrize_split_files
@pytest.mark.parametrize(
    "text", ['id,note\n1,tela 15"\n2"x\n', "id,note\r\n1,a\n2,b\n"]
)
def test_malformed_records_raise_instead_of_merging(spark, tmp_path, split_files, text):
    (tmp_path / "in.csv").write_bytes(text.encode())
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, tmp_path, split_files).collect()


@parametrize_split_files
def test_line_separator_is_inferred_from_header(spark, tmp_path, split_files):
    (tmp_path / "in.csv").write_bytes(b"id,note\n1,a\r\n2,b\n")
    assert_same_rows(read_csv(spark, tmp_path, split_files), [("1", "a\r"), ("2", "b")])


@pytest.mark.parametrize("body", ['1,"cut\n2,3\n', '1,"a\nb,c"\n', '15","x""\ny"\n'])
def test_split_read_rejects_multiline_fields(spark, tmp_path, body):
    (tmp_path / "in.csv").write_text("a,b\n" + body)
    with pytest.raises(ValueError, match="ends inside a quoted cell"):
        read_csv(spark, tmp_path, split_files=True)


def test_file_without_header_is_rejected(spark, tmp_path):
    (tmp_path / "in.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        read_csv(spark, tmp_path / "in.csv")


def read_written_records(folder):
    records = []
    for part in sorted(folder.glob("*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            header, *body = map(tuple, csv.reader(file))
        records += body
    return list(header), records


def test_write_produces_standard_csv_and_overwrites_existing_output(spark, tmp_path):
    df = literal_frame(spark, RECORDS, "a string, b string, c string").toDF(*HEADER)
    write_csv(df.repartition(5), tmp_path, "out")
    path = write_csv(df.repartition(2), tmp_path, "out")
    header, records = read_written_records(tmp_path / "out.csv")
    assert header == HEADER
    assert_same_rows(records, RECORDS)
    assert_same_rows(read_csv(spark, path), RECORDS)


def test_gzip_output_is_lossless_and_smaller(spark, tmp_path):
    df = literal_frame(spark, RECORDS, "a string, b string, c string").coalesce(1)
    write_csv(df, tmp_path, "plain")
    path = write_csv(df, tmp_path, "packed", gzip=True)
    [plain], [compressed] = tmp_path.glob("plain.csv/*.csv"), tmp_path.glob(
        "packed.csv/*.csv.gz"
    )
    assert gzip.decompress(compressed.read_bytes()) == plain.read_bytes()
    assert compressed.stat().st_size < plain.stat().st_size / 3
    assert collect_in_file_order(read_numbered_csv(spark, path, "position")) == RECORDS


def test_write_formats_typed_values_and_nulls(spark, tmp_path):
    records = [(2023, 7.5, date(2023, 3, 5), datetime(2023, 3, 5, 9, 7)), (None,) * 4]
    df = literal_frame(spark, records, "a bigint, b double, c date, d timestamp_ntz")
    write_csv(df, tmp_path, "out")
    expected = [("2023", "7.5", "2023-03-05", "2023-03-05 09:07:00"), ("",) * 4]
    assert_same_rows(read_written_records(tmp_path / "out.csv")[1], expected)


def test_empty_table_preserves_header(spark, tmp_path):
    df = read_csv(
        spark, write_csv(literal_frame(spark, [], "a int, b int"), tmp_path, "out")
    )
    assert df.columns == ["a", "b"] and rows(df) == []
