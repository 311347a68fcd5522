"""Test the refresh pipeline end to end, from delivered CSV files to published reports."""

import csv
import re
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.operators import contracts
from rollbook.operators.frames import literal_frame
from rollbook.plans import curation, ingestion
from rollbook.plans.catalog import REPORTS
from rollbook.plans.comparison import compare_deliveries
from rollbook.plans.curation import ContractError, curate_dataset, export_cleaned_csv
from rollbook.plans.ingestion import (
    validate_delivery,
    ingest_raw_dataset,
    publish_answers,
    refresh_from_raw_files,
)
from rollbook.school.dataset import MissingTablesError, SchoolData
from rollbook.school.schema import POSITION
from rollbook.school.tables import ADMISSIONS, ATTENDANCE, OFFERINGS, TABLES
from rollbook.sources.csv import read_csv
from rollbook.sources.parquet import write_table
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    physical_plan,
    make_raw_school,
    count_records_read,
    rows,
    count_shuffled_rows,
    run_duckdb_query,
)


def read_records_in_file_order(folder, table):
    records = (
        pq.read_table(folder / f"{table.name}.parquet").sort_by(POSITION).to_pylist()
    )
    return [tuple(record[name] or "" for name in table.columns) for record in records]


def write_delivery(source, folder, sample=False):
    """Simulate an upstream delivery: one CSV per table, with positions implied by row order."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        name = f"amostra_{table.name}" if sample else table.delivered_as or table.name
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n" if sample else "\r\n")
            writer.writerows(
                [table.columns, *read_records_in_file_order(source, table)]
            )
    return folder


@pytest.fixture(scope="module")
def refreshed(spark, odd_folder, tmp_path_factory):
    """Run a refresh in a work directory containing partial outputs from an interrupted run."""
    work_dir = tmp_path_factory.mktemp("work")
    partial_outputs = [
        "landed/aulas.csv",
        "cleaned/aulas.parquet",
        "published/score_by_subject.parquet",
    ]
    for output in partial_outputs:
        (work_dir / output).mkdir(parents=True)
        (work_dir / output / "part-00000").write_text("half written")
    delivery = write_delivery(odd_folder, tmp_path_factory.mktemp("delivery"))
    return work_dir, rows(
        refresh_from_raw_files(spark, delivery, work_dir, by_student=True)
    )


def test_landing_preserves_values_and_row_order(spark, odd_folder, refreshed):
    landed = SchoolData(spark, refreshed[0] / "landed")
    for table in TABLES:
        sorted_rows = [row[1:] for row in sorted(rows(landed.raw(table)))]
        assert sorted_rows == read_records_in_file_order(odd_folder, table)


def test_landed_files_are_compressed(refreshed):
    for table in TABLES:
        parts = (refreshed[0] / "landed" / f"{table.name}.csv").glob("part-*")
        assert {part.suffix for part in parts} == {".gz"}


def test_refresh_compresses_cleaned_csv_copies(refreshed):
    for table in TABLES:
        parts = (refreshed[0] / "cleaned" / f"{table.name}.csv").glob("part-*")
        assert {part.suffix for part in parts} == {".gz"}


def test_reported_row_counts_match_written_outputs(spark, refreshed):
    work_dir, counts = refreshed
    assert Counter(stage for stage, *_ in counts) == {
        "landed": 9,
        "cleaned": 9,
        "published": 2,
    }
    for stage, name, count in counts:
        if stage != "published":
            assert read_csv(spark, work_dir / stage / f"{name}.csv").count() == count
        if stage != "landed":
            assert pq.read_table(work_dir / stage / f"{name}.parquet").num_rows == count


@pytest.mark.parametrize(
    ("path", "definition"),
    [
        ("published/admission_rate_by_year", "admission_rate_by_year"),
        ("published/score_by_subject", "score_by_subject"),
        ("cleaned/report/shapes", "curate_dataset"),
        ("cleaned/report/corrections", "cleaning_audit"),
        ("cleaned/report/failures", "top_validation_failures"),
    ],
)
def test_written_reports_match_reference_sql_on_raw_tables(
    spark, odd_folder, refreshed, path, definition
):
    report_df = spark.read.parquet(f"{refreshed[0]}/{path}.parquet")
    assert_matches_sql(report_df, SQL.statement(definition), odd_folder)


@pytest.mark.parametrize(
    "name",
    [
        *(name for name in REPORTS if name.startswith("clean_")),
        "dashboard_datasets",
        "student_features",
        "offering_scorecard",
        "orphan_rates",
    ],
)
def test_reports_on_curated_dataset_match_reference_sql(
    spark, odd_folder, refreshed, name
):
    report_df = REPORTS[name](spark, refreshed[0] / "cleaned")
    assert "regexp" not in physical_plan(report_df)
    assert_matches_sql(report_df, SQL.statement(name), odd_folder)


def test_curation_report_records_source_kind(refreshed):
    source = pq.read_table(refreshed[0] / "cleaned" / "report" / "source.parquet")
    assert source["source_kind"].to_pylist() == ["full"] * 9


def test_sample_and_full_deliveries_are_analysed_separately(
    spark, odd_folder, tmp_path
):
    sources = {"full": Path(data_folder("sf0.001")), "sample": odd_folder}
    full, sample = (
        write_delivery(sources[kind], tmp_path / kind, kind == "sample")
        for kind in sources
    )
    with pytest.raises(ValueError, match="the other a sample"):
        compare_deliveries(spark, full, full, tmp_path / "out")

    actual = {
        row[0]: row
        for row in rows(compare_deliveries(spark, sample, full, tmp_path / "out"))
    }
    assert actual.keys() == sources.keys() and 0 < actual["full"][-1] < 1
    for kind, raw_dir in sources.items():
        [expected] = run_duckdb_query(SQL.statement("delivery_conclusions"), raw_dir)[1]
        assert actual[kind][1:-1] == pytest.approx(expected)
        source = pq.read_table(
            tmp_path / "out" / kind / "cleaned" / "report" / "source.parquet"
        )
        assert set(source["source_kind"].to_pylist()) == {kind}


def test_curated_part_files_are_sorted_by_student(refreshed):
    parts = list(
        (refreshed[0] / "cleaned" / "presencas_aulas.parquet").glob("*.parquet")
    )
    assert parts
    for part in parts:
        student_ids = pq.read_table(part)["aluno_id"].to_pylist()
        assert student_ids == sorted(student_ids)


def test_raw_data_report_rejects_curated_dataset(spark, refreshed):
    with pytest.raises(ValueError, match="reads raw tables"):
        REPORTS["top_blank_columns"](spark, refreshed[0] / "cleaned")


def test_sample_files_are_used_only_when_no_full_files_exist(
    spark, odd_folder, tmp_path
):
    delivery = write_delivery(odd_folder, tmp_path / "in", sample=True)
    row_counts = {
        table: len(read_records_in_file_order(odd_folder, table)) for table in TABLES
    }
    assert rows(ingest_raw_dataset(spark, delivery, tmp_path / "out")) == [
        (
            table.name,
            f"amostra_{table.name}.csv",
            "sample",
            row_counts[table],
            len(table.columns),
        )
        for table in TABLES
    ]
    assert validate_delivery(spark, write_delivery(odd_folder, delivery))[0] == "full"


def test_partial_delivery_is_rejected_before_any_write(spark, odd_folder, tmp_path):
    delivery = write_delivery(
        odd_folder, write_delivery(odd_folder, tmp_path / "in", sample=True)
    )
    (delivery / "aulas.csv").unlink()
    (delivery / "resultados_simulados.csv").unlink()
    with pytest.raises(
        MissingTablesError, match="lacks aulas.csv, resultados_simulados.csv"
    ):
        refresh_from_raw_files(spark, delivery, tmp_path / "work")
    assert not (tmp_path / "work").exists()


def test_completed_stages_are_skipped_only_for_same_run_id(
    spark, odd_folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage_stub(name):
        def run(*_, **__):
            started_stages.append(name)
            if started_stages == ["land", "curate"]:
                raise OSError("machine lost")
            return literal_frame(
                spark, [(name, 1)], "table_name string, row_count bigint"
            )

        return run

    monkeypatch.setattr(ingestion, "ingest_raw_dataset", make_stage_stub("land"))
    monkeypatch.setattr(ingestion, "curate_landed", make_stage_stub("curate"))
    monkeypatch.setattr(ingestion, "publish_answers", make_stage_stub("publish"))
    refresh = partial(
        refresh_from_raw_files,
        spark,
        write_delivery(odd_folder, tmp_path / "in"),
        tmp_path,
    )
    with pytest.raises(OSError):
        refresh(run_id="monday")
    resumed_counts = rows(refresh(run_id="monday"))
    assert started_stages == ["land", "curate", "curate", "publish"]
    for run_id in ("tuesday", None, None, "monday"):
        assert rows(refresh(run_id=run_id)) == resumed_counts
    assert started_stages[4:] == ["land", "curate", "publish"] * 4


def write_delivery_from_records(spark, records, folder):
    for name, df in make_raw_school(spark, records).items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return write_delivery(folder, folder / "in")


def test_refresh_avoids_extra_scans_for_row_counts(spark, tmp_path):
    records = [{"presenca_id": str(n % 2000)} for n in range(2020)]
    delivery = write_delivery_from_records(spark, {ATTENDANCE: records}, tmp_path)
    records_read = count_records_read(
        spark, lambda: refresh_from_raw_files(spark, delivery, tmp_path / "work")
    )
    # One scan each for landing, key profiling, unique rows, duplicate rows, the CSV copy,
    # the table shape and validation.
    assert round(records_read / len(records)) == 7


def test_edge_case_key_counts_match_for_resumed_and_full_runs(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_, **__):
        raise OSError("machine lost")

    duplicate_flag = {"chamada": "Cadastro duplicado?"}
    records = {
        ATTENDANCE: [{"presenca_id": key} for key in (None, "", " ", "a", "a", "A")],
        ADMISSIONS: [
            {"aprovacao_id": "x", **duplicate_flag},
            {"aprovacao_id": "x"},
            duplicate_flag,
        ],
    }
    delivery = write_delivery_from_records(spark, records, tmp_path)
    work_dir = tmp_path / "work"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingestion, "curate_landed", simulate_failure)
        refresh_from_raw_files(spark, delivery, work_dir, run_id="stopped")

    for run_id in ("stopped", "whole"):
        counts_df = refresh_from_raw_files(spark, delivery, work_dir, run_id=run_id)
        assert_same_rows(
            counts_df.filter("row_count > 0 AND stage != 'published'"),
            [
                ("landed", ADMISSIONS.name, 3),
                ("landed", ATTENDANCE.name, 6),
                ("cleaned", ADMISSIONS.name, 1),
                ("cleaned", ATTENDANCE.name, 4),
            ],
        )
        corrections_df = spark.read.parquet(
            f"{work_dir}/cleaned/report/corrections.parquet"
        )
        assert corrections_df.count() == 16
        assert_same_rows(
            corrections_df.filter("row_count != 0"),
            [
                (ADMISSIONS.name, "marked_duplicate", 2),
                (ATTENDANCE.name, "repeated_key", 2),
            ],
        )


def test_publish_rejects_incomplete_curated_dataset(spark, tmp_path):
    for table in TABLES:
        (tmp_path / f"{table.name}.parquet").mkdir()
        if table.name != "aulas":
            (tmp_path / f"{table.name}.parquet" / "_SUCCESS").touch()
    with pytest.raises(MissingTablesError, match="no finished aulas$"):
        publish_answers(spark, tmp_path, tmp_path / "published")


def test_input_is_never_overwritten(spark, odd_folder):
    with pytest.raises(ValueError, match="must not be the input folder"):
        curate_dataset(spark, odd_folder, f"file://{odd_folder}/")
    with pytest.raises(ValueError, match="must not be the input folder"):
        ingest_raw_dataset(spark, odd_folder, odd_folder)


def test_strict_mode_raises_after_writing_all_outputs(spark, tmp_path):
    source = make_raw_school(
        spark, {OFFERINGS: [{"oferta_id": "o", "preco_lista": "-1"}]}
    )
    offerings_df = source[OFFERINGS.name].drop("professor_nome_informado")
    source[OFFERINGS.name] = offerings_df.withColumn("sala.nova", F.lit(" 12 "))
    with pytest.raises(ContractError, match="failed for ofertas_curso;"):
        curate_dataset(spark, source, tmp_path, csv_copies=False, strict=True)
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {"report", *(f"{table.name}.parquet" for table in TABLES)}
    offering = spark.read.parquet(f"{tmp_path}/ofertas_curso.parquet").first()
    assert (offering.preco_lista, offering["sala.nova"]) == (-1, " 12 ")


def test_curation_shuffles_few_rows_and_writes_uncompressed_csv(
    spark, tmp_path, monkeypatch
):
    written_dfs = {}

    def write_table_spy(df, folder, name):
        written_dfs[name] = df
        return write_table(df, folder, name)

    monkeypatch.setattr(curation, "write_table", write_table_spy)
    records = [{"presenca_id": str(n % 2000)} for n in range(2020)]
    curate_dataset(spark, make_raw_school(spark, {ATTENDANCE: records}), tmp_path)
    assert len(rows(written_dfs[ATTENDANCE.name])) == 2000
    assert count_shuffled_rows(written_dfs[ATTENDANCE.name]) < 200
    assert {part.suffix for part in tmp_path.glob("*.csv/part-*")} == {".csv"}


def test_curation_partitions_key_check_by_keys_per_task(spark, tmp_path, monkeypatch):
    plans = {}

    def write_table_spy(df, folder, name):
        plans[name] = physical_plan(df)
        return write_table(df, folder, name)

    monkeypatch.setattr(curation, "write_table", write_table_spy)
    monkeypatch.setattr(contracts, "_KEYS_PER_TASK", 10)
    records = [{"presenca_id": str(n % 45)} for n in range(60)]
    curate_dataset(
        spark, make_raw_school(spark, {ATTENDANCE: records}), tmp_path, csv_copies=False
    )
    assert re.findall(r"hashpartitioning\(_key#\d+, (\d+)\)", plans["failures"]) == [
        "5"
    ]


def test_csv_export_is_idempotent(spark, odd_folder, tmp_path):
    first_result = rows(export_cleaned_csv(spark, odd_folder, tmp_path))
    assert_same_rows(export_cleaned_csv(spark, odd_folder, tmp_path), first_result)
