"""Test that incremental merges and streams match a full rebuild, even after failures or replays."""

import random
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.school.dataset import SchoolData
from rollbook.school.schema import POSITION
from rollbook.school.stored import StoredTable
from rollbook.school.tables import ATTENDANCE, CLASSES, ENROLMENTS, RESULTS
from rollbook.sources.keyed_table import BatchNumberError, KeyedTable
from rollbook.streaming.curation import CuratedStream, ValidatedStream
from rollbook.streaming.monitors import AttendanceMonitor, DailyScoreMonitor
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_same_rows,
    make_raw_table,
    count_records_read,
    rows,
    sql_rows,
)


def run_stream_with_restart(job_factory, source, input_dir):
    """Stream a table as three randomly ordered files, with a failure and a restart.

    The job fails after writing the second batch. Return the restarted job.
    """
    job = job_factory()
    records = pq.read_table(source / f"{job.table.name}.parquet")
    indices = random.Random(8).sample(range(len(records)), len(records))
    input_dir.mkdir()

    def write_input_file(file_index):
        pq.write_table(
            records.take(indices[file_index::3]), input_dir / f"{file_index}.parquet"
        )

    def apply_then_fail(batch_df, batch_id, original_apply=job.apply):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("machine lost")

    write_input_file(0)
    write_input_file(1)
    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="machine lost"):
        job.catch_up(input_dir, files_per_batch=1)
    write_input_file(2)
    restarted_job = job_factory()
    restarted_job.catch_up(input_dir, files_per_batch=1)
    return restarted_job


def test_merge_actions(spark, tmp_path):
    def make_delivery(**positions):
        records = [
            {"matricula_id": k, POSITION: n, "ano": str(n)}
            for k, n in positions.items()
        ]
        return make_raw_table(spark, ENROLMENTS, records)

    target = StoredTable(spark, tmp_path, ENROLMENTS)
    target.merge(make_delivery(a=10, b=20, c=30), delivery=0)
    expected = [
        ("a", 10, "kept"),
        ("b", 5, "replaced"),
        ("c", 30, "kept"),
        ("d", 40, "inserted"),
    ]
    for _ in range(2):
        target.merge(make_delivery(b=5, c=35, d=40), delivery=1)
        merged_df = target.read_with_actions()
        assert_same_rows(
            merged_df.select("matricula_id", "ano", "merge_action"), expected
        )
    target.merge(make_delivery(b=5, c=35, d=40), delivery=2)
    assert_same_rows(target.read(), merged_df.drop("merge_action"))


def test_reused_batch_id_requires_identical_records(spark, tmp_path):
    first_df, other_df = (
        make_raw_table(spark, ENROLMENTS, [{"matricula_id": key}, {}]) for key in "ab"
    )
    target = StoredTable(spark, tmp_path, ENROLMENTS)
    target.merge(first_df, delivery=0)
    target.merge(first_df.fillna("").orderBy("matricula_id"), delivery=0)
    with pytest.raises(BatchNumberError, match="batch 0 with other records"):
        target.merge(other_df, delivery=0)
    assert_same_rows(target.read().select("matricula_id"), [("a",), ("",)])


@pytest.mark.parametrize("kind", [CuratedStream, ValidatedStream])
def test_stream_input_requires_position_column(spark, tmp_path, kind):
    input_dir = str(tmp_path / "in")
    make_raw_table(spark, RESULTS, [{"resultado_id": "r"}]).drop(
        POSITION
    ).write.parquet(input_dir)
    with pytest.raises(StreamingQueryException, match=f"no valid {POSITION}"):
        kind(spark, tmp_path / "out", RESULTS).catch_up(input_dir)


def test_merged_deliveries_match_full_rebuild(
    spark, odd_folder, tmp_path, as_on_a_cluster
):
    raw_df = SchoolData(spark, odd_folder).raw(ENROLMENTS)
    target = StoredTable(spark, tmp_path, ENROLMENTS)
    for batch_id, batch_df in enumerate(raw_df.randomSplit([1.0, 1.0, 1.0], seed=9)):
        target.merge(batch_df, batch_id)
    assert_matches_sql(
        target.read().drop(POSITION), SQL.statement("clean_enrolments"), odd_folder
    )


def test_curated_stream_matches_full_rebuild(spark, odd_folder, tmp_path):
    job = run_stream_with_restart(
        lambda: CuratedStream(spark, tmp_path / "out", RESULTS),
        odd_folder,
        tmp_path / "in",
    )
    assert_matches_sql(
        job.read().drop(POSITION), SQL.statement("clean_results"), odd_folder
    )


def test_each_record_is_accepted_or_quarantined_exactly_once(
    spark, odd_folder, tmp_path
):
    job = run_stream_with_restart(
        lambda: ValidatedStream(spark, tmp_path / "out", ENROLMENTS),
        odd_folder,
        tmp_path / "in",
    )
    processed_df = job.accepted().union(job.quarantined().drop("failed_columns"))
    assert_same_rows(processed_df, SchoolData(spark, odd_folder).raw(ENROLMENTS))


def test_range_and_domain_violations_are_quarantined(spark, tmp_path):
    records = [
        {},
        {"ano": "2025,0", "nota_diagnostico": "100", "bolsa_percentual": "dez"},
        {"nota_diagnostico": "100,5", "materia_declarada": "MAT."},
        {"status_matricula": "Cancelado", "ano": "23", "materia_declarada": "Artes"},
    ]
    job = ValidatedStream(spark, tmp_path, ENROLMENTS)
    assert rows(job.read()) == rows(job.accepted()) == []
    job.apply(make_raw_table(spark, ENROLMENTS, records), 0)
    assert_same_rows(
        job.read().select(POSITION, "failed_columns"),
        [
            (3, ["nota_diagnostico"]),
            (4, ["ano", "materia_declarada", "status_matricula"]),
        ],
    )


def test_attendance_monitor_matches_aggregation_of_cleaned_table(
    spark, odd_folder, tmp_path
):
    classes = {
        c["aula_id"]: (c["ano"], c["turma"])
        for c in sql_rows("clean_classes", odd_folder)
    }
    groups = defaultdict(list)
    for record in sql_rows("clean_attendance", odd_folder):
        group_key = record["aluno_id"], *classes.get(record["aula_id"], (None, None))
        groups[group_key].append(record["status_presenca"] in ("Presente", "Atrasado"))
    job = run_stream_with_restart(
        lambda: AttendanceMonitor(spark, tmp_path / "out", odd_folder),
        odd_folder,
        tmp_path / "in",
    )
    assert_same_rows(
        job.read(), [(*g, len(x), sum(x), fmean(x)) for g, x in groups.items()]
    )


def test_lower_position_record_retracts_count_after_retry(spark, tmp_path, monkeypatch):
    def make_batch(position, student_id, status):
        fields = {"presenca_id": "p", "aluno_id": student_id, "status_presenca": status}
        return make_raw_table(spark, ATTENDANCE, [{POSITION: position, **fields}])

    def simulate_failure(*_):
        raise OSError("machine lost")

    job = AttendanceMonitor(
        spark, tmp_path, {"aulas": make_raw_table(spark, CLASSES, [])}
    )
    job.apply(make_batch(9, "a", "Presente"), 0)
    assert rows(job.read()) == [("a", None, None, 1, 1, 1.0)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "add", simulate_failure)
        job.apply(make_batch(2, "b", "Ausente"), 1)
    job.apply(make_batch(2, "b", "Ausente"), 1)
    job.apply(make_batch(5, "c", "Presente"), 2)
    assert rows(job.read()) == [("b", None, None, 1, 0, 0.0)]


def test_insert_only_changes_are_scanned_once(spark, tmp_path):
    records = [{"presenca_id": str(n), "aluno_id": str(n % 5)} for n in range(2000)]
    job = AttendanceMonitor(
        spark, tmp_path, {"aulas": make_raw_table(spark, CLASSES, [])}
    )
    records_read = count_records_read(
        spark, lambda: job.apply(make_raw_table(spark, ATTENDANCE, records), 0)
    )
    assert round(records_read / len(records)) == 1


def test_batch_retracts_multiple_counts_including_null_ids(spark, tmp_path):
    def make_batch(*records):
        columns = (POSITION, "presenca_id", "aluno_id", "aula_id", "status_presenca")
        return make_raw_table(
            spark, ATTENDANCE, [dict(zip(columns, r, strict=True)) for r in records]
        )

    classes_df = make_raw_table(
        spark, CLASSES, [{"aula_id": "c", "ano": "2024", "turma": "A"}]
    )
    job = AttendanceMonitor(spark, tmp_path, {"aulas": classes_df})
    initial = [
        (10 + n, key, None, None, "Presente")
        for n, key in enumerate([None, "p", "q", "r"])
    ]
    job.apply(
        make_batch(
            *initial, (20, "s", None, None, None), (21, "p", "a", "c", "Presente")
        ),
        0,
    )
    job.apply(make_batch(), 1)
    assert rows(job.read()) == [("", None, None, 5, 4, 0.8)]
    replacements = [
        (n, key, "a", "c", "Ausente") for n, key in enumerate(["", "p", "q"])
    ]
    job.apply(make_batch(*replacements, (5, "s", "a", "c", "Atrasado")), 2)
    assert_same_rows(
        job.read(), [("", None, None, 1, 1, 1.0), ("a", 2024, "A", 4, 1, 0.25)]
    )


def test_daily_scores_match_aggregation_without_deduplication(
    spark, odd_folder, tmp_path
):
    subjects = {
        e["simulado_id"]: e["materia"] for e in sql_rows("clean_mock_exams", odd_folder)
    }
    results = defaultdict(dict)
    groups = defaultdict(list)
    for cell in sql_rows("read_cells", odd_folder):
        if cell["table_name"] == RESULTS.name:
            results[cell[POSITION]][cell["column_name"]] = cell
    for cells in results.values():
        if start_time := cells["inicio_simulado"]["as_timestamp"]:
            subject = subjects.get(cells["simulado_id"]["spelling"])
            groups[start_time.date(), subject].append(cells["nota"]["as_number"])
    expected = []
    for group_key, scores in groups.items():
        non_null = [score for score in scores if score is not None]
        valid = [score for score in non_null if 0 <= score <= 100]
        mean = fmean(valid) if valid else None
        expected.append(
            (*group_key, len(scores), len(valid), len(non_null) - len(valid), mean)
        )
    job = run_stream_with_restart(
        lambda: DailyScoreMonitor(spark, tmp_path / "out", odd_folder),
        odd_folder,
        tmp_path / "in",
    )
    assert_same_rows(job.read(), expected)
