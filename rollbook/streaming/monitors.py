"""Incrementally aggregated attendance and mock exam metrics."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.measures import one_if
from rollbook.operators.dedup import DISPLACED, find_upserts
from rollbook.operators.frames import union_by_name
from rollbook.operators.joins import lookup_join
from rollbook.operators.standardize import ID, NUMBER, TIMESTAMP, standardize
from rollbook.runtime import materialize
from rollbook.school.cleaning import clean, read_cells
from rollbook.school.dataset import Source, open_school
from rollbook.school.schema import POSITION
from rollbook.school.students import is_attended
from rollbook.school.tables import ATTENDANCE, CLASSES, MOCK_EXAMS, RESULTS, SCORE_RANGE
from rollbook.sources import files
from rollbook.sources.keyed_table import BATCH_COLUMN, KeyedTable
from rollbook.streaming.job import ArrivalJob


class AttendanceMonitor(ArrivalJob):
    """Aggregates attendance by student, school year and group. ``source`` provides the classes.

    A record with an earlier source position can arrive after its key was counted, and may refer to
    a different student or class. Streaming aggregations cannot retract a count, so a ledger stores
    the current record for each key, and each batch applies the ledger's changes to the totals.
    """

    _GROUP = ("aluno_id", "ano", "turma")
    _GROUP_SCHEMA = "aluno_id string, ano bigint, turma string"

    def __init__(self, spark: SparkSession, folder: files.Path, source: Source) -> None:
        super().__init__(spark, folder, ATTENDANCE)
        self._source = source
        entry_schema = f"{POSITION} bigint, {self._GROUP_SCHEMA}, attended bigint"
        self._ledger = KeyedTable(
            spark,
            files.join(folder, "ledger"),
            f"presenca_id string, {entry_schema}, {DISPLACED} struct<{entry_schema}>",
            ["presenca_id"],
        )
        self._totals = KeyedTable(
            spark,
            files.join(folder, "totals"),
            f"{self._GROUP_SCHEMA}, records bigint, attended bigint",
            self._GROUP,
        )

    @cached_property
    def _classes(self) -> DataFrame:
        school = open_school(self.spark, self._source)
        return materialize(school.cleaned(CLASSES, "aula_id", "ano", "turma"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.upsert(self._ledger_changes(batch_df), batch_id)
        self._totals.add(self._movements(self._ledger.last_changes()), batch_id)

    def read(self) -> DataFrame:
        """Return ``records``, ``attended`` and ``attendance_rate`` per student, year and group."""
        totals_df = self._totals.read().filter(F.col("records") > 0).drop(BATCH_COLUMN)
        return totals_df.withColumn(
            "attendance_rate", F.try_divide("attended", "records")
        )

    def _ledger_changes(self, batch_df: DataFrame) -> DataFrame:
        key = ATTENDANCE.key
        keys_df = read_cells(batch_df, ATTENDANCE, [key, "aula_id"])
        cleaned_df = clean(
            batch_df,
            ATTENDANCE,
            [*keys_df.columns, POSITION, "aluno_id", "status_presenca"],
        )
        existing_df = self._ledger.candidates(keys_df).drop(DISPLACED, BATCH_COLUMN)
        upserts_df = find_upserts(cleaned_df, existing_df, key, POSITION)
        entries_df = lookup_join(
            upserts_df, self._classes, "aula_id", [POSITION], "left", key_source=keys_df
        )
        return entries_df.withColumn("attended", one_if(is_attended()))

    def _movements(self, changes_df: DataFrame) -> DataFrame:
        additions_df = changes_df.select(
            *self._GROUP, F.lit(1).alias("records"), "attended"
        )
        # Filter on a nested field: Parquet data skipping has statistics for fields, not structs.
        replaced_df = changes_df.filter(F.isnotnull(f"{DISPLACED}.{POSITION}")).select(
            f"{DISPLACED}.*"
        )
        retractions_df = replaced_df.select(
            *self._GROUP,
            F.lit(-1).alias("records"),
            F.negative("attended").alias("attended"),
        )
        return union_by_name([additions_df, retractions_df])


class DailyScoreMonitor(ArrivalJob):
    """Aggregates attempts, out-of-range scores and the mean score by exam day and subject.

    ``source`` provides the mock exams. Each attempt is counted on its start date, no matter how
    late the record arrives. The output has one row per day and subject.
    """

    def __init__(self, spark: SparkSession, folder: files.Path, source: Source) -> None:
        super().__init__(spark, folder, RESULTS)
        self._source = source
        self._days = KeyedTable(
            spark,
            files.join(folder, "days"),
            "exam_day date, materia string, "
            "records bigint, scores bigint, out_of_range bigint, points double",
            ["exam_day", "materia"],
        )

    @cached_property
    def _exams(self) -> DataFrame:
        school = open_school(self.spark, self._source)
        return materialize(school.cleaned(MOCK_EXAMS, "simulado_id", "materia"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        kinds = {"simulado_id": ID, "inicio_simulado": TIMESTAMP, "nota": NUMBER}
        is_out_of_range = SCORE_RANGE.broken_by(F.col("nota"))
        valid_score = F.when(~is_out_of_range, F.col("nota"))
        # Pre-aggregate to one row per exam and day so that large exams do not skew the join.
        exam_totals_df = (
            standardize(batch_df, kinds)
            .groupBy(
                "simulado_id", F.col("inicio_simulado").cast("date").alias("exam_day")
            )
            .agg(
                F.count("*").alias("records"),
                F.count(valid_score).alias("scores"),
                F.count_if(is_out_of_range).alias("out_of_range"),
                F.sum(valid_score).alias("points"),
            )
        )
        with_subject_df = exam_totals_df.join(self._exams, "simulado_id", "left").drop(
            "simulado_id"
        )
        self._days.add(with_subject_df, batch_id)

    def read(self) -> DataFrame:
        """Return ``records``, ``scores``, ``out_of_range``, ``mean_score`` per day and subject."""
        # Drop undated attempts on read, as filtering at ingestion would parse each timestamp twice.
        daily_df = self._days.read().filter(F.isnotnull("exam_day"))
        return daily_df.withColumn("mean_score", F.try_divide("points", "scores")).drop(
            "points", BATCH_COLUMN
        )
