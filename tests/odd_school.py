"""Generate a small, fully synthetic school dataset with worst-case data quality.

ID columns have low cardinality to produce many duplicates, and are skewed so that one hot key
accounts for a third of each column. Any cell may be null, blank or malformed.
"""

from __future__ import annotations

import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.operators.contracts import Domain
from rollbook.school.schema import POSITION, Field, Table
from rollbook.school.tables import (
    ADMISSIONS,
    ATTENDANCE,
    ENROLMENTS,
    MANIFEST,
    RESULTS,
    SCHOOL_YEARS,
    STUDENTS,
    TABLES,
)

_ROWS = {STUDENTS: 70, ADMISSIONS: 90, ENROLMENTS: 500, RESULTS: 900, ATTENDANCE: 1200}
_EMPTY_VALUES = [None, "", " \t", " ", "-", "NA"]
_TEXTS = [
    "Turma A",
    " turma  a",
    'disse: "oi", saiu',
    "duas\r\nlinhas",
    "c:\\temp\\",
    "🤒",
    "null",
]
_NAMES = ["ana-lu d'ávila", "ANA-LU  D'ÁVILA", "Ana Lu Davila", "ﬁlipe 2º"]
_DATE_LAYOUTS = ["{y}-{m:02}-{d:02}", "{d}/{m}/{y}", "{m:02}-{d:02}-{y}", "{y}/{m}-{d}"]
_VALUES_BY_KIND = {
    "name": _NAMES,
    "email": [" A@Example.COM", "sem email"],
    "place": ["MARACANAU", "juazeiro DO norte", "vila  nova"],
    "acronym": ["u.f.z.", "UFZ", "if  zum"],
    "label_list": ["mat.;FISICA;;mat", " ; ", "artes ; ? ;inglês"],
    "id_number": ["000.000.001-91", "191", "123456789012"],
    "category": ["google", "Feira  Escolar", "rádio"],
}


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    for table in (*TABLES, MANIFEST):
        count = _row_count(table)
        columns = {
            POSITION: pa.array(rng.sample(range(-count, 5 * count), count), pa.int64())
        }
        for field in table.fields:
            cells = [_generate_cell(rng, table, field) for _ in range(count)]
            columns[field.name] = pa.array(cells, pa.string())
        pq.write_table(pa.table(columns), output_dir / f"{table.name}.parquet")
    return output_dir


def _row_count(table: Table) -> int:
    return _ROWS.get(table, 40)


def _generate_cell(rng: random.Random, table: Table, field: Field) -> str | None:
    kind = field.kind.name
    if rng.random() < 0.1:
        return rng.choice(_EMPTY_VALUES)
    if kind == "id":
        number = (
            0
            if rng.random() < 1 / 3
            else rng.randrange(_row_count(field.parent or table))
        )
        return rng.choices([f"X{number}", f"x{number}", f" X{number} "], [30, 1, 1])[0]
    if field.rule is SCHOOL_YEARS:
        return rng.choice(
            ["2021", "2022.0", " 2023", "2024,0", "2025", "2025", "23", "2026"]
        )
    if field.kind.data_type in ("bigint", "double"):
        edge_cases = ["0", "100", "-5", "1e3", "1.234,5", "12d", "NaN", "1e999"]
        number = f"{rng.uniform(0, 110):.3f}".replace(".", rng.choice(".,"))
        return rng.choice(edge_cases) if rng.random() < 0.2 else number
    if kind in ("date", "timestamp"):
        date_format = rng.choice(_DATE_LAYOUTS)
        date_str = date_format.format(
            y=2023, m=rng.randint(1, 4), d=rng.choice([1, 2, 3, 13, 31])
        )
        return date_str + rng.choice(["", " 8:00", " 08:00:59", " 26:75", " 14h30"])
    if isinstance(field.rule, Domain):
        label = rng.choice(
            [*field.rule.labels, "Outro", "outro", "Cadastro duplicado?"]
        )
        decomposed = unicodedata.normalize("NFD", label)
        return rng.choice([label, label.upper(), f" {label}. ", decomposed])
    if field.name == "tabela":
        return rng.choice(["Aulas", " matriculas", "PRESENCAS_AULAS", "outra"])
    return rng.choice(_VALUES_BY_KIND.get(kind, _TEXTS))
