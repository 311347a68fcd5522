"""Tests for standardizing text columns by kind. All names, addresses and IDs are fictitious."""

import math
import random
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollbook.functions.dates import date_layout, date_outcome
from rollbook.functions.labels import Vocabulary
from rollbook.operators import standardize as kinds
from rollbook.operators.frames import literal_frame
from rollbook.operators.standardize import ColumnKind, standardize
from rollbook.school.vocabularies import CITY, ROUTE, SUBJECT
from tests.support import rows

CASES = {
    kinds.ID: {None: "", " a1 ": " a1 ", "NA": "NA"},
    kinds.SQUISHED: {
        " a \t b ": "a b",
        "a\u00a0\x1cb\u3000": "a b",
        "a\r\nb": "a b",
        None: "",
    },
    kinds.TEXT: {
        "   ": None,
        None: None,
        "NA": "NA",
        "a\u200bb": "a\u200bb",
        " null": "null",
    },
    kinds.EMAIL: {
        " Ana@Example.COM ": "ana@example.com",
        "": None,
        "NÃO TEM": "não tem",
    },
    kinds.MATCH_KEY: {
        "MATEMÁTICA": "matematica",
        "Matema\u0301tica": "matematica",
        "1ª Chamada": "1a chamada",
        "On-line": "online",
        "a - b": "a b",
        "justiﬁcado": "justificado",
        "ＵＦＣ": "ufc",
        "???": "",
        None: "",
    },
    kinds.NAME: {
        "ana-maria d'ávila DA silva": "Ana-Maria D'Ávila Da Silva",
        "2a": "2A",
        "mª  JOSÉ": "Mª José",
        "ﬁlipe": "Filipe",
        "joa\u0303o": "Joa\u0303O",
        " ": "",
        None: "",
    },
    kinds.ACRONYM: {
        "u.f.c.": "UFC",
        "Uece": "UECE",
        "if  sul": "IF SUL",
        "-": None,
        None: None,
    },
    kinds.category(SUBJECT): {
        "Mat.": "Matemática",
        "FISICA": "Física",
        "geograﬁa": "Geografia",
        " artes  cênicas": "artes cênicas",
        "-": None,
        "数学": None,
        None: None,
    },
    kinds.category(ROUTE, "?"): {
        "1A CHAMADA": "1ª chamada",
        "": "?",
        "...": "?",
        None: "?",
    },
    kinds.place(CITY): {
        "MARACANAU": "Maracanaú",
        "juazeiro DO norte": "Juazeiro do Norte",
        "rio de janeiro": "Rio De Janeiro",
        "?": None,
    },
    kinds.label_list(SUBJECT): {
        "mat.;FISICA;;mat": "Matemática; Física; Matemática",
        "artes ; ? ;inglês": "artes;  ? ; Inglês",
        " ;\u00a0": None,
        None: None,
    },
    kinds.id_number(11): {
        "123.456.789-00": "12345678900",
        "42": "00000000042",
        "123456789012": None,
        "abc": None,
        "١٢": None,
    },
    kinds.NUMBER: {
        " 7,5\u00a0": 7.5,
        "1e3": 1000.0,
        "1.250": 1.25,
        ".5": 0.5,
        "+12.": 12.0,
    }
    | dict.fromkeys(
        ["1.234,5", "10%", "1d", "0x1p3", "NaN", "inf", "1e999", "1 0", ".", "", None]
    ),
    kinds.bounded_number(0, 100): {"0": 0.0, "100": 100.0, "-0.1": None, "100,1": None},
    kinds.INTEGER: {
        "2,5": 2,
        "3.5": 4,
        "-2.5": -2,
        "2021.0": 2021,
        "007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "dez": None,
    },
    kinds.DATE: dict.fromkeys(
        ["2023-3-5", "2023/03/05", "05/03/2023", "5-3/2023", "\t2023-03-05\n14:30\nx"],
        date(2023, 3, 5),
    )
    | dict.fromkeys(["03-16-2023", "16/03/2023"], date(2023, 3, 16))
    | {"29/02/2024": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    | dict.fromkeys(
        ["", "29/02/2023", "13/13/2023", "2023-16-03", "05/03/23", "05.03.2023", None]
    )
    | dict.fromkeys(
        ["2023-03-05T14:30", "0000-01-01", "00/00/2023", "2023", "x\n2023-03-05"]
    ),
    kinds.TIMESTAMP: {
        "05/03/2023 9:07:59": datetime(2023, 3, 5, 9, 7),
        "2023-01-31  25:70": datetime(2023, 2, 1, 2, 10),
        "2023-03-05 14h30": datetime(2023, 3, 5),
        "2023-03-05 2:30 PM": datetime(2023, 3, 5, 2, 30),
        "2023-03-05 às 10:00": datetime(2023, 3, 5),
        "2023-09-24 02:30": datetime(2023, 9, 24, 2, 30),
        "x 10:00": None,
        None: None,
    },
    ColumnKind("date_layout", "string", date_layout): {
        None: "empty",
        "\u00a0": "empty",
        " 2023-03-05\u00a0": "9999-99-99",
        "31/04/2022": "99/99/9999",
        "ontem 10:30": "with_time",
        "5/3/2023": "other",
    },
    ColumnKind("date_outcome", "string", date_outcome): {
        " ": "blank",
        "31/04/2022": "unreadable",
        "2022/1/2 10:00": "year_first",
        "1/13/2022": "month_first",
        "1/12/2022": "ambiguous",
        "03/3/2022": "day_first",
        "13/1/2022": "day_first",
    },
}

batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def read(spark, kind, values):
    df = literal_frame(spark, enumerate(values), "number bigint, cell string")
    # The shuffle keeps Catalyst from evaluating the rows while planning, so generated code runs.
    result_df = standardize(df.repartition(4), {"cell": kind})
    assert dict(result_df.dtypes)["cell"] == kind.data_type
    return [value for _, value in sorted(rows(result_df))]


def reference_match_key(text):
    decomposed = unicodedata.normalize("NFKD", text.lower())
    valid_chars = [
        c
        for c in decomposed
        if c.isspace() or c in "abcdefghijklmnopqrstuvwxyz0123456789"
    ]
    return " ".join("".join(valid_chars).split())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.name)
def test_known_cases(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(zip(CASES[kind], read(spark, kind, CASES[kind]), strict=True))
        == CASES[kind]
    )


def test_match_key_on_assigned_unicode_characters(spark):
    characters = (chr(code) for code in range(0x20000))
    values = [
        f"a{c}b" for c in characters if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    assert read(spark, kinds.MATCH_KEY, values) == [
        reference_match_key(value) for value in values
    ]


@batch_settings
@given(st.lists(st.text(), min_size=50, max_size=100))
def test_whitespace_normalization_and_match_key_on_arbitrary_text(spark, values):
    assert read(spark, kinds.SQUISHED, values) == [
        " ".join(value.split()) for value in values
    ]
    keys = read(spark, kinds.MATCH_KEY, values)
    assert keys == [reference_match_key(value) for value in values]
    assert read(spark, kinds.MATCH_KEY, keys) == keys


@batch_settings
@given(st.lists(st.text("aBçÉßﬁªǆЖж -'.1$\\\t\u0301😀"), min_size=50, max_size=100))
def test_names_are_title_cased(spark, values):
    assert read(spark, kinds.NAME, values) == [
        " ".join(value.split()).title() for value in values
    ]


@batch_settings
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=100
    )
)
def test_numbers_round_trip_exactly(spark, numbers):
    values = [repr(number).replace(".", ",") for number in numbers]
    assert read(spark, kinds.NUMBER, values) == numbers


def test_number_parsing_matches_python_on_fuzzed_input(spark):
    def parse_number(value):
        try:
            number = float(value.replace(",", "."))
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    rng = random.Random(1)
    alphabet = "00123459..,+-eE d\n"
    values = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(20_000)
    ]
    numbers = [parse_number(value) for value in values]
    assert read(spark, kinds.NUMBER, values) == numbers
    integers = [None if n is None or abs(n) >= 2**63 else round(n) for n in numbers]
    assert read(spark, kinds.INTEGER, values) == integers


def test_dates_round_trip_in_every_format(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    formats = ("%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%d-%m-%Y")
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    expected |= {day.strftime("%m-%d-%Y"): day for day in days if day.day > 12}
    expected |= {re.sub(r"\b0", "", text): day for text, day in expected.items()}
    assert read(spark, kinds.DATE, expected) == list(expected.values())


@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.name)
def test_long_and_malformed_values_do_not_raise(spark, kind):
    # Deliberately corrupted text, made up for the test.
    values = [
        "9" * 200_000,
        " " * 200_000 + "x",
        "ﬁ; " * 5_000,
        "$1\\",
        "\x00",
        "1e" + "9" * 400,
    ]
    assert len(read(spark, kind, values)) == len(values)


def test_long_text_is_not_truncated(spark):
    assert read(spark, kinds.TEXT, ["palavra  " * 100_000]) == [
        " ".join(["palavra"] * 100_000)
    ]


def test_category_labels_can_contain_punctuation(spark):
    label = 'a, "b": c\\'
    assert read(spark, kinds.category(Vocabulary((label,))), [label, "A B C"]) == [
        label,
        label,
    ]


def test_other_columns_pass_through(spark):
    df = literal_frame(spark, [(" 1 ", " 2 ")], "`a.b` string, other string")
    assert rows(standardize(df, {"a.b": kinds.INTEGER})) == [(1, " 2 ")]
