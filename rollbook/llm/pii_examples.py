"""Synthetic training examples for the PII classifier, for corpora without labelled spans.

Synthetic PII and hard negatives are inserted into corpus passages, so that the classifier sees both
in the context of the corpus's own language. All values are randomly generated, not real PII.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import sanitize_text
from rollbook.llm.pii_spans import Span, iban_remainder, passes_luhn
from rollbook.llm.workers import Columns, map_batches
from rollbook.operators.sampling import bounded_sample

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholders: {d3} is three digits, {l4-9} four to nine lowercase letters, {w} a passage word.
_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "l": string.ascii_lowercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*",
}
_PLACEHOLDER = re.compile(r"\{(\w)(\d*)-?(\d*)\}")

_PASSWORD_PREFIXES = (
    "password=|password: |pwd=|token = \"|token=|secret = '|api_key=|API_KEY: "
)
# Each entry holds the PII kind (None for negatives), then pipe-delimited prefixes and formats.
_TEMPLATES = (
    ("email", "|mail |contact: ", "{l4-9}.{d2}@{l5}.example.com|{l5}é{l2}@example.org"),
    (
        "email",
        "|write to ",
        "{l4-9} [at] {l6} [dot] com|{l4-9}(at){l6}.org|{l4-9} at {l6} dot net",
    ),
    (
        "ip",
        "|host ",
        "2001:db8:{h4}:{h4}:{h4}:{h4}:{h3}:{h4}|2001:db8::{h4}:{h3}|fe80::{h4}:{h4}",
    ),
    (
        "phone",
        "|call |Tel. ",
        "({n3}) 555-{d4}|{n3}-555-{d4}|{n3}.555.{d4}|({n2}) 9{d4}-{d4}",
    ),
    (
        "phone",
        "|phone: ",
        "+1 ({n3}) 555-{d4}|+{n2} {n2} {d4} {d4}|0{n1} {d2} {d2} {d2} {d2}",
    ),
    (
        "phone",
        "phone |mobile: |fax |call ",
        "{n3}555{d4}|555-{d4}|0{n2} {d7-8}|0{n3}/{d6}",
    ),
    (
        "card",
        "|card |Visa ",
        "4{d15}|5{d3} {d4} {d4} {d4}|4{d3}.{d4}.{d4}.{d4}|3{d3}/{d6}/{d5}",
    ),
    ("national_id", "|SSN |CPF: ", "{d3}-{d2}-{d4}|{d3}.{d3}.{d3}-{d2}"),
    ("national_id", "SSN: |CPF |tax id |passport ", "{d9}|{d11}|{d3} {d2} {d4}"),
    (
        "iban",
        "|IBAN ",
        "DE00 {d4} {d4} {d4} {d4} {d2}|ES00{d20}|GB00 BANK {d4} {d4} {d4} {d2}",
    ),
    (
        "secret",
        "||key ",
        "AKIA{k16}|ASIA{k16}|ghp_{a36}|sk-{a32-48}|xoxb-{d11}-{a24}|AIza{a35}",
    ),
    ("secret", _PASSWORD_PREFIXES, "{h16-64}|{h32}|{h40}|{a16-40}|{p8-16}|{w}{d4}!"),
    ("secret", "Bearer |token |secret ", "{h32}|{h40}|{a20-60}"),
    (
        None,
        "|on |date: ",
        "20{d2}-0{n1}-1{d1}|1{d1}.0{n1}.19{d2}|0{n1}/2{n1}/20{d2}|19{d2}-20{d2}",
    ),
    (
        None,
        "|at ",
        "1{d1}:3{d1}:0{d1}|20{d2}-0{n1}-1{d1} 1{d1}:4{d1}:2{d1}|{n1}:{n1}:{n2}",
    ),
    (
        None,
        "|total |$",
        "{n3} {d3} {d3}|{n1}.{d3}.{d3}|{n1-5}.{d4-9}|{n2} {n2} {n3} {n1} {n2}",
    ),
    (
        None,
        "|order |invoice no. |ticket #|serial ",
        "{n7-11}|{d4}-{d6}|{d3}-{d7}|{l2}{d8}",
    ),
    (
        None,
        "||serial ",
        "{d16}|{d12-20}|{d4} {d4} {d4} {d4}|{d4}-{d4}-{d4}-{d4}|{d4}.{d6}.{d5}",
    ),
    (None, "||version ", "{n3}.{n3}.3{d2}.{n3}|{n2}.9{d2}.{n1}.{n2}|+{n1-7}|XX00{d18}"),
    (
        None,
        "|ISBN |version ",
        "978-{d1}-{d3}-{d5}-{d1}|{n1}.{d2}.{d4}|{n2}.{d1}.{d4}.{n3}",
    ),
    (
        None,
        "|commit |sha256: |md5=|checksum ",
        "{h40}|{h32}|{h64}|{h8}-{h4}-{h4}-{h4}-{h12}",
    ),
    (
        None,
        'name=|color: |type = "|Note: |width=|mode: ',
        "{w}{w}|{l6-12}|{l4}_{l5}|{d4}px|#{h6}",
    ),
    (
        None,
        "|see ",
        "https://example.com/{w}/{d4}/{w}-{w}|{W}{W}{W}{W}|{w}_{w}_{w}_v{n1}",
    ),
    (None, "", "{w} at {w}.{w}|{w} at example.com|{w} @ {d2}.{d2}|{W}{W}{W}{W}!!"),
)

_PASSAGE_CHARS = 400
_CONTEXT_WORDS = 5


def generate_examples(
    documents: DataFrame, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate about ``num_examples`` short texts with labelled ``spans``.

    Context words come from passages of up to ``num_examples`` sampled documents.
    """
    sampled_docs = bounded_sample(
        documents.select("doc_id", "text"), num_examples, ["doc_id"], seed
    )
    passage_start = F.greatest(F.length(sanitize_text()) - _PASSAGE_CHARS, F.lit(0)) / 2
    passages = sampled_docs.select(
        "doc_id",
        F.substring(sanitize_text(), passage_start.cast("int"), _PASSAGE_CHARS),
    )
    examples_per_passage = -(
        -num_examples // max(min(documents.count(), num_examples), 1)
    )

    def generate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        examples = []
        for doc_id, passage in zip(*(column.to_pylist() for column in batch.columns)):
            rng = Random(f"{seed} {doc_id}")
            # Use only alphabetic words as context, so that real PII is not labelled as negative.
            words = [
                w for w in passage.split() if w.strip(".,").isalpha() and len(w) < 16
            ]
            examples += [
                _generate_example(rng, words or ["text"])
                for _ in range(examples_per_passage)
            ]
        yield dict(zip(("text", "spans"), map(list, zip(*examples))))

    return map_batches(passages, generate_batch, EXAMPLE_SCHEMA)


def _generate_example(rng: Random, words: list[str]) -> tuple[str, list[Span]]:
    def fill_placeholder(match: re.Match) -> str:
        alphabet_key, min_length, max_length = match.groups()
        if alphabet_key in "wW":
            word = rng.choice(words).strip(".,")
            return word.upper() if alphabet_key == "W" else word.lower()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet_key], k=length))

    def sample_context() -> list[str]:
        start = rng.randrange(len(words))
        return words[start : start + rng.randint(0, _CONTEXT_WORDS)]

    kind, prefixes, formats = rng.choice(_TEMPLATES)
    prefix = rng.choice(prefixes.split("|"))
    value = _with_checksum(
        kind, _PLACEHOLDER.sub(fill_placeholder, rng.choice(formats.split("|")))
    )
    suffix = (
        prefix[-1] if prefix.endswith(("'", '"')) else rng.choice(["", "", ".", ","])
    )
    left_context = " ".join([*sample_context(), prefix])
    spans = (
        [Span(kind, len(left_context), len(left_context) + len(value))] if kind else []
    )
    return " ".join([left_context + value + suffix, *sample_context()]), spans


def _with_checksum(kind: str | None, value: str) -> str:
    """Give cards and IBANs a valid checksum, and long non-PII numbers an invalid one."""
    if kind == "card" or (kind is None and re.fullmatch(r"(\d[ .-]?){12,}", value)):
        variants = (value[:-1] + digit for digit in string.digits)
        return next(
            v for v in variants if passes_luhn(re.sub(r"\D", "", v)) == bool(kind)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
