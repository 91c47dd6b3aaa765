"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
}
_STOP_WORDS = (
    "the of and to a in is that it for was on with as by be are this from at".split()
)
_SYLLABLES = "ka lo mi ne ru sa té vo wi zu bar den fil gor".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key words n size draw label node term spans hits kept score threshold weight bucket"
    " text_hash held_out n_tokens segment payload shard digest _words a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one  TWO",
    "ONE two\n",
    "É é İ ß     \x00 \x1c \x85 🌊 <|endoftext|>",
    "same line\nsame line\r\n\n \n \nsame line\n#*$%&|<> @!",
    "a " * 40,
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        f"{' '.join(words[i : i + 11]).capitalize()}." for i in range(0, n_words, 11)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = {
        name: _TYPES[type_name] for name, type_name in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case and long texts, and null, duplicate and extreme IDs."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (9100, generate_text(rng, long_doc_words)),
        (9101, duplicate_text),
        (9101, duplicate_text),
        (9101, generate_text(rng, 70)),
        (None, generate_text(rng, 80)),
        (None, None),
        (-(2**63), generate_text(rng, 20)),
        (2**63 - 1, generate_text(rng, 20)),
    ]


def write_data_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to a data directory; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
