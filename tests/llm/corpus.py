"""Small corpora. All texts are made up for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th er on an re he in ed nd ha ing ly".split(),
    "south": "ci ón la os ad mente que ñ ar es co ja".split(),
    "east": "ни ко ст ро ва ли ть де по жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÄÖÜ ß İstanbul ΟΔΟΣ é     \x85 \x1c 漢字 🙂🙂",
    "nul\x00byte and\r\ncarriage return\r\ncarriage return\r\n\n\n",
    "1234 5678 !!!",
]

# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMNS = """
    id row n key size score bits rank count fingerprint component_id kept stratum level weight target copies bucket draw
    n_words n_tokens token_ids decoded lang_pred pii_kinds license_matches carried gain capture payload _salt""".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).capitalize()


def make_documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a three-partition DataFrame with one document per text. ``doc_id`` defaults to the zero-based index."""
    rows = [
        {"doc_id": n, "text": text, "n_chars": text and len(text) or 0}
        for n, text in enumerate(texts)
    ]
    for name, values in columns.items():
        rows = [row | {name: value} for row, value in zip(rows, values, strict=True)]
    return table(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_sorted(data: DataFrame | pa.Table, key: str = "doc_id") -> list[dict]:
    rows = (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()
    return sorted(rows, key=lambda row: (row[key] is None, row[key]))
