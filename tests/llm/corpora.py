"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row doc_key node words template place width score lang_pred matches assign owner rate draw pos
    source_key lines directory step token component_id content label_hash""".split()

_SYLLABLES = {
    "en": "the ing and ed th er ly wh ble sh".split(),
    "de": "sch ung keit ein ü ö ß lich tz pf".split(),
    "es": "ción ado ñ rr os mente ó í ez que".split(),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    """Generate random pseudo-words from syllables typical of `lang`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""

    def make_row(doc_id, text, lang="en", source="web"):
        return doc_id, text, lang, source, text and len(text) or None

    return table(spark, DOCUMENTS_SCHEMA, (make_row(*record) for record in records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def make_edge_case_records() -> list[tuple]:
    """Return records with nulls in each column, empty and long texts, duplicates and a reused id."""
    return [
        (1, generate_text(1), "en", "web"),
        (1, generate_text(1), "en", "web"),
        (2, None, None, None),
        (3, "", "", ""),
        (4, " \t\n\x0b\x0c\r", "en", "web"),
        (5, "One", "en", None),
        (6, "ÄB ab c 😀 \x00 İ é ́x", "de", "books"),
        (7, generate_text(7, 60_000), "en", "books"),
        (8, "x" * 20_000, "en", "web"),
        (9, generate_text(9, lang="de"), "de", "web"),
        (9, generate_text(10, lang="es"), "es", "web"),
        (None, generate_text(11), None, "web"),
        (-5, "12 34 !?", "en", "web"),
    ]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's connected component. Edges pair row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
