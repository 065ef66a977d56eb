"""Small test corpora. All text, including the deliberately corrupted text, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcast.llm import jobs
from loadcast.session import small_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = (
    "ba",
    "ke",
    "lo",
    "mi",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zu",
    "é",
    "ßa",
    "on",
    "ar",
)

# Column names the operators use internally. Input columns with these names must be preserved.
CONFLICTING_COLUMNS = {
    name: f"own {name}"
    for name in ("ordinal", "digest", "rest", "_salt", "line", "a.b c")
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two  WORDS",
    "no break spaces \x1c stay \x00 inside\x85words",
    "İSTANBUL ÉCOLE Straße 漢字 🙂🙂 é",
    "windows line\r\nwindows line\r\nwindows line",
    "x" * 3000,
    "ha " * 700,
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate synthetic text that shares no passages with text from other seeds."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z if ``lower`` is set."""
    return WORD_PATTERN.findall(
        (text or "").encode().lower().decode() if lower else text or ""
    )


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows in document order.

    ``texts`` are followed by the edge-case texts, a very long text, a duplicate row and a null id.
    """
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 110_000, 400)], start=-2)
    )
    duplicate = (10**12, generate_text(-2, 90))
    return [
        *rows,
        duplicate,
        duplicate,
        (None, f"{duplicate[1]}\n{generate_text(-3, 40)}"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a shuffled DataFrame of ``doc_id``, ``text``, ``extra_ddl`` and conflicting columns."""
    shuffled = list(rows)
    random.Random(0).shuffle(shuffled)
    return with_conflicting_columns(
        small_table(spark, shuffled, f"doc_id long, text string{extra_ddl}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the columns in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(
        {name: lit(value) for name, value in CONFLICTING_COLUMNS.items()}
    )


def in_document_order(result: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows sorted by ``key``, nulls last, asserting conflicting columns are unchanged."""
    rows = sorted(
        result.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )
    assert all(
        row.get(name, value) == value
        for row in rows
        for name, value in CONFLICTING_COLUMNS.items()
    )
    return rows


def run_reference_sql(job_name: str, data_dir: Path | str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in jobs.SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(jobs.load_reference_queries()[job_name]))
