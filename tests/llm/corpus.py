"""Small test corpora. All texts, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import zlib

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "kept",
    "score",
    "ids",
    "start",
    "notices",
    "fingerprint",
    "tail",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34",
    "a  b   c ",
    "  leading and trailing  ",
    "line\nbreak \n\n and\ttab   no-break  wide　 blank\u0085 next",
    "marker ▁ in▁ the ▁▁text <s> </s> <unk> <|endoftext|> it's we'll",
    "nul\x00byte é é ß İ 日本語 の 文 🙂 🙂🙂 Ελληνικά",
    "x" * 30_000,
]

_SYLLABLES = {
    "en": "the an in er on ing tion th wh st and of".split(),
    "de": "sch ein ung keit ver ge ach lich ü ä der pf".split(),
    "fr": "eau ou oi é è ment aux elle que ç les eux".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA).repartition(
        partitions
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """The odd texts, some prose, a very long text, a repeated row and a row without an id."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 40) for _ in range(8)),
        generate_text(rng, long_text_words),
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[-2], (None, "a row without an id")]


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def assert_rows_equal(actual, expected) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def write_documents(docs: DataFrame, output_dir) -> str:
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding)`` tuples, plus columns with conflicting names."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*", "'clash' AS vector", "'clash' AS shard", "'clash' AS region"
    )


def write_embeddings(vectors: DataFrame, output_dir) -> str:
    vectors.write.parquet(f"{output_dir}/embeddings.parquet")
    return str(output_dir)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_corpus_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the documents and labels tables and return column names and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
