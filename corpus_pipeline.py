"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
written to shared storage and read back, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns.

    python -m corpus_pipeline data/ out/sequences
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playlog.llm import exact_dedup, language, packing, secret_scan, simhash
from playlog.llm.documents import read_table, resolve_tokenizer_path
from playlog.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts that are mostly in one of the languages the model was trained on.

    Unknown scripts, junk and mixed-language texts are dropped, as are null and empty texts, which
    contain no letters. Duplicate rows are scored independently, other columns pass through
    regardless of name, and empty input gives empty output.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null and empty texts are duplicates of each other. Duplicate rows are kept once, other columns
    pass through regardless of name, and empty input gives empty output.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Texts are linked when the SimHashes of their 3-word shingles are within Hamming distance 3.
    Null and empty texts both have fingerprint zero. Duplicate rows are kept once, other columns
    pass through regardless of name, and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look live, leaving copied examples, digests, numbers and code intact.

    No rows are dropped, including null texts, empty texts and duplicate rows. Other columns pass
    through regardless of name, and empty input gives empty output.
    """
    return secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 1,024 tokens.

    Returns one row per document chunk, with its token ids and its position in a sequence. A null
    or empty text yields only the end-of-text token, and duplicate rows are packed independently.
    Other columns are dropped, and empty input gives empty output.
    """
    return packing.pack_documents(docs, resolve_tokenizer_path(packing.VOCABULARY_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_live_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def write_sequences(spark: SparkSession, data_dir: str, target: str) -> None:
    """Run the pipeline and write one row per training sequence to a new Parquet directory."""
    packing.assemble_sequences(run(spark, data_dir)).write.parquet(target)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder for the sequences")
    arguments = parser.parse_args()
    write_sequences(
        SparkSession.builder.getOrCreate(), arguments.data_dir, arguments.target
    )
