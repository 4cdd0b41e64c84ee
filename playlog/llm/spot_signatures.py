"""Document fingerprints based on spot signatures (Theobald, Siddharth and Paepcke 2008).

A signature is a stop word (the anchor) plus the chain of content words that follows it. Anchors are
frequent in prose but rare in menus, tables and ads, so a fingerprint reflects a page's main content
rather than its boilerplate. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from playlog.llm.documents import row_key, sanitized_text
from playlog.llm.set_matching import group_similar_sets, jaccard
from playlog.operators.joins import prepare_for_skew_join
from playlog.operators.ranking import first_row_per_group
from playlog.workspace import scratch, stage_with_shuffle_cleanup

THRESHOLD = 0.8

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have in is it not of on or that the this
    to was were which will with
    als auch auf das dem den der des die ein eine einen für hat im ist mit nicht sich sind und von
    war wird zu
    au avec ce dans de du en est et la le les ne par pas pour que qui sont sur un une
    al como con del el es las lo los no para por se son su una y
    """.split())

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_TEXT_START = ""


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


@dataclass(frozen=True)
class SignatureExtractor:
    """Extracts signatures: an anchor followed by ``chain`` content words, ``distance`` apart.

    Anchors are the ``common_words``, the start of the text, and one in every ``stand_ins`` other
    words, sampled by hash. Sampling covers languages missing from the stop word list; set
    ``stand_ins`` to 0 to disable it.
    """

    common_words: frozenset[str] = STOP_WORDS
    chain: int = 3
    distance: int = 1
    stand_ins: int = 32

    def _is_anchor(self, word: Column) -> Column:
        is_listed = word.isin(_TEXT_START, *sorted(self.common_words))
        return (
            is_listed | (xxhash64(word) % self.stand_ins == 0)
            if self.stand_ins
            else is_listed
        )

    def _chains(self, words: Column) -> Column:
        anchor_positions = transform(
            words, lambda word, pos: when(self._is_anchor(word), pos)
        )

        def build_signatures(content_words: Column) -> Column:
            def hash_signature(pos: Column, anchors_before: Column) -> Column:
                start = pos - anchors_before + (self.distance - 1)
                chain_words = [
                    get(content_words, start + n * self.distance)
                    for n in range(self.chain)
                ]
                return when(
                    chain_words[0].isNotNull(), xxhash64(words[pos], *chain_words)
                )

            return array_compact(
                transform(array_compact(anchor_positions), hash_signature)
            )

        return _evaluate_once(
            F.filter(words, lambda word: ~self._is_anchor(word)), build_signatures
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct 64-bit hashes of all signatures in the text, in ascending order.

        Words are lowercased runs of letters and digits. A chain may be truncated by the end of the
        text. A text with no chains uses its own hash as its only signature, so a fingerprint is
        never empty. Null is treated as an empty string.
        """
        text = coalesce(text, lit(""))
        words = array_prepend(
            regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), _TEXT_START
        )
        return _evaluate_once(
            sort_array(array_distinct(_evaluate_once(words, self._chains))),
            lambda hashes: when(size(hashes) > 0, hashes).otherwise(
                array(xxhash64(text))
            ),
        )


def digest(fingerprint: Column | str) -> Column:
    """Return the SHA-256 hex digest of a fingerprint, for use as a compact unique key."""
    return sha2(to_json(fingerprint), 256)


def compare_texts(
    df: DataFrame,
    text_col: str,
    *other_cols: str,
    spotter: SignatureExtractor = SignatureExtractor(),
) -> DataFrame:
    """Add the ``fingerprint`` of ``text_col``, and a fingerprint and similarity per other column.

    These are named ``<other>_fingerprint`` and ``near_<other>``. The latter is the Jaccard
    similarity of the signatures, which is 1 for equal texts, including null and empty ones. No
    shuffle is required.
    """
    source_cols = {"fingerprint": text_col} | {
        f"{other}_fingerprint": other for other in other_cols
    }
    fingerprints = {
        name: spotter.fingerprint(col(column)) for name, column in source_cols.items()
    }
    return df.withColumns(fingerprints).withColumns(
        {
            f"near_{other}": jaccard("fingerprint", f"{other}_fingerprint")
            for other in other_cols
        }
    )


def find_similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    spotter: SignatureExtractor = SignatureExtractor(),
) -> DataFrame:
    """Return the ``class_id``, ``n_signatures`` and ``row_key`` of each distinct document row.

    Fingerprints are connected if their Jaccard similarity is at least ``threshold``, with no false
    negatives. The class id is the smallest ``doc_id`` in the connected component (null only if
    there is no other). Identical fingerprints, such as those of null and empty texts, are
    deduplicated before the search.
    """
    spark = docs.sparkSession
    signatures = spotter.fingerprint(sanitized_text())
    hashed_docs = docs.select(row_key().alias("row_key"), signatures.alias("members"))
    with scratch(spark, "distinct-fingerprints") as materialize:
        with scratch(spark, "fingerprints") as materialize_temp:
            hashed_docs = materialize_temp(
                hashed_docs.withColumn("name", unhex(digest("members")))
            )
            row_digests = materialize(hashed_docs.select("row_key", "name").distinct())
            representatives = first_row_per_group(
                hashed_docs, ["name"], ["row_key"]
            ).withColumnRenamed("row_key", "first")
            sets = materialize(
                representatives.withColumn("set_id", monotonically_increasing_id())
            )
        grouped = sets.select(
            "set_id", "name", "first", size("members").alias("n_signatures")
        )
        grouped = materialize(
            grouped.join(group_similar_sets(sets, threshold).hint("merge"), "set_id")
        )
        class_ids = grouped.groupBy("group").agg(
            F.min("first")["doc_id"].alias("class_id")
        )
        assignments = grouped.join(
            prepare_for_skew_join(class_ids).hint("merge"), "group"
        )
        result = row_digests.join(assignments.hint("merge"), "name")
        return stage_with_shuffle_cleanup(
            result.select("row_key.doc_id", "class_id", "n_signatures", "row_key"),
            "spot-classes",
        )
