"""Re-export the Bloom filter shared by the corpus operators and the ingestion pipeline."""

from playlog.operators.sieve import MOST_WORDS, Sieve

__all__ = ["MOST_WORDS", "Sieve"]
