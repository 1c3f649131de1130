"""Spark-native engine for membership-dues ledgers.

The package computes a periodic dues ledger as bulk DataFrame jobs over all
members at once: fee generation, payment posting and import, debt back-fill,
write-offs and deletions, collector work lists and numbered receipts, saved
reports, audits, analytics, streaming imports and versioned publishing of the
two ledger tables.

Layout:
    sources/    table schemas, readers, decoders of raw inputs
    functions/  column expressions shared by the jobs (periods, texts, money)
    operators/  the jobs themselves, one function per job over DataFrames
    plans/      ledger deltas, versioned publishing, the saved-report catalogue
    streaming/  Structured Streaming variants of the import and posting jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
