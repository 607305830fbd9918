"""Web corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Each module implements one DataFrame transformation; :mod:`sentifold.llm.jobs` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
