"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Each module implements one DataFrame operator. :mod:`joulebook.llm.jobs` applies them to stored tables.
"""
