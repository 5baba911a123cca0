"""Small test corpora and reference implementations of steps shared by several operators.

All texts are synthetic.
"""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from joulebook.llm.tables import CORPUS_SCHEMAS
from tests.support import make_df

DOCUMENTS_SCHEMA = CORPUS_SCHEMAS["documents"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\n\nlead and trail \n",
    "no\xa0break\u2003em\x1cfile\x85next",
    "nul\x00inside",
    "ÄÖÜ İstanbul ß 漢字 🙂",
    "a\r\na\r\n",
    "x" * 5_000,
]
_SYLLABLES = ["ka", "lo", "mer", "in", "the", "on", "ra", "ves", "ul", "te", "an", "bo"]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random synthetic words, three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(texts: Iterable[str | None], **columns) -> list[dict]:
    """Build one document row per text, with sequential IDs starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def make_df_with_extra_columns(
    spark, rows: list[dict], column_names: Iterable[str], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra string columns, each filled with its own column name."""
    extra_columns = {name: name for name in column_names}
    return make_df(
        spark,
        [row | extra_columns for row in rows],
        ", ".join([schema, *(f"`{name}` string" for name in extra_columns)]),
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
