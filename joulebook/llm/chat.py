"""Format conversations for training, with loss masks and attachment references.

A typical conversation produces one row. Very long conversations are partitioned by turn number
range, and by rank where turn numbers are missing or tied. They produce multiple segments of
bounded size, split at turn boundaries.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulebook.functions.sql import quoted
from joulebook.llm.batches import text_or_empty
from joulebook.llm.chat_template import (
    ChatSettings,
    ChatFormatter,
    parse_turns,
    unescape,
)
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import number_rows
from joulebook.operators.staging import stage

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURNS_PER_SECTION = 1_024
SEGMENT_CHARS = 2**20

_BATCH_ROWS = 64
_SECTION_KEYS = ["conv_id", "section"]
_TURN_ORDER = ["turn", "role", "parts"]
_SEGMENT_SCHEMA = (
    "conv_id long, section long, segment long, n_turns long, n_tokens long, formatted string, "
    "loss_spans array<struct<start:int,end:int>>, "
    "attachments array<struct<turn:long,start:int,placeholder:string,type:string,uri:string,n_tokens:long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, n_attachments long"
)


def format_conversations(
    turns: DataFrame,
    settings: ChatSettings = ChatSettings(),
    parts_column: str | None = None,
) -> DataFrame:
    """Apply the chat template to conversation turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``text`` or a ``parts_column`` holding an
    array of ``PART_SCHEMA`` structs. Other columns are ignored.

    Returns each conversation's segments, ordered by ``section`` and ``segment``, with ``formatted``
    text, ``loss_spans`` (code point offsets, end exclusive), ``attachments`` and ``n_tokens`` after
    attachment expansion. Every row counts as a turn, including duplicates. Null turn numbers sort
    last, and ties are broken by role, then content. Null roles and texts become empty strings, and
    rows with a null ``conv_id`` form one conversation.
    """
    text_parts = F.array(
        F.struct(F.lit("text").alias("type"), text_or_empty().alias("text"))
    )
    normalised_df = turns.select(
        F.col("conv_id").cast("long"),
        F.expr(
            f"coalesce(bigint(turn) div {TURNS_PER_SECTION}, {2**63 - 1}) AS section"
        ),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        (F.col(quoted(parts_column)) if parts_column else text_parts).alias("parts"),
    )
    partition_keys = [*_SECTION_KEYS, "n_before"]
    sorted_df = (
        _split_large_sections(normalised_df)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, *_TURN_ORDER)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    limit = SEGMENT_CHARS
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _iter_segments(_rows(batches), settings, limit), schema
        ),
        _SEGMENT_SCHEMA,
    )


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments and return counts and digests for verifying each conversation.

    ``turns_sha256`` covers each turn's role and text, and ``loss_sha256`` the unescaped text in the
    loss spans. Hashing is sequential, so one task streams a conversation's segments in order.
    """
    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "segment"
    )
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(_iter_digests(_rows(batches)), schema),
        _DIGEST_SCHEMA,
    )


def _split_large_sections(df: DataFrame) -> DataFrame:
    """Split oversized sections into chunks, adding ``n_before`` as each chunk's turn offset in its section."""
    unsplit_df = df.withColumn("n_before", F.lit(0).cast("long"))
    large_sections = stage(
        df.groupBy(*_SECTION_KEYS)
        .count()
        .where(F.col("count") > TURNS_PER_SECTION)
        .drop("count")
    )
    if large_sections.isEmpty():
        return unsplit_df
    # Order among duplicates is irrelevant; a materialised row id breaks ties so they can span multiple tasks.
    oversized_df = stage(
        lookup_join(df, large_sections, _SECTION_KEYS, "left_semi").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    ranked_df = number_rows(
        oversized_df, _SECTION_KEYS, [*_TURN_ORDER, "row_no"], "place"
    )
    chunked_df = ranked_df.selectExpr(
        *df.columns,
        f"(place - 1) div {TURNS_PER_SECTION} * {TURNS_PER_SECTION} AS n_before",
    )
    return lookup_join(
        unsplit_df, large_sections, _SECTION_KEYS, "left_anti"
    ).unionByName(chunked_df)


def _iter_segments(
    turns: Iterable[dict], settings: ChatSettings, limit: int
) -> Iterator[dict]:
    def build_segment_row(segment: ChatFormatter) -> dict:
        fields = ("n_turns", "n_tokens", "formatted", "loss_spans", "attachments")
        return {"conv_id": conv_id, "section": section, "segment": segment_id} | {
            f: getattr(segment, f) for f in fields
        }

    for (conv_id, section, n_before), rows in groupby(
        turns, itemgetter(*_SECTION_KEYS, "n_before")
    ):
        segment_id, formatter = n_before, ChatFormatter(settings)
        for row in rows:
            if formatter.n_chars >= limit:
                yield build_segment_row(formatter)
                segment_id, formatter = segment_id + 1, ChatFormatter(settings)
            formatter.add_turn(row["turn"], row["role"], row["parts"] or [])
        yield build_segment_row(formatter)


def _iter_digests(segments: Iterable[dict]) -> Iterator[dict]:
    for conv_id, rows in groupby(segments, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
        )
        for row in rows:
            for role, text in parse_turns(row["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                totals["n_turns"] += 1
            for span in row["loss_spans"]:
                text = unescape(row["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
            totals["formatted_chars"] += len(row["formatted"])
            totals["n_tokens"] += row["n_tokens"]
            totals["n_attachments"] += len(row["attachments"])
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda pair: pair[0] // _BATCH_ROWS
    ):
        yield pa.RecordBatch.from_pylist([row for _, row in indexed_rows], schema)
