"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the table directory. Its output is
written to the shared checkpoint directory before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.functions.sql import quoted
from joulebook.llm import bpe
from joulebook.llm.line_rules import apply_line_rules
from joulebook.llm.mixing import mix_sources
from joulebook.llm.simhash import drop_near_duplicates
from joulebook.llm.substrings import remove_duplicate_passages
from joulebook.llm.tables import read_corpus_table
from joulebook.operators.staging import ensure_parallelism, stage

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including null and short texts."""
    flagged_df = apply_line_rules(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(
        flagged_df.where("kept").withColumn("text", F.col("clean_text")), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group and one copy of identical rows."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents, dropping documents that lose all their words."""
    deduplicated_df = remove_duplicate_passages(_pack_passthrough_columns(docs))
    return _unpack_passthrough_columns(
        deduplicated_df.where("n_removed = 0 OR n_removed < n_words"), docs
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their ``doc_id``."""
    return _unpack_passthrough_columns(
        mix_sources(_pack_passthrough_columns(docs)), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    encoded_df = bpe.round_trip_tokens(
        docs.select(*_OPERATOR_INPUT_COLUMNS), bpe.BpeTokenizer.load()
    )
    return encoded_df.select("doc_id", *bpe.digest_columns(), "source", "token_ids")


STAGES = [
    ("quality_rules", keep_good_text),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives an empty result."""
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack the columns that no operator reads into a struct, so operator outputs cannot overwrite them."""
    passthrough_columns = [
        quoted(name) for name in docs.columns if name not in _OPERATOR_INPUT_COLUMNS
    ]
    return docs.select(
        *_OPERATOR_INPUT_COLUMNS,
        F.struct("doc_id", *passthrough_columns).alias("others")
    )


def _unpack_passthrough_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the columns of ``original_df``, recomputing ``n_chars`` from the current text."""
    overrides = {name: F.col(name) for name in _OPERATOR_INPUT_COLUMNS} | {
        "n_chars": F.length("text").cast("long")
    }
    return df.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in original_df.columns
        )
    )
