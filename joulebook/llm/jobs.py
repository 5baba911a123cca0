"""Job entry points for the corpus operators. Each reads full tables from a directory and reports on every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.llm import bpe
from joulebook.llm.chat import format_conversations
from joulebook.llm.discriminant import fit_quality_model, with_text_statistics
from joulebook.llm.embeddings import find_near_duplicate_vectors
from joulebook.llm.fixity import audit_replicas
from joulebook.llm.labels import is_held_out, classify_by_threshold
from joulebook.llm.line_rules import apply_line_rules
from joulebook.llm.mixing import mix_sources
from joulebook.llm.simhash import find_near_duplicate_groups
from joulebook.llm.substrings import remove_duplicate_passages
from joulebook.llm.tables import read_corpus_table, read_texts
from joulebook.llm.toxicity import fit_toxicity_model
from joulebook.llm.words import normalise_whitespace
from joulebook.operators.staging import stage

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model on the training split and score every document."""
    docs = read_texts(spark, data_dir)
    return classify_by_threshold(
        fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic")).score(
            docs
        ),
        TOXICITY_THRESHOLD,
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training split and score every document. The texts are read once."""
    features_df = stage(with_text_statistics(read_texts(spark, data_dir)).drop("text"))
    return classify_by_threshold(
        fit_quality_model(
            features_df, _read_training_labels(spark, data_dir, "quality")
        ).score(features_df),
        QUALITY_THRESHOLD,
    )


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each row's sampled word count with its source's size and target. Duplicate rows are reported separately."""
    copies = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), keep_unused=True
    )
    last_copies = copies.fillna({"copy_no": 0}).where("copy_no = n_copies")
    return last_copies.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copy_no AS taken", "n_copies"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    encoded = bpe.round_trip_tokens(
        read_texts(spark, data_dir), bpe.BpeTokenizer.load(tokenizer_file)
    )
    return encoded.select("doc_id", *bpe.digest_columns())


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as text with chat markers, along with its loss spans."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def check_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the underlying metrics."""
    return apply_line_rules(read_texts(spark, data_dir)).drop("text", "clean_text")


def audit_archives(spark: SparkSession, *replicas: str) -> DataFrame:
    """Report differences between directories that should contain the same WARC files."""
    return audit_replicas(spark, replicas)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words passage deduplication removes from each document, and a digest of the remaining words."""
    deduplicated = remove_duplicate_passages(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select(
        "doc_id",
        fingerprint_hex,
        "component_id",
        F.expr("doc_id = component_id AS kept"),
    )


def _read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(name).alias("label"))
