"""Corpus table readers. Each table is a Parquet file or directory, read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.operators.staging import ensure_parallelism

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table with its schema from ``CORPUS_SCHEMAS``."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` for all documents, partitioned across the available cores."""
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )
