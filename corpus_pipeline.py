"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves its input columns, including extra columns of any name. Texts are never truncated, nulls in columns that a
stage does not read pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from loadcast.llm.batches import configure_arrow_batch_size
from loadcast.llm.exact_dedup import drop_exact_duplicates
from loadcast.llm.jaccard_join import drop_near_duplicates
from loadcast.llm.language_id import drop_rejected, fit_language_model
from loadcast.llm.packing import tokenise_into_pieces, pack_pieces
from loadcast.llm.queries import PACKING_TOKENIZER, read_documents
from loadcast.llm.secret_scan import find_frequent_words, redact_secrets
from loadcast.llm.words import get_tokenizer_path
from loadcast.sources.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, and drop texts that match no language or contain no letters.

    Null and empty texts are therefore dropped. Rows with a null `lang` are classified but excluded from training.
    Duplicate rows and rows with a null id are classified like any other.
    """
    configure_arrow_batch_size(spark)
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null and empty texts compare equal. Duplicate rows collapse to one, and all rows with a null id are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Null texts, texts without words and rows with a null id never match and are always kept. Copies of a duplicate row
    are either all kept or all dropped.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, without dropping any documents.

    A null text stays null and has a null count. Duplicate rows and rows with a null id are redacted like any other.
    """
    configure_arrow_batch_size(spark)
    return redact_secrets(docs, find_frequent_words(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, checksum and position in a 1,024-token sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed once per copy, and rows with a
    null id are dropped. Pieces of equal size are placed in a deterministic order based on `doc_id` and `start`.
    """
    configure_arrow_batch_size(spark)
    pieces = tokenise_into_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_each_text),
    ("jaccard_join", keep_one_of_each_class),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
