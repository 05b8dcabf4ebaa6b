"""Named queries that apply the corpus operators to the `documents` and `embeddings` tables in a data directory.

The SQL constants are DuckDB reference implementations; the tests compare their results with Spark's.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from loadcast.llm.exact_dedup import find_duplicate_groups
from loadcast.llm.groups import select_texts_with_id
from loadcast.llm.jaccard_join import find_similarity_classes
from loadcast.llm.language_id import fit_language_model, identify_languages
from loadcast.llm.line_dedup import drop_common_lines
from loadcast.llm.packing import tokenise_into_pieces, pack_pieces
from loadcast.llm.secret_scan import (
    PATTERN_KINDS,
    KINDS,
    find_secrets,
    find_frequent_words,
)
from loadcast.llm.sentence_pieces import encode_documents, load_piece_model
from loadcast.llm.substring_dedup import remove_duplicate_spans
from loadcast.llm.top_k import is_finite, top_k_search
from loadcast.llm.words import get_tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

LINE_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR doc_id = keeper), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id
"""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a digest of the remaining text."""
    deduplicated = drop_common_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's canonical document, and a digest of the text."""
    docs = read_documents(spark, data_dir)
    digests = select_texts_with_id(docs).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_duplicate_groups(docs).join(digests, "doc_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and return each document with its removed spans."""
    return remove_duplicate_spans(read_documents(spark, data_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_documents(
        read_documents(spark, data_dir),
        load_piece_model(get_tokenizer_path(PIECE_MODEL)),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 1,024-token sequences, with a checksum in place of its ids."""
    pieces = tokenise_into_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-based findings, all spans, and the lowest guess cost.

    The span of a pattern-based finding covers the full match, so an assignment's span includes the key name.
    """
    docs = read_documents(spark, data_dir)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        text = concat_ws(":", kind, start, finding["end"])
        return struct(
            start.alias("start"),
            array_position(lit([*KINDS]), kind).alias("rank"),
            text.alias("text"),
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["text"], ","
        )

    return find_secrets(docs, find_frequent_words(docs)).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_findings(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_min("findings.log10_guesses").alias("least_log10_guesses"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, after quantising to steps of 1/64."""
    quantised = transform("embedding", lambda x: floor(64 * x.cast("double"))).alias(
        "embedding"
    )
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .filter(is_finite("embedding"))
        .select("vec_id", quantised)
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count, at Jaccard threshold 0.8 on five-word shingles."""
    return find_similarity_classes(read_documents(spark, data_dir))
