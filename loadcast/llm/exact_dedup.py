"""Exact text deduplication using composable fingerprints and byte-level verification.

A fingerprint is the polynomial hash `sum(byte[i] * base ** i)` modulo each of two primes. Each chunk contributes its
own hash times `base ** offset`, so the chunks of a large document can be hashed in separate tasks and then summed.
Fingerprints only identify candidate groups; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    nth_value,
    octet_length,
    sequence,
    substring,
    when,
)

from loadcast.llm.batches import flatten_bytes
from loadcast.llm.groups import (
    broadcast_if_small,
    select_texts_with_id,
    lane,
    with_group_leader,
    exclude_doc_ids,
)
from loadcast.session import task_count
from loadcast.sources.folders import materialize

# (base, prime modulus) pairs. With moduli below 2 ** 31, the sum for a chunk of up to 2 ** 24 bytes fits in 64 bits.
POLYNOMIALS = ((742_938_285, 2_147_483_647), (1_226_874_159, 2_147_483_629))
CHUNK_BYTES = 1 << 16
_MAX_CHUNK_BYTES = 1 << 24

# Target number of documents compared against each replica of the group leader.
_DOCS_PER_SALT = 64

Polynomials = Sequence[tuple[int, int]]


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the `fingerprint` of each UTF-8 text, independent of `chunk_bytes`."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")
    term_cols = [f"term_{i}" for i in range(len(polynomials))]

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power_tables = [
            _modular_powers(base, prime, chunk_bytes) for base, prime in polynomials
        ]
        for batch in batches:
            data, boundaries = flatten_bytes(batch["chunk"])
            chunks = list(
                zip(np.split(data, boundaries[1:-1]), batch["offset"].to_pylist())
            )
            hashed = batch.select(["doc_id", "n_bytes", "offset"])
            for name, powers, (base, prime) in zip(
                term_cols, power_tables, polynomials
            ):
                terms = [
                    int(powers[: len(c)] @ c) * pow(base, offset, prime) % prime
                    for c, offset in chunks
                ]
                hashed = hashed.append_column(name, pa.array(terms, pa.int64()))
            yield hashed

    texts = select_texts_with_id(docs)
    is_multi_chunk = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_multi_chunk), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks = _split_into_chunks(texts.filter(~is_multi_chunk), chunk_bytes).unionByName(
        large_doc_chunks
    )
    schema = ", ".join(
        f"{name} long" for name in ["doc_id", "n_bytes", "offset", *term_cols]
    )
    hashed = chunks.mapInArrow(hash_chunks, schema).repartition("doc_id").distinct()

    fingerprint = lit(0)
    for name, (_, prime) in zip(term_cols, polynomials):
        fingerprint = fingerprint * prime + F.sum(name) % prime
    return hashed.groupBy("doc_id", "n_bytes").agg(fingerprint.alias("fingerprint"))


def find_duplicate_groups(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the largest id with identical text), `group_size` and `kept` for each document.

    Null text is treated as empty. Duplicate rows count as one document, and rows with a null id are ignored. Documents
    that share their leader's fingerprint but not its text (hash collisions) are regrouped under a new leader.
    """
    pending = materialize(
        compute_fingerprints(docs, chunk_bytes, polynomials), "fingerprints"
    )
    confirmed = []
    while True:
        candidates = materialize(
            with_group_leader(pending, ["fingerprint", "n_bytes"], "doc_id", F.max),
            "claims",
        )
        collisions = materialize(
            _find_hash_collisions(docs, candidates, chunk_bytes), "refuted"
        )
        if collisions.isEmpty():
            break
        confirmed.append(candidates.join(collisions, "doc_id", "left_anti"))
        pending = candidates.join(collisions, "doc_id", "left_semi").select(
            *pending.columns
        )
    if confirmed:
        members = reduce(DataFrame.unionByName, confirmed, candidates).select(
            "doc_id", col("leader_id").alias("group")
        )
        candidates = with_group_leader(members, ["group"], "doc_id", F.max)
    is_leader = (col("doc_id") == col("leader_id")).alias("kept")
    return candidates.select(
        "doc_id", col("leader_id").alias("keep_id"), "group_size", is_leader
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the document with the largest id.

    Rows that share an id are reduced to one. Rows with a null id are all kept.
    """
    deduplicated = exclude_doc_ids(
        docs, find_duplicate_groups(docs).filter(~col("kept"))
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().dropna().filter("count > 1").select("doc_id"),
        "repeated",
    )
    if duplicate_ids.isEmpty():
        return deduplicated
    one_row_per_id = deduplicated.join(
        duplicate_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return exclude_doc_ids(deduplicated, duplicate_ids).unionByName(one_row_per_id)


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode `text` into one row per `chunk`, with `offset` and total `n_bytes`. Empty text yields one empty chunk."""
    offsets = sequence(
        lit(0), greatest(length("data") - 1, lit(0)).cast("long"), lit(chunk_bytes)
    )
    return (
        texts.withColumn("data", col("text").cast("binary"))
        .withColumn("offset", explode(offsets))
        .withColumn("n_bytes", length("data").cast("long"))
        .withColumn(
            "chunk", substring("data", (col("offset") + 1).cast("int"), chunk_bytes)
        )
        .drop("text", "data")
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the `doc_id` of each chunk that differs from the group leader's chunk at the same offset.

    Large groups are salted to avoid skew, and the leader's chunks are replicated to every salt value (`lane`).
    """
    n_salts = least(
        ceil(col("group_size") / _DOCS_PER_SALT), lit(task_count(docs.sparkSession))
    ).cast("int")
    members = candidates.filter("group_size > 1").select(
        "doc_id", "leader_id", n_salts.alias("lanes")
    )
    is_leader = col("doc_id") == col("leader_id")
    doc_salt = array(lane("doc_id", col("lanes")))
    all_salts = sequence(lit(0), col("lanes") - 1)
    leader_first_window = Window.partitionBy("leader_id", "offset", "lane").orderBy(
        desc("doc_id")
    )
    return (
        _split_into_chunks(
            select_texts_with_id(docs).join(broadcast_if_small(members), "doc_id"),
            chunk_bytes,
        )
        .withColumn("lane", explode(when(is_leader, all_salts).otherwise(doc_salt)))
        .withColumn(
            "differs", col("chunk") != nth_value("chunk", 1).over(leader_first_window)
        )
        .filter(col("differs") & ~is_leader)
        .select("doc_id")
    )
