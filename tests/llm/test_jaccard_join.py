import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import jaccard_join
from loadcast.llm.groups import connected_components
from loadcast.llm.jaccard_join import (
    assign_class_ids,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_classes,
)
from loadcast.llm.minhash import (
    SimilaritySettings,
    filter_candidate_pairs,
    compute_signatures,
)
from loadcast.llm.queries import near_duplicate_classes
from loadcast.llm.words import split_words
from tests.helpers import make_df, collect_sorted, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_texts,
)


def brute_force_links(texts: dict[int, str | None]) -> dict[tuple[int, int], float]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = (text or "").lower().encode().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    overlaps = {(a, b): len(shingles[a] & shingles[b]) for a, b in pairs}
    scores = {
        (a, b): overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def brute_force_classes(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    neighbors, class_ids = defaultdict(set), {}
    for a, b in brute_force_links(texts):
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(texts):
        frontier = {root} - class_ids.keys()
        while frontier:
            class_ids |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*[neighbors[doc_id] for doc_id in frontier])
                - class_ids.keys()
            )
    return [
        (doc_id, class_ids[doc_id], len(neighbors[doc_id])) for doc_id in sorted(texts)
    ]


def make_near_duplicates(count: int) -> list[str]:
    """Generate variants of one text with Jaccard similarities above and below the threshold."""
    rng, texts = random.Random(1), []
    for i in range(count):
        words = random_words(0, 120)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(120)] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


def test_sample_matches_brute_force(spark, sample_dir):
    assert collect_sorted(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_classes(read_sample_texts(sample_dir))


def test_large_cluster_duplicates_and_chain_match_brute_force_across_tiles(spark):
    near_duplicates = make_near_duplicates(150)
    chain_words = random_words(1, 400)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts = [
        *near_duplicates,
        *[near_duplicates[0].upper().replace(" ", "\n ")] * 100,
        *chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(2).shuffle(texts)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_sorted(
            find_similarity_classes(
                make_documents_df(spark, enumerate(texts)), block_docs=30
            )
        )
    assert actual == brute_force_classes(dict(enumerate(texts)))


def test_assign_class_ids_preserves_links_between_distant_blocks(spark):
    # A shared prefix fills the LSH buckets with documents that are only similar enough to link in pairs.
    paired_texts = [
        " ".join(random_words(0, 100) + random_words(pair + 1, 20) + [suffix])
        for pair in range(60)
        for suffix in "ab"
    ]
    texts = dict(enumerate(paired_texts + make_near_duplicates(80)))
    actual = collect_sorted(
        assign_class_ids(make_documents_df(spark, texts.items()), block_docs=8)
    )
    assert actual == [row[:2] for row in brute_force_classes(texts)]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of tile rows passed to each `_verify` call."""
    original_verify, counts = jaccard_join._verify, []

    def verify_spy(docs, tiles, *args):
        counts.append(tiles.count())
        return original_verify(docs, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return counts


def test_near_duplicate_cluster_is_connected_without_verifying_all_tiles(
    spark, tile_rows
):
    text = " ".join(random_words(6, 100))
    actual = assign_class_ids(
        make_documents_df(spark, [(i, f"{text} {i}") for i in range(600)]),
        block_docs=30,
    )
    assert (
        collect_sorted(actual) == [(i, 0) for i in range(600)]
        and sum(tile_rows) <= 3 * 600 * SimilaritySettings.bands
    )


def test_dense_cluster_links_are_counted_without_verifying_all_tiles(spark, tile_rows):
    text = " ".join(random_words(6, 100))
    docs = make_documents_df(spark, [(i, f"{text} {i % 600}") for i in range(700)])
    assert collect_sorted(find_similarity_classes(docs, block_docs=30)) == [
        (i, 0, 699) for i in range(700)
    ]
    assert sum(tile_rows) <= 3 * 600 * SimilaritySettings.bands


def test_cliques_and_their_neighbors_match_brute_force(spark):
    rng, texts = random.Random(3), {}
    for doc_id in range(240):
        words = random_words(doc_id % 2, 300)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 5, 8])):
            words[rng.randrange(300)] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    assert collect_sorted(
        find_similarity_classes(make_documents_df(spark, texts.items()), block_docs=10)
    ) == brute_force_classes(texts)


def test_pairs_are_exact_and_threshold_is_inclusive(spark):
    words = random_words(3, 104)
    texts = dict(
        enumerate(
            [
                *make_near_duplicates(20),
                *[" ".join(words[:count]) for count in (104, 84, 83)],
            ]
        )
    )
    expected = [
        (*pair, score, False)
        for pair, score in sorted(brute_force_links(texts).items())
    ]
    actual = collect_sorted(
        find_similar_pairs(make_documents_df(spark, [*texts.items(), (30, texts[22])]))
    )
    assert actual == [*expected, (22, 30, 1.0, True)] and (20, 21, 0.8, False) in actual


def test_low_similarity_candidates_are_pruned_by_signature():
    settings = SimilaritySettings()
    words = random_words(4, 204)
    tokenized = split_words(
        pa.array([" ".join(words[:count]) for count in (204, 170, 60)])
    )
    signatures = (
        compute_signatures(tokenized.hashes(), tokenized.edges, settings)
        .reshape(3, settings.bands, -1)
        .transpose(1, 2, 0)
    )
    signatures[0] = 0
    candidates = filter_candidate_pairs(
        signatures,
        np.zeros(3, int),
        np.array([0, 0]),
        np.array([1, 2]),
        settings.least_matches(),
    )
    assert [side.tolist() for side in candidates] == [[0], [1]]


def test_pruning_threshold_matches_posterior_probability():
    settings = SimilaritySettings(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for bands, min_matches in enumerate(settings.least_matches(), start=1):
        assert (
            compute_posterior(min_matches - 1, 4 * bands)
            < 1e-3
            <= compute_posterior(min_matches, 4 * bands)
        )


def test_connected_components_of_shuffled_chain(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    actual = connected_components(make_df(spark, edges, "node long, parent long"))
    assert collect_sorted(actual) == [*[(node, 0) for node in range(1, 40)], (101, 100)]


def test_duplicate_rows_and_null_ids(spark):
    text = " ".join(random_words(5, 100))
    docs = make_documents_df(
        spark,
        [(1, text), (1, text), (2, f"{text} more"), (None, text), (3, None), (4, "")],
    )
    assert collect_sorted(find_similarity_classes(docs)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted(
        deduplicated, "doc_id"
    ) == [(None,), (1,), (1,), (3,), (4,)]


def test_empty_input(spark):
    assert collect_sorted(find_similarity_classes(make_documents_df(spark, []))) == []
