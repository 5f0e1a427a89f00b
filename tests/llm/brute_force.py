"""Brute-force reference implementations of the operators, kept as simple as possible."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np
from xxhash import xxh64_intdigest

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    words = split_words((text or "").translate(_ASCII_LOWER))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def hamming_groups(
    fingerprints: Iterable[int], max_distance: int
) -> set[frozenset[int]]:
    """Find the connected components under a Hamming distance threshold by comparing all pairs."""
    unvisited, groups = set(fingerprints), set()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            group += neighbors
            unvisited -= neighbors
        groups.add(frozenset(group))
    return groups


def find_near_duplicates(
    rows: list[tuple[int | None, str | None]],
) -> list[tuple[int | None, int, int | None]]:
    """Return each row's id, its fingerprint and the minimum id in its near-duplicate group."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    min_ids = {}
    for group in hamming_groups((fingerprint for _, fingerprint in fingerprints), 3):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in group and doc_id is not None
        ]
        min_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, min_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def compute_base_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed for the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def k_means(
    rows: list[tuple[int, list[int]]], k: int, n_iterations: int, seed: int
) -> list[tuple]:
    """Return each row's id, cluster, squared distance, cluster inertia, total inertia and centroid digest."""
    centroids = [
        vector
        for _, vector in sorted(
            (sha256(f"{seed}:{vec_id}"), vector) for vec_id, vector in rows
        )[:k]
    ]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = (
            sum((x - y) ** 2 for x, y in zip(vector, centroid, strict=True))
            for centroid in centroids
        )
        return min(
            (distance, cluster_id) for cluster_id, distance in enumerate(distances)
        )

    for _ in range(n_iterations):
        assignments = [(find_nearest_centroid(vector)[1], vector) for _, vector in rows]
        for cluster_id in {cluster_id for cluster_id, _ in assignments}:
            members = [
                vector for cluster, vector in assignments if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members)
                for components in zip(*members, strict=True)
            ]
    results = [(vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows]
    inertia = [
        sum(distance for _, distance, cluster in results if cluster == cluster_id)
        for cluster_id in range(k)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            vec_id,
            cluster_id,
            distance,
            inertia[cluster_id],
            sum(inertia),
            digests[cluster_id],
        )
        for vec_id, distance, cluster_id in results
    ]


def importance_sample(
    rows: list[tuple],
    target: list,
    percent: int,
    min_words: int,
    seed: int,
    n_buckets: int = 10_000,
    max_gram: int = 1,
) -> list[tuple]:
    """Return each row's id, feature count, importance weight, score and rank (None if not sampled)."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            words[start : start + size]
            for size in range(1, max_gram + 1)
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = (
        (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in range(n_buckets)
    )
    gains = [math.floor(1000 * math.log(ratio)) for ratio in ratios]

    scored, eligible = [], []
    for index, (doc_id, text) in enumerate(rows):
        buckets = hash_ngrams(text)
        weight = sum(gains[bucket] for bucket in buckets) // max(len(buckets), 1)
        uniform = (int(sha256(f"{seed}:{doc_id}")[:8], 16) + 0.5) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        scored.append((doc_id, len(buckets), weight, score))
        if doc_id is not None and len(tokenize(text)) >= min_words:
            eligible.append((-score, doc_id, index))
    sampled = sorted(eligible)[: percent * len(eligible) // 100]
    ranks = {index: rank for rank, (_, _, index) in enumerate(sampled, start=1)}
    return [(*row, ranks.get(index)) for index, row in enumerate(scored)]


def find_cosine_components(
    rows: list[tuple[int, int, list[float]]], min_cosine: float
) -> list[tuple[int, int, int, bool]]:
    """Return each row's id, link count, minimum id in its connected component, and whether the two ids are equal."""
    vec_ids, labels, vectors = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = vec_ids
    while (
        (updated_ids := np.where(adjacency, component_ids, vec_ids.max()).min(axis=1))
        < component_ids
    ).any():
        component_ids = updated_ids
    columns = (
        vec_ids,
        adjacency.sum(axis=1) - 1,
        component_ids,
        vec_ids == component_ids,
    )
    return list(zip(*(column.tolist() for column in columns), strict=True))
