"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


def shingles(words: list[str], size: int = 5) -> Counter:
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def jaccard(ours: Counter, theirs: Counter) -> float:
    overlap = sum(min(ours[key], theirs[key]) for key in ours.keys() & theirs.keys())
    return overlap / (ours.total() + theirs.total() - overlap) if overlap else 0.0


def find_near_duplicate_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    def hash_weighted_shingles(text: str | None) -> set[int]:
        counts = shingles(split_words(text))
        return {
            hash((shingle, i))
            for shingle in counts
            for i in range(counts[shingle].bit_length())
        }

    hashes, clusters = {
        doc_id: hash_weighted_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(hashes[a] & hashes[b])
        similarity = overlap / (len(hashes[a]) + len(hashes[b]) - overlap)
        if clusters[a] != clusters[b] and similarity >= threshold:
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


def remove_duplicate_spans(
    texts: dict[int, str | None], size: int = 100
) -> dict[int, tuple]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def benchmark_matches(texts: dict, items: list[tuple], threshold: float = 0.8) -> dict:
    """Return each (document, item) pair's best similarity at any offset, if it meets `threshold`."""
    matches = {}
    items = [
        (item_id, re.findall(r"[^\W_]+", (text or "").lower()))
        for item_id, text in items
    ]
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", (text or "").lower())
        doc_shingles = {
            size: shingles(words, size) for size in {min(5, len(w)) for _, w in items}
        }
        for item_id, item_words in items:
            size = min(5, len(item_words))
            if (
                item_words
                and (item_shingles := shingles(item_words, size)).keys()
                & doc_shingles[size].keys()
            ):
                starts = range(1 - len(item_words), len(words))
                passages = (
                    words[max(start, 0) : start + len(item_words)] for start in starts
                )
                max_similarity = max(
                    jaccard(shingles(passage, size), item_shingles)
                    for passage in passages
                )
                matches |= (
                    {(doc_id, item_id): max_similarity}
                    if max_similarity >= threshold
                    else {}
                )
    return matches
