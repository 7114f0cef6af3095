"""Brute-force reference implementations of the operators in pure Python."""

import math
import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest


def components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    root = {node: node for edge in edges for node in edge}
    while unmerged := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged:
            root[a] = root[b] = min(root[a], root[b])
    return root


def tokenize(text, pattern=rb"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower())


def unigram_scores(training_texts, texts):
    """Return the token count, in-vocabulary token count and log10 probability of each text."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    frequencies = [
        [counts[token] for token in [*tokenize(text), None]] for text in texts
    ]
    return [
        (
            len(row),
            sum(count > 0 for count in row),
            sum(math.log10((c + 0.1) / total) for c in row),
        )
        for row in frequencies
    ]


def contamination(texts, items, width=10):
    """Yield the word count, matched word positions and matched benchmark item IDs of each text."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text, pattern)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    sizes = {len(ngram) for ngram in ngram_index}
    for text in texts:
        words = tokenize(text, pattern)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(item_ids)
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def remove_repeated_spans(texts, size):
    """Yield the retained bytes and the removed duplicate spans of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if counts[text[start : start + size]] > 1:
                duplicate_mask[start : start + size] = b"\x01" * size
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield retained, [run.span() for run in re.finditer(b"\x01+", duplicate_mask)]


def simhash(text):
    words = tokenize(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(rows):
    """Return the document ID, unsigned SimHash fingerprint and component ID of each row."""
    fingerprints = [simhash(text) for _, text in rows]
    edges = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    root, ids_by_root = components(edges), {}
    for (doc_id, _), value in zip(rows, fingerprints):
        ids_by_root.setdefault(root.get(value, value), set()).add(doc_id)
    return [
        (doc_id, value, min(ids_by_root[root.get(value, value)] - {None}, default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def line_dedup(texts, threshold=0.8, width=7):
    """Keep only the first line of each near-duplicate cluster. ``texts`` is in priority order."""
    unique_lines = dict.fromkeys(
        line for text in texts for line in text.split("\n") if line.strip()
    )
    lines = list(unique_lines)
    normalized = [line.strip().lower() for line in lines]
    shingles = [
        {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}
        for line in normalized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if (shared := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - shared)
        >= threshold
    ]
    root = components(edges)
    pending = {
        line: True
        for index, line in enumerate(lines)
        if root.get(index, index) == index
    }
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if not line.strip() or pending.pop(line, False)
        )
        for text in texts
    ]


def repeated_words(texts, size):
    """Count each text's words covered by an n-gram of ``size`` words that repeats in the corpus."""
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    starts = (
        [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    )
    return [
        len({i + offset for i in doc_starts for offset in range(size)})
        for doc_starts in starts
    ]
