"""Brute-force reference implementations of the exact operators, over ``(id, value)`` pairs."""

import re
from itertools import combinations

import numpy as np


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def jaccard_groups(docs, width=5, percent=80):
    """Cluster documents by Jaccard similarity and return ``(n_shingles, component_id)`` by id."""
    shingles = {}
    for doc_id, text in docs:
        words = split(ascii_lower(text))
        shingles[doc_id] = (
            set(windows(words, min(width, len(words)))) if words else set()
        )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in components(shingles, edges).items()
    }


def contamination(docs, benchmark_items, ngram_size=10):
    """Return ``(n_words, contaminated word positions, sorted matching item ids)`` by document id."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for item_ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram.setdefault(item_ngram, set()).add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, doc_ngram in enumerate(windows(words, size)):
                if doc_ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[doc_ngram]
        result[doc_id] = (
            len(words),
            matched_positions,
            sorted(map(str, matched_ids - {None})),
        )
    return result


def without_repeats(docs, ngram_size=50):
    """Remove n-grams seen in earlier documents and return ``(n_words, remaining words)`` by id."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        words = split(text)
        ngrams = windows(words, ngram_size)
        duplicate_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(ngram_size)
        }
        seen.update(ngrams)
        result[doc_id] = (
            len(words),
            [word for n, word in enumerate(words) if n not in duplicate_positions],
        )
    return result


def find_high_confidence_secrets(text, whole_matches=False):
    """Return ``(kind, start, end)`` per secret value or whole match, sorted by start, then rule order."""
    keyword = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", keyword + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_cosine_pairs(vectors, threshold=0.9):
    """Return id pairs with cosine similarity >= ``threshold``. Assumes valid, equal-length vectors."""
    ids = [vec_id for vec_id, _ in vectors]
    matrix = np.array([vector for _, vector in vectors], np.float32).astype(np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
    ]
