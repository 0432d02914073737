"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, log10


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def shingles(text, width=5):
    words = spaced_words(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    )


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def cluster_near_duplicates(texts, threshold=0.8):
    """Map each document id to the smallest id in its connected component of near-duplicates."""
    bags = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_groups = {tuple(ids) for ids in inverted_index.values()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        sizes = sorted((bags[a].total(), bags[b].total()))
        if clusters[a] is not clusters[b] and sizes[0] >= threshold * sizes[1] - 1:
            overlap = sum(
                min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
            )
            if overlap / (sum(sizes) - overlap) >= threshold:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def remove_duplicate_lines(texts):
    """Return each document's line count, dropped line count and deduplicated text."""
    first_doc_by_line, results = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        for line in lines:
            key = lower_ascii(line.strip(" \t\n\v\f\r"))
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return results


def measure_contamination(texts, benchmark_items, window=10, coverage=1.0):
    """Return each document's word count, matched word count and sorted matching item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = plain_words(text)
        width = min(window, ceil(coverage * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index[tuple(words[start : start + width])].add(str(item_id))
    widths = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in texts.items():
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results[doc_id] = (len(words), len(matched_positions), sorted(matched_ids))
    return results


def compute_unigram_scores(training_texts, texts):
    """Return each document's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*spaced_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    results = {}
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in [*spaced_words(text), None]]
        results[doc_id] = (
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((c + 1) / total) for c in freqs),
        )
    return results
