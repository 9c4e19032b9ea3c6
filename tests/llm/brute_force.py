"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations


def benchmark_hits(
    texts: Sequence[str | None], items: Sequence[tuple], window: int = 10
) -> list[tuple]:
    """Return the word count, matched word positions and matched benchmark item ids for each text."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    inverted_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            inverted_index[words[start : start + window]].add(item_id)
    lengths = set(map(len, inverted_index))
    results = []
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := inverted_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def without_repeats(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, for each text, the spans covered by repeated ``length``-byte windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        remaining = bytes(
            value for value, is_repeated in zip(data, mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def repeated_words(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the word spans covered by ``length``-word windows that repeat in the corpus."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    counts = Counter(
        hash(words[i : i + length])
        for words in tokenized
        for i in range(len(words) - length + 1)
    )
    results = []
    for words in tokenized:
        mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if counts[hash(words[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def maximal_repeats(
    texts: Sequence[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each maximal repeat (a substring whose adjacent bytes vary on both sides) to its occurrences."""
    occurrences = defaultdict(set)
    for doc_index, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            occurrences[text[start:end]].add((doc_index, start))

    def differs_at(positions: set[tuple[int, int]], offset: int) -> bool:
        return (
            len(
                {
                    texts[n][i + offset] if 0 <= i + offset < len(texts[n]) else (n, i)
                    for n, i in positions
                }
            )
            > 1
        )

    return {
        substring: positions
        for substring, positions in occurrences.items()
        if len(substring) >= min_length
        and differs_at(positions, -1)
        and differs_at(positions, len(substring))
    }


def compute_repetition_metrics(text: str | None, sizes: Sequence[int]) -> dict:
    """Compute word and symbol counts and line and n-gram repetition metrics for one text."""

    def tokenize(part: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    def find_duplicates(values: Sequence) -> list[int]:
        first_seen = {}
        return [
            i for i, value in enumerate(values) if first_seen.setdefault(value, i) != i
        ]

    text = text or ""
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = {
        size: list(zip(*(words[offset:] for offset in range(size))))
        for size in {3, *sizes}
    }
    counts = Counter(ngrams[3])
    chars = sum(map(len, words))
    covered = {
        size: {
            i + offset for i in find_duplicates(ngrams[size]) for offset in range(size)
        }
        for size in sizes
    }
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(find_duplicates(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, gram in enumerate(ngrams[3])
                if counts[gram] > 1
                for k in range(3)
            }
        ),
        "dup_line_share": sum(
            len(word) for i in find_duplicates(lines) for word in tokenize(lines[i])
        )
        / max(chars, 1),
        **{
            f"dup_{size}gram_share": sum(len(words[i]) for i in covered[size])
            / max(chars, 1)
            for size in sizes
        },
    }


def find_similarity_clusters(
    texts: Sequence[str | None], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return each text's cluster id and degree in the Jaccard similarity graph.

    The cluster id is the smallest index in the text's connected component.
    """
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_index, text in enumerate(texts):
        words = (text or "").lower().encode().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_index)
    clusters = [{doc_index} for doc_index in range(len(texts))]
    degrees = [0] * len(texts)
    for doc_index, shingles in enumerate(shingle_sets):
        for other, overlap in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if (
                other != doc_index
                and overlap / (len(shingles) + len(shingle_sets[other]) - overlap)
                >= threshold
            ):
                degrees[doc_index] += 1
                if clusters[other] is not clusters[doc_index]:
                    clusters[doc_index] |= clusters[other]
                    for member in clusters[other]:
                        clusters[member] = clusters[doc_index]
    return list(zip(map(min, clusters), degrees))


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the three secret patterns, sorted by start, then rule order."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def match_site_rule(
    url: str | None, rules: Sequence
) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, best and best.host + best.path, best and best.verdict
