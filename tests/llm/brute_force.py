"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

Documents = Sequence[tuple[int | None, str | None]]

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def base_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def site_verdict(url: str | None, rules: Iterable[tuple[str, str, str]]) -> tuple:
    """Return the URL's host and path, and the name and action of the longest matching site rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (h + p, action)
        for h, p, action in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
            return 13 <= len(digits) <= 19 and sum(doubled + digits[::-2]) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, regex in _PII_PATTERNS.items()
        for match in re.finditer(regex, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def unigram_scores(
    train_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, int, float]]:
    """Return the token count, in-vocabulary token count, training token count and log10 probability for each text."""

    def tokenize(text: str | None) -> list:
        return [*(word.encode().lower() for word in split_words(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    freqs_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((c + 0.1) / smoothed_total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def remove_repeated_windows(docs: Documents, width: int) -> list[list[str]]:
    """Return each document's words, excluding those in a window that occurs earlier in the corpus."""
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in docs
    ]
    first_seen = {}
    for rank, words in ranked_docs:
        for start, window in enumerate(sliding_windows(words, width)):
            first_seen[window] = min(
                first_seen.get(window, (rank, start)), (rank, start)
            )
    deduplicated_docs = []
    for rank, words in ranked_docs:
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if first_seen[window] < (rank, start)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated_docs.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated_docs


def _match_masks(pattern: Sequence, text: Sequence) -> Iterable[np.ndarray]:
    codes = {}
    encoded_text = np.array(
        [codes.setdefault(symbol, len(codes)) for symbol in text], int
    )
    return (encoded_text == codes.get(symbol, -1) for symbol in pattern)


def edit_distance_last_row(pattern: Sequence, text: Sequence) -> np.ndarray:
    """For each prefix of ``text``, return the minimum edit distance between ``pattern`` and a suffix of that prefix."""
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for row_index, matches in enumerate(_match_masks(pattern, text), 1):
        candidate_costs = np.append(
            row_index, np.minimum(row[1:] + 1, row[:-1] + ~matches)
        )
        row = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return row


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common subsequence (LCS)."""
    row = np.zeros(len(second) + 1, int)
    for matches in _match_masks(first, second):
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + matches))
    return int(row[-1])


def near_duplicate_clusters(docs: Documents) -> list[int]:
    """Return the minimum id in each document's cluster, linking pairs with five-word shingle LCS similarity >= 0.8."""
    tokenized_docs = [split_words((text or "").lower()) for _, text in docs]
    shingles = [sliding_windows(words, 5) or [tuple(words)] for words in tokenized_docs]
    inverted_index = defaultdict(list)
    for doc_index, doc_shingles in enumerate(shingles):
        for shingle, count in Counter(doc_shingles).items():
            for occurrence in range(count):
                inverted_index[shingle, occurrence].append(doc_index)
    cluster_ids = [doc_id for doc_id, _ in docs]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        total_shingles = len(shingles[a]) + len(shingles[b])
        is_candidate = (
            cluster_ids[a] != cluster_ids[b] and overlap >= total_shingles / 4
        )
        if is_candidate and 5 * (
            common_length := lcs_length(shingles[a], shingles[b])
        ) >= 4 * (total_shingles - common_length):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids
