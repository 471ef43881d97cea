"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import regex


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def dedup_bytes(rows, length):
    """Map each document ID to its byte count, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removed_mask) if not removed),
        )
    return result


def dedup_words(rows, window):
    """Map each document ID to its word count, removed spans and remaining text."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_mask = bytearray(len(words))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removed_mask[start : start + window] = b"\1" * window
        seen.update(ngrams)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        result[doc_id] = (
            len(words),
            spans,
            " ".join(word for word, removed in zip(words, removed_mask) if not removed),
        )
    return result


def find_near_duplicate_groups(rows, shingle_size, threshold_pct):
    """Map each document ID to its shingle count, its group ID and whether it is the group's representative."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                low, high = sorted((groups[left_id], groups[right_id]))
                groups = {
                    doc_id: low if group == high else group
                    for doc_id, group in groups.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    }


def find_benchmark_hits(rows, items, window):
    """Map each document ID to its word count, matched word count and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                str(item_id)
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        result[doc_id] = (len(words), len(hit_positions), sorted(matched_ids))
    return result


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_pii_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_known_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_greedy_wordpieces(word, initial_pieces, continuation_pieces):
    """Count a word's WordPiece tokens using greedy longest match, or return None if it cannot be tokenized."""
    count = 0
    while word:
        pieces = continuation_pieces if count else initial_pieces
        size = next(
            (size for size in range(len(word), 0, -1) if word[:size] in pieces), None
        )
        if size is None:
            return None
        word, count = word[size:], count + 1
    return count


def compute_wordpiece_counts(text, initial_pieces, continuation_pieces):
    words = regex.sub(r"([\p{P}\p{S}])", r" \1 ", text or "").split()
    counts = [
        count_greedy_wordpieces(word, initial_pieces, continuation_pieces)
        for word in words
    ]
    return len(words), sum(count or 1 for count in counts), counts.count(None)
