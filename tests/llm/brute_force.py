"""Plain-Python reference implementations of the corpus operators, over a dict of texts keyed by ID."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import groupby

Corpus = dict[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def make_ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_repeated_bytes(corpus: Corpus, window: int = 100) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        removed_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(data[start : start + window])
        cleaned_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                sum(flag for flag, _ in groupby(removed_mask)),
                sha256(cleaned_bytes),
            )
        )
    return rows


def find_repeated_words(corpus: Corpus, window: int = 13) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(corpus):
        words = tokenize_whitespace(corpus[doc_id])
        ngrams = make_ngrams(words, window)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), sha256(cleaned_text)))
    return rows


def find_benchmark_overlap(
    corpus: Corpus, benchmark_items: Corpus, window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items.items():
        if words := tokenize_normalized(text):
            for ngram in make_ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id in sorted(corpus):
        words = tokenize_normalized(corpus[doc_id])
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(make_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_item_ids),
                sha256(",".join(sorted(matched_item_ids))),
                is_contaminated,
            )
        )
    return rows


def detect_licenses(corpus: Corpus) -> list[tuple]:
    rows = []
    for doc_id in sorted(corpus):
        words = tokenize_normalized(corpus[doc_id])
        matches = [
            (start, label)
            for name, label in _LICENSE_NAMES.items()
            for start, ngram in enumerate(make_ngrams(words, len(name)))
            if ngram == name
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        rows.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return rows


def count_repetitions(corpus: Corpus) -> list[tuple]:
    rows = []
    for doc_id in sorted(corpus):
        text = corpus[doc_id] or ""
        words, lines = tokenize_whitespace(text), [
            line for line in text.split("\n") if tokenize_whitespace(line)
        ]
        trigram_counts = Counter(make_ngrams(words, 3))
        starts = [
            start
            for start, trigram in enumerate(make_ngrams(words, 3))
            if trigram_counts[trigram] > 1
        ]
        num_repeated_words = len(
            {start + offset for start in starts for offset in range(3)}
        )
        num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
            words
        ) < 50 or 2 * num_repeated_words > len(words)
        rows.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                num_symbols,
                len(lines) - len(set(lines)),
                num_repeated_words,
                failed,
            )
        )
    return rows


def detect_base_secrets(corpus: Corpus) -> list[tuple]:
    rows = []
    for doc_id in sorted(corpus):
        text = corpus[doc_id] or ""
        matches_by_kind = {
            "assign": [
                match
                for match in re.finditer(_SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
                if len(match[2]) >= 12
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 18
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 16
            ],
        }
        spans = [
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{stop}"
            for kind, start, stop in sorted(spans, key=lambda span: span[1])
        )
        rows.append(
            (doc_id, *map(len, matches_by_kind.values()), sha256(serialized_spans))
        )
    return rows


def group_near_duplicates(
    corpus: Corpus, size: int = 5, percent: int = 75
) -> list[tuple]:
    words_by_doc = {
        doc_id: tokenize_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))
        for doc_id, text in corpus.items()
    }
    shingle_sets = {
        doc_id: set(make_ngrams(words, min(size, len(words)))) if words else set()
        for doc_id, words in words_by_doc.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)

    def find_neighbors(doc_id: int) -> list[int]:
        overlaps = Counter(
            other_id
            for shingle in shingle_sets[doc_id]
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        union_sizes = {
            other_id: len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
            for other_id, overlap in overlaps.items()
        }
        return [
            other_id
            for other_id, overlap in overlaps.items()
            if 100 * overlap >= percent * union_sizes[other_id]
        ]

    neighbors = {doc_id: find_neighbors(doc_id) for doc_id in shingle_sets}
    components = {}
    for root_id in sorted(shingle_sets):
        frontier = [root_id]
        while frontier:
            if (doc_id := frontier.pop()) not in components:
                components[doc_id] = root_id
                frontier += neighbors[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]
