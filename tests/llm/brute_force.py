"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

Rows = list[tuple[int | None, str | None]]


def seniority(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigram_starts = defaultdict(list)
    for pos in range(len(words) - 2):
        trigram_starts[tuple(words[pos : pos + 3])].append(pos)
    repeated_positions = {
        pos + k
        for starts in trigram_starts.values()
        if len(starts) > 1
        for pos in starts
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_jaccard_clusters(
    rows: Rows, n: int = 5, threshold: float = 0.8
) -> list[tuple]:
    """Return the document ID, cluster ID, cluster size and link count for each row."""
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[pos : pos + n])
                for pos in range(max(len(words) - n + 1, bool(words)))
            }
        )
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold
        ):
            link_counts.update((i, j))
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            min((rows[k][0] for k in clusters[i]), key=seniority),
            len(clusters[i]),
            link_counts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def compute_contamination(rows: Rows, items: Rows, window: int = 10) -> list[tuple]:
    """Return the document ID, word count, contaminated word count and matched benchmark item IDs for each row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[words[pos : pos + window]].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_items = set()
        for length in set(map(len, items_by_ngram)):
            for pos in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[pos : pos + length]):
                    hit_positions.update(range(pos, pos + length))
                    matched_items |= item_ids
        results.append((doc_id, len(words), len(hit_positions), sorted(matched_items)))
    return results


def find_repeated_words(rows: Rows, window: int) -> list[tuple]:
    """Return the document ID, word spans covered by repeated n-grams, and covered word count for each row."""
    doc_words = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, _), ngrams in zip(rows, doc_ngrams):
        covered = {
            k + offset
            for k, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        starts = (k for k in covered if k - 1 not in covered)
        ends = (k + 1 for k in covered if k + 1 not in covered)
        results.append((doc_id, list(zip(sorted(starts), sorted(ends))), len(covered)))
    return results


def find_repeated_bytes(rows: Rows, window: int) -> list[tuple]:
    """Return the document ID, byte length, removed spans, removed byte count and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[hash(text[pos : pos + window])] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, sum(removal_mask), remaining))
    return results


def match_url_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return the URL's host and path, along with the longest matching rule and its verdict."""
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


def dice(left: str, right: str) -> float:
    def extract_bigrams(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        return set(zip(words, words[1:]))

    left_bigrams = extract_bigrams(left)
    right_bigrams = extract_bigrams(right)
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


def count_phrases(
    rows: list[tuple[str | None, str | None]], max_words: int = 5
) -> Counter:
    """Count n-grams, keyed by language and word tuple. The empty tuple holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for pos in range(len(words)):
                for size in range(min(max_words, len(words) - pos) + 1):
                    counts[
                        "und" if lang is None else lang, words[pos : pos + size]
                    ] += 1
    return counts


def rank_collocations(
    rows: list[tuple[str | None, str | None]], min_count: int, top_k: int
) -> list[tuple]:
    counts, ranked = count_phrases(rows), []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            words: count
            for (phrase_lang, words), count in counts.items()
            if phrase_lang == lang
        }
        candidates, scored = {
            w: freq
            for w, freq in lang_counts.items()
            if len(w) > 1 and freq >= min_count
        }, []
        for words, freq in candidates.items():
            longer_phrases = (
                w
                for w, count in candidates.items()
                if len(w) > len(words) and count >= freq
            )
            if not any(
                w[pos : pos + len(words)] == words
                for w in longer_phrases
                for pos in range(len(w))
            ):
                splits = [
                    (k, lang_counts[words[:k]], lang_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                score, _, *split_counts = min(
                    (1000 * freq * lang_counts[()] // (x * y), k, x, y)
                    for k, x, y in splits
                )
                scored.append(
                    (b" ".join(words), freq, *split_counts, lang_counts[()], score)
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0]))
        ranked += [
            (lang, rank, row[0].decode(), *row[1:])
            for rank, row in enumerate(scored[:top_k], 1)
        ]
    return ranked


def find_hard_negatives(
    rows: list[tuple[int, int, list[int]]], anchor_step: int
) -> list[tuple]:
    """Mine hard-negative triplets by scoring every anchor against every row."""
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_step == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                r
                for r in scored
                if r[2] != anchor_label
                and 30 * positive_score <= 100 * r[0] <= 90 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, k, row[1], positive_score, row[0])
                for k, row in enumerate(negatives[:10], 1)
            ]
    return triplets
