"""Plain, slow versions of the text operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash

SPACE = re.compile(rb"[^\x20\x09-\x0d]+")
WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def exact_groups(docs: list[tuple]) -> dict:
    """``doc_id``: keep_id, group size, kept, digest."""
    groups: dict[str, list] = {}
    for doc_id, text in docs:
        groups.setdefault(text or "", []).append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), sha(text.encode())) for text, ids in groups.items() for i in ids}


def fingerprint(text: str | None, size: int = 3) -> int:
    words = SPACE.findall(lowered(text).encode())
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_groups(docs: list[tuple], radius: int = 3) -> dict:
    """``doc_id``: fingerprint and the smallest id reachable."""
    prints = {i: fingerprint(text) for i, text in docs}
    component = {i: i for i in prints}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def hit_words(docs: list[tuple], items: list[tuple], window: int = 13) -> dict:
    """``doc_id``: words, hit words, items, digest of the items' ids, contaminated."""
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = WORD.findall(lowered(text))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(str(item_id))
    sizes, out = {len(w) for w in windows}, {}
    for doc_id, text in docs:
        words = WORD.findall(lowered(text))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (key := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[key]
        out[doc_id] = (len(words), len(hit), len(found), sha(",".join(sorted(found)).encode()), bool(hit) and 20 * len(hit) >= len(words))
    return out


def without_repeats(docs: list[tuple], length: int = 100) -> dict:
    """``doc_id``: bytes, removed bytes, removed runs, digest of what is left."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = [True] * length
            seen.add(part)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def language_model(docs: list[tuple], prior: float) -> dict:
    """``doc_id``: tokens, known tokens, training tokens, base score, bigram score."""
    split = {i: [*SPACE.findall(lowered(text).encode()), None] for i, text in docs}
    training = [i for i in split if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for i in training for w in split[i])
    pairs = Counter(p for i in training for p in zip(["start", *split[i]], split[i], strict=False))
    total, distinct = sum(counts.values()), len(counts)
    share = lambda w: (counts[w] + 0.5) / (total + 0.5 * (distinct + 1))
    before = lambda c: len(training) if c == "start" else counts[c]
    return {i: (len(words), sum(counts[w] > 0 for w in words), total, sum(math.log10(share(w)) for w in words),
                sum(math.log10((pairs[c, w] + prior * share(w)) / (before(c) + prior)) for c, w in zip(["start", *words], words, strict=False)))
            for i, words in split.items()}


def similar_groups(docs: list[tuple], size: int, percent: int) -> dict:
    """``doc_id``: number of shingles and the smallest id reachable over similar texts."""
    sets = {}
    for doc_id, text in docs:
        words = SPACE.findall(lowered(text).encode())
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def vector_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> dict:
    """``key``: codes and error, comparing every part with every entry."""
    kept = sorted((key, [math.floor(256 * x) for x in vector]) for key, vector, _ in rows
                  if vector and all(x is not None and math.isfinite(x) for x in vector))
    width = len(kept[0][1]) // parts
    cut = lambda vector: [vector[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(vector)[p] for _, vector in kept[:entries]] for p in range(parts)]
    gap = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y, strict=True))
    nearest = lambda part, book: min((gap(part, entry), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [(nearest(cut(vector)[p], book)[1], cut(vector)[p]) for _, vector in kept]
            for i in range(len(book)):
                own = [part for entry, part in chosen if entry == i]
                if own:
                    book[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    out = {}
    for key, vector in kept:
        found = [nearest(part, book) for part, book in zip(cut(vector), books, strict=True)]
        out[key] = ([i for _, i in found], sum(d for d, _ in found))
    return out


def aligned_tokens(docs: list[tuple], first, second) -> dict:
    """``doc_id``: tokens of either side, groups, links, best links, sum of counts, groups as text.

    ``first`` and ``second`` turn a text into ``[(id, bytes), ...]``.
    """
    found, texts = {}, Counter()
    for doc_id, text in docs:
        a, b = (first(text), second(text)) if text else ([], [])
        if any(b"".join(part for _, part in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        ends = [[sum(len(part) for _, part in side[:i + 1]) for i in range(len(side))] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, end in enumerate(ends[0]) for j, other in enumerate(ends[1])
                 if min(end, other) > max(end - len(a[i][1]), other - len(b[j][1]))]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        ids = lambda side, spots, low, high: ",".join(str(one) for (one, _), end in zip(side, spots, strict=True) if low < end <= high)
        groups = [f"{ids(a, ends[0], low, high)}|{ids(b, ends[1], low, high)}" for low, high in zip(cuts, cuts[1:], strict=False)]
        found[doc_id] = (len(a), len(b), groups, links)
        texts.update(set(links))
    best = {}
    for (a, _), n in texts.items():
        best[a] = max(best.get(a, 0), n)
    return {i: (n_a, n_b, len(groups), len(links), sum(texts[link] == best[link[0]] for link in links), sum(texts[link] for link in links), ";".join(groups))
            for i, (n_a, n_b, groups, links) in found.items()}
