"""Plain Python versions of what the operators compute, to compare them with on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NON_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern):
    return pattern.findall((text or "").translate(LOWER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_reachable(ids, links):
    """Component of each id: the smallest id that links lead to."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def passages(docs, items, width=10):
    """(id, number of words, words hit, items found) of each document."""
    windows = defaultdict(set)
    for item, text in items:
        own = words(text, ALNUM)
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i : i + size])].add(item)
    sizes = {len(w) for w in windows}
    out = []
    for id, text in docs:
        own, hit, found = words(text, ALNUM), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (w := tuple(own[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[w]
        out.append((id, len(own), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def shingles(text, size=5):
    own = words(text, NON_SPACE)
    if not own:
        return frozenset()
    return frozenset(tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1)))


def near_duplicates(docs, size=5):
    """(id, set size, component) of each document, by comparing all pairs that share a shingle."""
    sets, holders = {id: shingles(text, size) for id, text in docs}, defaultdict(list)
    for id, own in sets.items():
        for s in own:
            holders[s].append(id)
    links = []
    for a, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for b in holders[s]:
                shared[b] += b > a
        links += [(a, b) for b, n in shared.items() if n and 100 * n >= 75 * (len(own) + len(sets[b]) - n)]
    component = smallest_reachable(sets, links)
    return [(id, len(own), component[id]) for id, own in sets.items()]


def linked_vectors(rows, cosine=0.95):
    """(id, links, component) of each vector, by comparing all pairs."""
    good = {id: np.array(v, float) for id, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = list(good)
    units = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = units @ units.T >= cosine
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)))]
    component = smallest_reachable([id for id, _ in rows], links)
    count = dict(zip(ids, near.sum(axis=1) - 1))
    return [(id, int(count.get(id, 0)), component[id]) for id, _ in rows]


def phrase_places(text, phrases):
    """(words, places, first, last, labels) of phrases that stand in a text."""
    own = words(text, ALNUM)
    found = [(i, label) for phrase, label in phrases for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(own), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))
