"""Plain, slow versions of the operators, which the tests compare results with."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile("[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(nodes, links):
    """The smallest node that each node is connected to."""
    part = {n: n for n in nodes}

    def root(n):
        while part[n] != n:
            part[n] = part[part[n]]
            n = part[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        part[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text):
    words = WORD.findall((text or "").translate(UPPER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicates(rows):
    """``{(doc_id, n_shingles, component)}`` from ``(doc_id, text)``."""
    sets = [(d, shingles(t)) for d, t in rows]
    holders = defaultdict(list)
    for i, (_, s) in enumerate(sets):
        for x in s:
            holders[x].append(i)
    shared = Counter((i, j) for held in holders.values() for a, i in enumerate(held) for j in held[a + 1:])
    links = [(sets[i][0], sets[j][0]) for (i, j), n in shared.items() if 100 * n >= 75 * (len(sets[i][1]) + len(sets[j][1]) - n)]
    part = components({d for d, _ in rows}, links)
    return sorted((d, len(s), part[d]) for d, s in sets)


def without_repeated_lines(rows):
    """``(doc_id, n_lines, n_dropped, kept text)`` from ``(doc_id, text)``."""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)

    holders = defaultdict(set)
    for d, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    out = []
    for d, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or d == min(holders[key(x)])]
        out.append((d, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def near_vectors(rows):
    """``(vec_id, n_links, component)`` from ``(vec_id, vector, label)``."""
    usable = defaultdict(list)
    for i, v, label in rows:
        if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[label, len(v)].append((i, np.array(v, np.float64)))
    n_links, links = Counter(), []
    for group in usable.values():
        unit = np.array([v / np.sqrt((v ** 2).sum()) for _, v in group])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.93, 1))):
            a, b = group[a][0], group[b][0]
            n_links.update([a, b])
            links.append((a, b))
    part = components({i for i, _, _ in rows}, links)
    return sorted((i, n_links[i], part[i]) for i, _, _ in rows)


def ranked(documents, items, k=10):
    """``(item_id, rank, doc_id, score)`` from ``(doc_id, text)`` and ``(item_id, text)``."""
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(d, Counter(term.findall((t or "").translate(UPPER)))) for d, t in documents]
    held = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i].update(term.findall((t or "").translate(UPPER)))
    out = []
    for i, terms in wanted.items():
        scores = []
        for d, c in counts:
            length = 100 - 90 + 90 * c.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(i, rank, d, -score) for rank, (score, _, d) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return out


def token_groups(a, b, a_bytes, b_bytes):
    """The ids of two tokenizers between common ends, as ``[(ids, ids), ...]``."""
    def ends(ids, vocabulary):
        return {int(end): i for i, end in enumerate(np.cumsum([len(vocabulary[i]) for i in ids]), 1)}

    a_ends, b_ends, groups, i, j = ends(a, a_bytes), ends(b, b_bytes), [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a[i:a_ends[end]], b[j:b_ends[end]]))
        i, j = a_ends[end], b_ends[end]
    return groups
