"""Plain Python versions of the corpus operators, for small tables only."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

from inkstone.llm.ngram_model import ORDER

SPACES = " \t\n\x0b\x0c\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BENCH_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lines(docs, min_chars=40, min_documents=5):
    """{doc_id: (lines, dropped, sha of the rest)}"""
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(v) >= min_documents}
    out = {}
    for i, t in docs:
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if keeper.get(key(x), i) == i]
        out[i] = (len(all_lines), len(all_lines) - len(kept), sha("\n".join(kept)))
    return out


def passages(docs, window=35):
    """{doc_id: (words, removed, sha of the rest)}"""
    words = {i: WORDS.findall(t or "") for i, t in docs}
    count = Counter(tuple(w[p : p + window]) for w in words.values() for p in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for p in range(len(w) - window + 1):
            if count[tuple(w[p : p + window])] > 1:
                gone[p : p + window] = [True] * window
        out[i] = (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g)))
    return out


def copies(docs):
    """{doc_id: (keep_id, group size, kept, sha)}"""
    groups = defaultdict(list)
    for i, t in docs:
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}


def benchmark(docs, items, window=13):
    """{doc_id: (words, hit, items, sha of the item ids, contaminated)}"""
    windows = defaultdict(set)
    for item, t in items:
        w = BENCH_WORDS.findall((t or "").translate(LOWER))
        n = min(window, len(w))
        for p in range(len(w) - n + 1) if n else ():
            windows[tuple(w[p : p + n])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for i, t in docs:
        w, hit, found = BENCH_WORDS.findall((t or "").translate(LOWER)), set(), set()
        for n in sizes:
            for p in range(len(w) - n + 1):
                if got := windows.get(tuple(w[p : p + n])):
                    hit.update(range(p, p + n))
                    found |= got
        out[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    return out


def shingles(text, size=3):
    w = WORDS.findall((text or "").translate(LOWER))
    return {tuple(w[p : p + size]) for p in range(max(1, len(w) - size + 1))} if w else set()


def near(docs, percent=85):
    """{doc_id: (shingles, component, kept)}"""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_size = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for k, a in enumerate(by_size):
        for b in by_size[k + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            if find(a) != find(b):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


SECRET_KINDS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def digest(spans, kinds):
    order = {k: n for n, k in enumerate(kinds)}
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted((s, order[k], k, e) for k, s, e in spans))


def secrets(text):
    """Base spans (kind, start, end)."""
    ok = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    return [(k, *m.span()) for k, p in SECRET_KINDS.items() for m in p.finditer(text or "") if ok[k](m)]


PERSONAL_KINDS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def personal(text):
    """Base spans (kind, start, end)."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    ok = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m)),
        "phone": lambda m: 9 <= len(digits(m)) <= 15,
    }
    return [(k, *m.span()) for k, p in PERSONAL_KINDS.items() for m in p.finditer(text or "") if ok[k](m)]


class KneserNey:
    """Probabilities of all n-grams seen, and weights of all contexts seen, by order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are sorted and distinct. Lower orders count the different bytes before a gram."""
        levels = []
        for order in range(ORDER, 0, -1):
            levels.append((grams, counts))
            grams, counts = np.unique(grams & ((1 << (8 * (order - 1))) - 1), return_counts=True)
        self.levels: list[tuple[np.ndarray, ...]] = []
        for grams, counts in reversed(levels):
            lower = self.probability(grams & ((1 << (8 * len(self.levels))) - 1), len(self.levels))
            tally = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float) + 1e-9
            base = tally[0] / (tally[0] + 2 * tally[1])
            discounts = np.array([0.0] + [k - (k + 1) * base * tally[k] / tally[k - 1] for k in (1, 2, 3)])
            discount = np.clip(discounts, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])[np.minimum(counts, 3)]
            contexts, place = np.unique(grams >> 8, return_inverse=True)
            total = np.bincount(place, counts, len(contexts))
            weight = np.bincount(place, discount, len(contexts)) / total
            own = (counts - discount) / total[place] + weight[place] * lower
            self.levels.append((grams, own, contexts, weight))

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of the last byte of each n-gram after the ``order - 1`` bytes before it."""
        if order == 0 or not len(grams):
            return np.full(len(grams), 1 / 256)
        known, own, contexts, weight = self.levels[order - 1]
        if not len(known):
            return np.full(len(grams), 1 / 256)
        place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = own[place]
        new = np.flatnonzero(known[place] != grams)
        if len(new):
            rest = grams[new]
            at = np.minimum(np.searchsorted(contexts, rest >> 8), len(contexts) - 1)
            back = np.where(contexts[at] == rest >> 8, weight[at], 1.0)
            out[new] = back * self.probability(rest & ((1 << (8 * (order - 1))) - 1), order - 1)
        return out
