"""Plain Python versions of what the text operators promise, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return host.translate(LOWER), path


def url_rule(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def license_places(text, phrases):
    words = LICENSE_WORD.findall((text or "").translate(LOWER))
    places = []
    for phrase, label in phrases.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(places)


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def secret_spans(text):
    text, spans = text or "", []
    spans += [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))


def kept_after_repeats(texts, size):
    """Words of each text that no window of ``size`` words starting elsewhere too covers."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    kept = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return kept


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_duplicate_groups(rows, size, percent=80):
    """Smallest reachable id by id, over links of at least ``percent`` % similarity."""
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def collocations(rows, least, most):
    """(lang, rank, phrase, a, l, r, n, score) for rows of (text, lang)."""
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, places in counts.items():
        phrases = {p: a for p, a in places.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * places[p[i : i + k]]
        }
        ranked = []
        for p in phrases.keys() - inner:
            a = places[p]
            cuts = [(2_000_000 * a // (places[p[:k]] + places[p[k:]]), k, places[p[:k]], places[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def hard_negatives(rows, anchors, positives=5, negatives=10):
    """(anchor, positive, rank, negative, positive score, negative score) for rows of (vec_id, label, embedding)."""
    known = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, label, vector in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = []
    for anchor in sorted(known.keys() & set(anchors)):
        label, vector = known[anchor]
        scores = {
            i: sum(x * y for x, y in zip(vector, v, strict=True)) for i, (_, v) in known.items() if i != anchor and len(v) == len(vector)
        }
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if known[i][0] == label][:positives]:
            fits = [i for i in order if known[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(found)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def mix_targets(sizes, weights, share, most):
    """Words wanted of each source: its weight's part, at most ``most`` times its size, the excess shared out again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        part = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if part[s] > most * sizes[s]]
        if not over:
            return full | part
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
