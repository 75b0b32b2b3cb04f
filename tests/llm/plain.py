"""Plain readings of the corpus jobs' rules, a document at a time, to compare results with."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def token_rows(docs, tokenizer, end):
    rows, start = {}, 0
    for key, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        rows[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


def without_repeats(docs, window):
    seen, rows = {}, {}
    for key, text in sorted(docs):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[k : k + window]), (key, k)) != (key, k):
                gone.update(range(k, k + window))
        rows[key] = (len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone)))
    return rows


def passages(docs, items, window):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    known = defaultdict(set)
    for item, text in items:
        words = cut(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1) if words else ():
            known[tuple(words[k : k + size])].add(str(item))
    sizes, rows = {len(w) for w in known}, {}
    for key, text in docs:
        words, hit, found = cut(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if which := known.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= which
        rows[key] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    return rows


def near_copies(docs, size=3, distance=2):
    prints = {}
    for key, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= distance]
    root = components(prints, links)
    return {k: (f"{p:016x}", root[k]) for k, p in prints.items()}


def vector_links(rows, similarity=0.93):
    ok = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and len(vector) and not any(x is None for x in vector):
            v = np.array(vector, float)
            if np.isfinite(v).all() and v.any():
                ok[key] = (label, v / np.linalg.norm(v))
    links = [(a, b) for a, b in combinations(ok, 2) if ok[a][0] == ok[b][0] and len(ok[a][1]) == len(ok[b][1]) and ok[a][1] @ ok[b][1] >= similarity]
    root = components([r[0] for r in rows], links)
    return {r[0]: (sum(r[0] in x for x in links), root[r[0]]) for r in rows}


def private(text):
    text, out = text or "", []
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    )
    for rank, (kind, pattern, valid) in enumerate(rules):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]
    spans = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(out))
    return (*(sum(x[3] == kind for x in out) for kind, _, _ in rules), digest(spans), spans)


def url_verdict(url):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (f".{host}".endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    best = max(fits, key=len, default=None)
    return host, path, best, rules.get(best)


def spelling_groups(counts, ratio=5):
    """Near words by the patterns that one free letter leaves."""
    patterns = defaultdict(set)
    for word in counts:
        for k in range(len(word) + 1):
            patterns[word[:k], word[k:]].add(word)  # a letter inserted here
            patterns[word[:k], word[k + 1 :]].add(word)  # a letter deleted or replaced here
    near = defaultdict(set)
    for group in patterns.values():
        for word in group:
            near[word] |= group - {word}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def resampled(docs, targets, buckets=10_000):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def features(text):
        words = cut(text)
        return len(words), [zlib.crc32(x.encode()) % buckets for x in [*words, *map(" ".join, zip(words, words[1:]))]]

    source, target = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in targets:
        target.update(features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (target.total() + buckets))))
    rows, order = {}, []
    for key, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(digest(f"7:{key}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[key] = (len(found), weight, score)
        if n >= 20:
            order.append((-score, key))
    rank = {key: k for k, (_, key) in enumerate(sorted(order)[: len(order) * 25 // 100], 1)}
    return {key: (*row, rank.get(key)) for key, row in rows.items()}


def archived(pages):
    """By page: payload bytes and digest, kind of record, and the page it refers to."""
    first = {}
    for key, _, html in pages:
        first[html or ""] = max(key, first.get(html or "", key))
    out = {}
    for key, _, html in pages:
        data, original = (html or "").encode(), first[html or ""]
        digest32 = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[key] = (len(data), digest32, "response" if original == key else "revisit", None if original == key else original)
    return out
