"""Plain single-document versions of the corpus operators, for comparison in the tests."""

import hashlib
import re
from collections import Counter, defaultdict

WHITE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def line_dedup(rows):
    holders = defaultdict(set)
    split = {}
    for i, t in rows:
        split[i] = (t or "").split("\n")
        for line in split[i]:
            holders[line.strip(WHITE).translate(LOWER)].add(i)
    out = {}
    for i, lines in split.items():
        kept = [x for x in lines if len(k := x.strip(WHITE).translate(LOWER)) < 10 or len(holders[k]) < 2 or min(holders[k]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text):
    spans = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 8 <= len(digits) <= 15):
                continue
            spans.append((kind, m.start(), m.end()))
    n = Counter(k for k, _, _ in spans)
    return (*(n[k] for k in KINDS), sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def shingles(text, size=3):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def similar_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders = defaultdict(list)
    links = set()
    for i, s in sets.items():
        shared = Counter(j for g in s for j in holders[g])
        links |= {(j, i) for j, n in shared.items() if 100 * n >= 90 * (len(s) + len(sets[j]) - n)}
        for g in s:
            holders[g].append(i)
    comp = components(sets, links)
    return {i: (len(s), comp[i]) for i, s in sets.items()}


def repeated_bytes(rows, size=200):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k:k + size] for d in data.values() for k in range(len(d) - size + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - size + 1):
            if seen[d[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def benchmark_leaks(rows, items, size=5, limit=0.8):
    """(document, item) where some window as long as the item has nearly the same weighted shingles."""
    def shingles(words, n):
        return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]

    found = set()
    for item, wanted in items:
        wanted = WORD.findall((wanted or "").translate(LOWER))
        n = min(size, len(wanted))
        if not n:
            continue
        goal = Counter(shingles(wanted, n))
        for i, text in rows:
            own = shingles(WORD.findall((text or "").translate(LOWER)), n)
            span = sum(goal.values())
            for at in range(max(len(own) - span, 0) + 1):
                window = Counter(own[at:at + span])
                if window and sum((window & goal).values()) >= limit * sum((window | goal).values()):
                    found.add((i, item))
                    break
    return found
