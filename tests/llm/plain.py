"""Plain Python versions of the text operators' results, written for clarity, to compare with."""

import hashlib
import re
import zlib
from base64 import b32encode
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text, size=5):
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(docs, percent=80):
    """docs: (doc_id, text); doc_id -> (number of shingles, smallest doc_id reachable over links)."""
    sets = [(i, shingles(t)) for i, t in docs]
    root = {i: i for i, _ in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    owners = {}
    for k, (_, s) in enumerate(sets):
        for x in s:
            owners.setdefault(x, []).append(k)
    seen = set()
    for ks in owners.values():
        for pair in combinations(ks, 2):
            if pair in seen:
                continue
            seen.add(pair)
            (i, a), (j, b) = sets[pair[0]], sets[pair[1]]
            if 100 * len(a & b) >= percent * len(a | b):
                i, j = sorted((top(i), top(j)))
                root[j] = i
    return {i: (len(s), top(i)) for i, s in sets}


def personal_data(text):
    """(start, kind, end) of each protected value; kinds in the order email, ip, card, phone."""
    text = text or ""
    digits = lambda t: re.sub("[^0-9]", "", t)

    def luhn(number):
        total = 0
        for k, d in enumerate(reversed(digits(number))):
            d = int(d) * (1 + k % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(t)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    )
    return sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0]))


def revealing_words(texts, near=2000, least=3, share=0.5):
    """(value, word) pairs for which the word, found near the value, gives it away; texts without repeats."""
    words = [[(m.start(), m[0].lower()) for m in re.finditer(r"[^\W\d_]+", t)] for t in texts]
    values = [[(a, b, t[a:b].lower()) for a, _, b in personal_data(t)] for t in texts]
    contexts, both, holders = {}, {}, {}
    for t, ws, vs in zip(texts, words, values):
        free = [(at, w) for at, w in ws if not any(a <= at < b for a, b, _ in vs)]
        for w in {w for _, w in ws}:
            holders[w] = holders.get(w, 0) + 1
        for value in {v for _, _, v in vs}:
            contexts[value] = contexts.get(value, 0) + 1
            for w in {w for at, w in free for a, _, v in vs if v == value and abs(at // near - a // near) <= 1}:
                both[value, w] = both.get((value, w), 0) + 1
    n = len(texts)
    gives = lambda v, w, k: n * k / contexts[v] / holders[w]
    return {(v, w) for (v, w), k in both.items() if k >= least and gives(v, w, k) > 1 and gives(v, w, k) >= (n / contexts[v]) ** share}


def personal_data_row(text):
    """Counts by kind, and the digest of all spans."""
    spans = personal_data(text)
    names = ("email", "ip", "card", "phone")
    joined = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
    return (*(sum(k == n for _, k, _ in spans) for n in range(4)), hashlib.sha256(joined.encode()).hexdigest())


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    places = {}
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    inside = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), n < 10 or 100 * len(inside) > 20 * n


def host_and_path(url):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    return lower(host), re.match("[^?#]*", rest[len(host) :])[0]


def url_verdict(url, rules):
    """host, path, the longest fitting rule and its verdict."""
    host, path = host_and_path(url)
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def archived(pages):
    """pages: (page_id, html); page_id -> (bytes, digest, type, page referred to)."""
    payloads = {i: (t or "").encode() for i, t in pages}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    digest = lambda p: b32encode(hashlib.sha1(p).digest()).decode()
    return {i: (len(p), digest(p), "response" if first[p] == i else "revisit", None if first[p] == i else first[p]) for i, p in payloads.items()}


def packed_pieces(ids, rows):
    """Check one document's pieces against its ids, without a gap or an overlap."""
    at = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        piece = ids[row["start"] : row["start"] + row["length"]]
        assert row["start"] == at and row["doc_tokens"] == len(ids)
        assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        at += row["length"]
    assert at == len(ids)
