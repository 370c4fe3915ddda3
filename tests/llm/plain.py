"""Plain Python statements of what the text operations return, for small inputs."""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import string
from collections import defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANKS = " \t\n\v\f\r"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def near_duplicates(docs, size=5, percent=80):
    """(doc_id, n_shingles, component_id) of (doc_id, text) rows."""
    sets = []
    for doc, text in docs:
        words = SPACED.findall((text or "").translate(LOWER))
        grams = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.append((doc, grams))
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(set)
    for n, (_, grams) in enumerate(sets):
        near = set().union(*(holders[g] for g in grams)) if grams else set()
        for m in near:
            both = len(grams & sets[m][1])
            if 100 * both >= percent * (len(grams) + len(sets[m][1]) - both):
                parent[root(n)] = root(m)
        for gram in grams:
            holders[gram].add(n)
    heads = defaultdict(list)
    for n, (doc, _) in enumerate(sets):
        heads[root(n)].append(doc)
    return [(doc, len(grams), min(heads[root(n)])) for n, (doc, grams) in enumerate(sets)]


def without_repeated_passages(docs, size=13):
    """(doc_id, n_words, n_removed, kept) of (doc_id, text) rows."""
    words = [(doc, SPACED.findall(text or "")) for doc, text in docs]
    first = {}
    for doc, own in words:
        for i in range(len(own) - size + 1):
            key = tuple(own[i:i + size])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, own in words:
        covered = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i:i + size])] < doc:
                covered.update(range(i, i + size))
        kept = " ".join(word for i, word in enumerate(own) if i not in covered)
        out.append((doc, len(own), len(covered), kept))
    return out


def contamination(docs, items, size=13):
    """(doc_id, n_words, n_hit, items) of (doc_id, text) and (item_id, text) rows."""
    held = defaultdict(set)
    for item, text in items:
        words = LETTERED.findall((text or "").translate(LOWER))
        if words:
            for i in range(max(1, len(words) - size + 1)):
                held[tuple(words[i:i + size])].add(item)
    lengths = {len(window) for window in held}
    out = []
    for doc, text in docs:
        words = LETTERED.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                ids = held.get(tuple(words[i:i + length]))
                if ids:
                    found |= ids
                    hit.update(range(i, i + length))
        out.append((doc, len(words), len(hit), sorted(found, key=str)))
    return out


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def cheapest(rows):
    """Cost, edits and kept lines of the cheapest repair of (role, text, fault) turns.

    Dijkstra over (cost, audit), so the first way to the end is the cheapest and least.
    """
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, initials, kept = heapq.heappop(heap)
        last = initials[-1:]
        if (at, last, not initials) in done:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        done.add((at, last, not initials))
        follows = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[follows]
        heapq.heappush(heap, (cost + 3, audit + "I", at, initials + follows, (*kept, name + ":")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, initials, kept))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, initials + follows, (*kept, f"{name}:{text}")))
                if role[:1] == follows or (role[:1] == "s" and not initials):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, initials + role[0], (*kept, f"{role}:{text}")))


def repair_report(conv, rows):
    """The faults of one conversation's (turn, role, text) rows and their cheapest repair."""
    rows = sorted(((turn, *[" " if value is None else value for value in said]) for turn, *said in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, judged = set(), []
    for _, role, text in rows:
        fault = ("blank" if not text.strip(BLANKS) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(BLANKS)[-1] not in ".!?" else None)
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, kept = cheapest(judged)
    return (conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[sum(fault == kind for _, _, fault in judged) for kind in ("blank", "duplicate", "truncated")],
            sum(one[0][:1] + other[0][:1] not in ("su", "ua", "au") for one, other in zip(judged, judged[1:])),
            cost, audit, sha256("\n".join(kept)))
