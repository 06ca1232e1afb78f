"""Simple, slow versions of the conversation operators for small tables."""

from __future__ import annotations

import hashlib
import re
from functools import cache


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows):
    """Conversations as lists of (turn, role, text), from rows (conv_id, turn, role, text)."""
    found = {}
    for conversation, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conversation, []).append((turn, role or "", text or ""))
    return found


def trie(conversations):
    """The nodes (conv_id, depth, parent, members, children, leaves, saved bytes, digest of ends) of {id: [(role, text)]}."""
    members = {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def subtree(node):
        below = [subtree(child) for child in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below)

    ends = {node: sorted(c for c in found if len(conversations[c]) == len(node)) for node, found in members.items()}
    return {
        (min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children.get(node, [])), *subtree(node), digest(",".join(map(str, ends[node]))))
        for node, found in members.items()
    }


def cheapest(turns):
    """(cost, letters, repaired turns) over all sequences of edits; turns are (role, text, fault)."""
    opening, sound = re.compile("s?(ua)*u?"), re.compile("(s?(ua)+)?")

    @cache
    def best(at, roles, inserted):
        options = []
        if at == len(turns) and sound.fullmatch(roles):
            options.append((0, "", ()))

        def add(cost, letter, role, kept, following, more):
            if letter != "D" and not opening.fullmatch(roles + role[:1]):
                return
            after = roles if letter == "D" else roles + role[:1]
            if "a" in after:  # earlier pairs don't matter
                after = "ua" if after.endswith("a") else "uau"
            rest = best(following, after, more)
            if rest:
                options.append((cost + rest[0], letter + rest[1], kept + rest[2]))
        if inserted < 2:
            for role in ("user", "assistant"):
                add(2, "I", role, ((role, ""),), at, inserted + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            add(3, "D", "", (), at + 1, 0)
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role:
                    add(cut, "K", role, ((role, text),), at + 1, 0)
                for new in ("user", "assistant"):
                    add(2 + cut, "R", new, ((new, text),), at + 1, 0)
        return min(options) if options else None

    return best(0, "", 0)


def report(turns):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and repaired turns of one conversation [(turn, role, text)]."""
    judged, seen = [], set()
    for _, role, text in turns:
        letters = re.sub("[\x20\x09-\x0d]", "", text)
        judged.append((role, text, "blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None))
        seen.add((role, text))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, _, fault in judged]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest(tuple(judged)))
