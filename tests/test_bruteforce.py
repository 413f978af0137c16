"""Queries without reference SQL, checked against plain-Python versions on small tables."""

import json
from collections import Counter, defaultdict

import pytest

from cpelens.plans import queries as Q

MODIFIED = "nvdcve-1.1-modified.json"


def spec_split(name):
    """Split on unescaped ':'; a backslash keeps the next character in the token."""
    out, cur, i = [], "", 0
    while i < len(name):
        ch = name[i]
        if ch == "\\" and i + 1 < len(name):
            cur += name[i : i + 2]
            i += 2
            continue
        if ch == ":":
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    out.append(cur)
    return out


def walk(text):
    """(matches, nodes) reached by the tree walk; nodes are (root, depth, node)."""
    roots = json.loads(text)
    if not isinstance(roots, list):
        return [], []
    nodes, matches, stack = [], [], [(i, 1, n) for i, n in enumerate(roots)]
    while stack:
        r, d, n = stack.pop()
        nodes.append((r, d, n))
        kids = n.get("children") if isinstance(n, dict) else None
        if isinstance(kids, list) and kids:
            stack.extend((r, d + 1, c) for c in kids)
        else:
            cm = n.get("cpe_match") if isinstance(n, dict) else None
            for m in cm if isinstance(cm, list) else []:
                matches.append((r, m))
    return matches, nodes


def uri_ok(m):
    return isinstance(m, dict) and isinstance(m.get("cpe23Uri"), str)


@pytest.fixture(scope="module")
def items(spark, sf_small):
    return [r.asDict() for r in Q._items(spark, sf_small).collect()]


@pytest.fixture(scope="module")
def dictionary(spark, sf_small):
    return [r.asDict(recursive=True) for r in Q._dictionary(spark, sf_small).collect()]


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        key = tuple((k, json.dumps(v, default=str)) for k, v in sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def latest(items):
    best = {}
    for r in items:
        k = (r["last_modified"], r["ingested_at"])
        if r["cve_id"] not in best or k > (best[r["cve_id"]]["last_modified"], best[r["cve_id"]]["ingested_at"]):
            best[r["cve_id"]] = r
    return best


def feed_uris(items):
    out = []
    for r in distinct([i for i in items if i["feed_name"] != MODIFIED]):
        if r["nodes_json"] is None:
            continue
        matches, _ = walk(r["nodes_json"])
        if all(uri_ok(m) for _, m in matches):
            out.extend((r, m["cpe23Uri"]) for _, m in matches)
    return out


def test_spec_splits(spark, sf_small, items, dictionary):
    exp = Counter()
    for d in dictionary:
        for a in d["cpe23_attrs"] or []:
            t = spec_split(a["value"]) if a["value"] is not None else []
            if len(t) == 13:
                exp[tuple(t[2:10] + [t[10], t[11], t[12]])] += 1
    got = Counter(tuple(r) for r in Q.dict_names_spec(spark, sf_small).collect())
    assert got == exp
    exp = Counter()
    for _, u in feed_uris(items):
        t = spec_split(u)
        if len(t) == 13:
            exp[tuple(t[2:13])] += 1
    assert Counter(tuple(r) for r in Q.cve_names_spec(spark, sf_small).collect()) == exp


def test_escape_affected_names(spark, sf_small, items, dictionary):
    names = {("dict", a["value"]) for d in dictionary for a in d["cpe23_attrs"] or [] if a["value"] is not None}
    names |= {("cve", u) for _, u in feed_uris(items)}
    def get(t, i):
        return t[i] if i < len(t) else None

    exp = set()
    for src, n in names:
        p, s = n.split(":"), spec_split(n)
        if len(p) != len(s) or get(p, 3) != get(s, 3) or get(p, 4) != get(s, 4):
            exp.add((src, n, len(p), len(s), get(p, 3), get(p, 4), get(s, 3), get(s, 4)))
    assert {tuple(r) for r in Q.escape_affected_names(spark, sf_small).collect()} == exp


def test_product_components(spark, sf_small, items):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_cve = defaultdict(set)
    for r in latest(items).values():
        if r["nodes_json"] is None:
            continue
        matches, _ = walk(r["nodes_json"])
        if not all(uri_ok(m) for _, m in matches):
            continue
        for _, m in matches:
            t = m["cpe23Uri"].split(":")
            if len(t) >= 13:
                by_cve[r["cve_id"]].add((t[2], t[3], t[4]))
    for triples in by_cve.values():
        first, *rest = sorted(triples)
        find(first)
        for t in rest:
            parent[find(t)] = find(first)
    groups = defaultdict(list)
    for t in list(parent):
        groups[find(t)].append(t)
    exp = {}
    for members in groups.values():
        label = ":".join(min(members, key=lambda t: tuple(s.encode() for s in t)))
        for t in members:
            exp[t] = (label, len(members))
    got = {(r["part"], r["vendor"], r["product"]): (r["component"], r["size"]) for r in Q.product_components(spark, sf_small).collect()}
    assert got == exp


def test_deprecation_chains(spark, sf_small, dictionary):
    def name(d):
        for a in d["cpe23_attrs"] or []:
            if a["name"] == "name":
                return a["value"]
        return None

    current = {name(d) for d in dictionary if d["deprecated"] is not True and name(d) is not None}
    links = defaultdict(set)
    starts = set()
    for d in dictionary:
        if d["deprecated"] is True and name(d) is not None:
            starts.add(name(d))
            links[name(d)] |= set(x for x in d["deprecated_by"] or [] if x is not None)
    exp = {}
    for s in starts:
        dist, frontier = {}, [(x, 1) for x in links[s]]
        while frontier:
            nxt = []
            for node, h in frontier:
                if node in dist:
                    continue
                dist[node] = h
                if node not in current:
                    nxt.extend((y, h + 1) for y in links.get(node, ()) if y not in dist)
            frontier = nxt
        resolved = sorted((n for n in dist if n in current), key=lambda x: x.encode())
        exp[s] = (resolved, max(dist[n] for n in resolved) if resolved else None)
    got = {r["name"]: (list(r["resolved"]), r["hops"]) for r in Q.deprecation_chains(spark, sf_small).collect()}
    assert got == exp


def test_feed_item_changes(spark, sf_small, items):
    versions = defaultdict(dict)
    for r in items:
        cur = versions[r["cve_id"]].get(r["last_modified"])
        if cur is None or r["ingested_at"] > cur["ingested_at"]:
            versions[r["cve_id"]][r["last_modified"]] = r
    exp = set()
    for cve, by_time in versions.items():
        prev = None
        for ts in sorted(by_time):
            r = by_time[ts]
            names = set()
            if r["nodes_json"] is not None:
                matches, _ = walk(r["nodes_json"])
                if all(uri_ok(m) for _, m in matches):
                    names = {m["cpe23Uri"] for _, m in matches}
            if prev is not None:
                exp |= {(cve, ts, n, "added") for n in names - prev} | {(cve, ts, n, "removed") for n in prev - names}
            prev = names
    assert {tuple(r) for r in Q.feed_item_changes(spark, sf_small).collect()} == exp


def test_feed_gaps(spark, sf_small, items):
    exp = Counter()
    rows = distinct([i for i in items if i["feed_name"] != MODIFIED])
    for r in rows:
        f = r["feed_name"]
        if r["nodes_json"] is None:
            exp[(f, "item_without_nodes")] += 1
            continue
        matches, nodes = walk(r["nodes_json"])
        for _, _, n in nodes:
            kids = n.get("children") if isinstance(n, dict) else None
            if not isinstance(kids, list):
                exp[(f, "children_not_array")] += 1
            if not (isinstance(kids, list) and kids):
                cm = n.get("cpe_match") if isinstance(n, dict) else None
                if not isinstance(cm, list):
                    exp[(f, "cpe_match_not_array")] += 1
        exp[(f, "match_without_uri")] += sum(1 for _, m in matches if not uri_ok(m))
        roots = {rp for rp, depth, _ in nodes if depth == 1}
        good_roots = {rp for rp, m in matches if uri_ok(m)}
        exp[(f, "root_without_names")] += len(roots - good_roots)
    got = {(r["feed_name"], r["kind"]): r["count"] for r in Q.feed_gaps(spark, sf_small).collect()}
    assert got == {k: v for k, v in exp.items() if v > 0}


def test_mention_quantiles_within_rank_bound(spark, sf_small):
    per = defaultdict(list)
    for r in Q.cve_product_mentions(spark, sf_small).collect():
        per[r["part"]].append(r["mentions"])
    for r in Q.approx_mention_quantiles(spark, sf_small).collect():
        counts = sorted(per[r["part"]])
        n = len(counts)
        for q, v in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            lo = sum(1 for c in counts if c < v)
            hi = sum(1 for c in counts if c <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
