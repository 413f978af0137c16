"""The corpus operators against plain versions of what they compute, on small made-up tables with odd rows."""

import base64
import bz2
import gzip
import json
import lzma
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cpelens.llm import attribution, licences, mixing, nearest, packing, pages, personal, quality, queries, secrets, simhash
from cpelens.llm.spans import Span, summary
from cpelens.llm.vocabulary import Vocabulary, default_path

WORDS = "the of and to in river stone light cloud garden winter paper music window table green silver quiet morning".split()


def made_up(n, seed=0):
    """Made-up prose for the tests."""
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=draw.randint(25, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, copies, near copies, nulls, repeated rows and a column that clashes with results."""
    texts = made_up(60)
    texts += [texts[0], texts[0], texts[1] + " end", None, "", "  \n\t ", "word", "x" * 5000, "a\nb\n" * 300, " ".join(texts[:40])]
    rows = [(k, t, f"s{k % 4}" if k % 7 else None, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, 1)], "doc_id long, text string, source string, fingerprint int").cache()


def test_quality_counts(docs):
    for row in quality.judge(docs, keep=("doc_id", "text")).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (row["n_words"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_good_documents_keep_their_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality.judge(docs).where("kept").count() > 50


def test_page_layout():
    html = "<title>t</title><p>One<p>Two <b>bold</b><div style='display:none'>no</div><ol><li>a<li>b</ol><table><tr><th>Name<th>N<tr><td>long name<td>1</table>x &amp; y"
    assert pages.visible_text(html) == "One\n\nTwo bold\n\n1. a\n2. b\n\nName       N\nlong name  1\n\nx & y"
    assert pages.visible_text(None) == pages.visible_text("<p><br>") == ""
    assert pages.visible_text("<div>" * 3000 + "deep") == "deep"


def test_pages_without_head_end():
    for start in ("<html><head><title>t</title>", "<head><meta charset=utf-8>\n<style>p {}</style>", "<head></head>", "<head><script>x</script><body>"):
        assert pages.visible_text(f"{start}<p>Hello") == pages.visible_text(f"{start} Hello") == "Hello"
    assert pages.visible_text("<head><title>t</title> <link rel=x></head>") == ""


def test_hidden_text_stays_hidden():
    """By tag, attribute, style or style sheet, at any depth; a visible part of an invisible element shows."""
    body = "<script>var x=1</script>a<p hidden>no</p><style>p {}</style><ul><li>b</ul>c<i style='display:none'>no <b>no</b></i>"
    for depth in (0, 140, 149, 150, 160, 4000):
        assert re.sub("\n+", " ", pages.visible_text("<div>" * depth + body)) == "a - b c"
    assert pages.visible_text("<div style='visibility: hidden'>no<img alt=no><p>no <b style='visibility:visible'>yes</b></div>x") == "yes\n\nx"
    sheet = "<style>/* .d{display:none} */ @media print{.d{display:none}} .a, #b{color:red;display:none} nav{visibility:hidden} .c p{display:none}</style>"
    assert pages.visible_text(f"{sheet}<p class='x a'>no<p id=b>no<nav>no</nav><div class=c><p>yes</div><p class=d>too") == "yes\n\ntoo"


def test_deep_text_keeps_its_order():
    parts = [f"<b>{k} " for k in range(300)]
    assert pages.visible_text("".join(parts) + "".join(f"</b>{k} " for k in reversed(range(300)))) == " ".join(map(str, [*range(300), *reversed(range(300))]))


def test_spanning_cells():
    table = "<table><tr><td rowspan=2>tall<td>a<td>b<tr><td>c<td>d<tr><td colspan=2>wide cell<td>e<tr><td colspan=900>all<tr><td>x<td rowspan=0>y<td>z</table>"
    assert pages.visible_text(table) == "tall  a    b\n      c    d\nwide cell  e\nall\nx     y    z"


def test_text_between_table_cells():
    assert pages.visible_text("<table>one <b>two</b><caption>Cap</caption><tr>three<td>a<td>b<tr><form><td>c</form><td>d</table>e") == "one twothree\n\nCap\na  b\nc  d\n\ne"
    assert pages.visible_text("<table><tbody><tr><td>a</tbody><td>b<td>c<tr><div>x</div><td>d</table>") == "x\n\na\nb  c\nd"


@pytest.mark.parametrize("distance", [2, 3])
def test_near_duplicate_groups(docs, distance):
    found = simhash.near_duplicates(docs, distance=distance).collect()
    marks = defaultdict(list)
    for row in found:
        marks[int(row["fingerprint"], 16)].append(row["doc_id"])
    groups = {m: {m} for m in marks}
    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= distance and groups[a] is not groups[b]:
                joined = groups[a] | groups[b]
                groups.update(dict.fromkeys(joined, joined))
    first = lambda mark: min((d for m in groups[mark] for d in marks[m] if d is not None), default=None)
    assert len(found) == docs.count()
    assert all(row["component_id"] == first(int(row["fingerprint"], 16)) for row in found)


def test_large_group_of_near_copies(spark):
    draw = np.random.default_rng(0)
    flips = {0} | {int(1 << a | 1 << b) for a, b in draw.integers(0, 60, (400, 2))}
    marks = spark.createDataFrame([(f,) for f in flips], "fingerprint long")
    links = {frozenset(r) for r in simhash.links(marks, 2).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in map(tuple, links))
    assert {m for link in links for m in link} == flips


def test_fingerprint_bits():
    import xxhash

    text = "The cat  sat\non THE mat"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("the cat sat", "cat sat on", "sat on the", "on the mat")]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_packing_is_lossless_and_dense(docs):
    plain = Tokenizer.from_file(default_path())
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").distinct()).collect()
    ids = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] == len(ids[p["doc_id"]]) // 4
        ids[p["doc_id"]] += p["ids"]
    for doc_id, text in docs.where("doc_id IS NOT NULL").distinct().select("doc_id", "text").collect():
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    held = defaultdict(list)
    for p in pieces:
        held[p["sequence_id"]].append((p["offset"], p["length"], p["context"]))
    for parts in held.values():
        at = 0
        for offset, length, context in sorted(parts):
            assert offset == at
            at += length
        assert at <= context
    assert sum(sum(p[1] for p in parts) < parts[0][2] for parts in held.values()) <= docs.distinct().rdd.getNumPartitions()


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    base = draw.standard_normal((1500, 24)).astype(np.float32)
    base[100:700] = base[5]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0]), (None, [1.0] * 24), (9005, [None] * 24)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(base)] + odd, "vec_id long, embedding array<float>")
    rows = nearest.nearest(table, table.where("vec_id % 50 = 0")).collect()
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 1500, 50):
        far = np.sqrt(((base.astype(float) - base[q].astype(float)) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        hits += len(set(best.tolist()) & {v for v, _ in got[q]})
        assert all(score == pytest.approx(far[v]) for v, score in got[q]) and len(got[q]) == 10
    assert hits >= 0.9 * 300
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_crowded_queries_are_dealt_to_many_tasks(spark, monkeypatch):
    """Nearly all queries and vectors lie around one centre; no task may get more than its share of either."""
    draw = np.random.default_rng(4)
    base = np.concatenate([0.01 * draw.standard_normal((900, 16)) + 5, draw.standard_normal((300, 16))]).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(base)], "vec_id long, embedding array<float>")
    wanted = {tuple(r) for r in nearest.nearest(table, table.where("vec_id < 600")).select("query_id", "rank", "vec_id").collect()}
    monkeypatch.setattr(nearest, "BLOCK", 64)
    got = {tuple(r) for r in nearest.nearest(table, table.where("vec_id < 600")).select("query_id", "rank", "vec_id").collect()}
    assert len(got) == 6000 and len(got & wanted) >= 5700


def test_personal_data_patterns():
    """The addresses and numbers are made up for the test."""
    text = "a.b@mail.example.com, 10.0.0.1 and 10.0.0.999; 4539 1488 0343 6467, +1 (555) 010-9999 x@y"
    found, failed = personal.matches(text)
    assert {(s.kind, text[s.start : s.end]) for s in found} == {("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")}
    assert ("ip", "10.0.0.999") in {(s.kind, text[s.start : s.end]) for s in failed}
    assert personal.matches("1" * 200_000)[0] == []


def digits_in(value):
    return re.sub("[^0-9]", "", value)


def luhn(value):
    total = 0
    for k, digit in enumerate(reversed(digits_in(value))):
        total += int(digit) if k % 2 == 0 else int(digit) * 2 - 9 * (int(digit) > 4)
    return total % 10 == 0


ASSIGNED = r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: Kind, pattern, and the check that a match must pass.
PERSONAL = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    ("ip", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    ("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits_in(m[0])) <= 19 and luhn(m[0])),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits_in(m[0])) <= 15),
]
SECRET = [
    ("assign", re.compile(ASSIGNED, re.IGNORECASE | re.ASCII), lambda m: len(m[1]) >= 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
]
#: Made-up fragments of addresses, numbers and credentials; joined at random they give matches, near misses and overlaps.
FRAGMENTS = {
    "personal": "a b.c % + - @ @ . .. example x-y 1 12 255 256 007 10.0.0.1 . ( ) +1 +49 4539148803436467 4539-1488 0343 6467 555 0199 \u0663 \xe9 \n".split(" ") + [" ", "  "],
    "secret": "password PassWd secret token api_key apikey API__KEY ' \" : = == hunter2 hunter2hunter2 a/b+c_d. AKIA AKIAABCDEFGH 12345678 0123456789abcdef deadbeefdeadbeef F \u017f \u212a \xe9 \n".split(" ") + [" ", "  "],
}


@pytest.mark.parametrize("name, rules, kinds", [("personal", PERSONAL, personal.KINDS), ("secret", SECRET, secrets.KINDS)])
def test_base_matches_and_their_digest(spark, name, rules, kinds):
    draw = random.Random(11)
    texts = [None, ""] + ["".join(draw.choices(FRAGMENTS[name], k=draw.randint(1, 40))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.find(docs, None) if name == "personal" else secrets.scan(docs)
    rows = found.select("doc_id", *summary(F.col("spans"), kinds)).collect()
    assert len(rows) == len(texts)
    seen = Counter()
    for row in rows:
        plain = [(m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(rules) for m in pattern.finditer(texts[row["doc_id"]] or "") if good(m)]
        written = ",".join(f"{rules[k][0]}:{start}:{end}" for start, k, end in sorted(plain))
        assert row["base_sha256"] == sha256(written.encode()).hexdigest(), (texts[row["doc_id"]], written, row["spans"])
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(rules[k][0] == kind for _, k, _ in plain) for kind in kinds]
        assert set(written.split(",")) <= {"", *row["spans"].split(",")}
        seen.update(rules[k][0] for _, k, _ in plain)
    assert all(seen[kind] > 20 for kind in kinds), seen


def test_tagger_on_held_out_texts(spark):
    """Made-up addresses among words and years; the tagger must find them in texts it has not seen."""
    draw = random.Random(1)

    def text():
        name = "".join(draw.choices("abcdefghij", k=6))
        before, after = " ".join(draw.choices(WORDS, k=8)), " ".join(draw.choices(WORDS, k=8))
        value = f"{name}.{draw.randint(1, 99)}@mail.example.com"
        return f"{before} {value} {after} {draw.randint(1900, 2020)}", (len(before) + 1, len(before) + 1 + len(value))

    seen = [text() for _ in range(300)]
    rows = spark.createDataFrame([(t, [("email", s, e, True)]) for t, (s, e) in seen], "text string, spans array<struct<kind:string,start:long,end:long,base:boolean>>")
    model = personal.train(rows, steps=150)
    held_out = [text() for _ in range(60)]
    tagged = personal._tagged([t for t, _ in held_out], model)
    right = sum([(s.start, s.end) for _, s in personal.reconcile(spans)] == [span] for spans, (_, span) in zip(tagged, held_out, strict=True))
    assert right >= 54


def test_national_phone_numbers_are_redacted(spark):
    """Made-up numbers: the tagger learns from those with a country code and must find others without one."""
    draw = random.Random(2)
    forms = ("({}) {}-{}", "{}-{}-{}")

    def text(form, code=""):
        before, after = " ".join(draw.choices(WORDS, k=8)), " ".join(draw.choices(WORDS, k=8))
        value = code + form.format(draw.randint(200, 999), draw.randint(100, 999), draw.randint(1000, 9999))
        return f"{before} {value} {after} {draw.randint(1900, 2020)}", value

    seen = spark.createDataFrame([(text(forms[k % 2], "+1 ")[0],) for k in range(400)], "text string")
    model = personal.train(personal.label(seen))
    held_out = [text(forms[k % 2]) for k in range(60)]
    found = personal.spans_of([t for t, _ in held_out], model)
    right = [[(s.kind, t[s.start : s.end]) for s in spans] == [("phone", value)] for (t, value), spans in zip(held_out, found, strict=True)]
    assert sum(right) >= 54
    clean = personal.redact(spark.createDataFrame([(t,) for t, _ in held_out], "text string"), model).collect()
    assert [r["text"] for r, good in zip(clean, right, strict=True) if good] == [t.replace(value, "[PHONE]") for (t, value), good in zip(held_out, right, strict=True) if good]


def test_addresses_in_words_are_found_in_whole_tables(spark):
    """Made-up addresses: the tagger learns from plain ones, and must find others that are spelled out, and no other words."""
    draw = random.Random(6)

    def text(form):
        before, after = " ".join(draw.choices(WORDS, k=8)), " ".join(draw.choices(WORDS, k=8))
        name, host = ("".join(draw.choices("abcdefghijklmnop", k=draw.randint(4, 8))) for _ in range(2))
        value = form.format(name, host)
        return f"{before} {value} {after}", len(before) + 1, len(before) + 1 + len(value)

    seen = spark.createDataFrame([(text("{}@{}.example")[0],) for _ in range(300)] + [(f"{' '.join(draw.choices(WORDS, k=20))} {k}",) for k in range(100)], "text string")
    held_out = [text(("{} at {} dot example", "{} [at] {} [dot] example")[k % 2]) for k in range(60)]
    clean = ["we met at noon and the dot on the map was red", "look at this dot here"] + made_up(40, seed=9)
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([t for t, _, _ in held_out] + clean)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal.find(docs, personal.train(personal.label(seen))).collect()}
    assert sum(found[k] == [("email", start, end)] for k, (_, start, end) in enumerate(held_out)) >= 54
    assert not any(found[k] for k in range(61, docs.count()))


def test_overlapping_windows_are_reconciled():
    whole, cut, other = Span("email", 10, 40, False), Span("email", 10, 25, False), Span("phone", 41, 50, False)
    assert [s for _, s in personal.reconcile([(0.5, cut), (0.9, whole), (0.9, other), (0.9, whole)])] == [whole, other]


def test_redaction_keeps_rows_and_columns(spark, docs):
    marked = docs.withColumn("text", F.when(F.col("doc_id") == 1, "mail a@b.example now").otherwise(F.col("text")))
    clean = personal.redact(marked, None)
    assert clean.schema == marked.schema and clean.count() == marked.count()
    assert clean.where("doc_id = 1").head()["text"] == "mail [EMAIL] now"


def test_licence_digests(spark):
    text = dict(licences.KNOWN)["ISC"]
    texts = [(1, "Copyright (c) 2020 Some Body\n" + text.upper().replace(",", "")), (2, "x\nlicensed under the APACHE licence version 2.0\ny"), (3, None), (4, "license")]
    found = licences.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["licence"]) for r in found} == {(1, 0, "ISC"), (2, 0, None), (2, 2, "Apache-2.0"), (3, 0, None), (4, 0, None)}


def test_full_licence_texts(spark):
    """Each known text under a made-up copyright line, and on one line of a larger document."""
    bodies = {name: (files("cpelens.llm") / "licence_texts" / f"{name}.txt").read_text() for name in licences.TITLES}
    texts = [(name, 0, f"Copyright (c) 2020 Some Body\n\n{body}") for name, body in bodies.items()]
    texts += [(name, 2, f"x\n{' '.join(body.split())}\ny") for name, body in bodies.items()]
    texts += [("MIT", 0, f"The MIT License (MIT)\n\nCopyright (c) 2020 Some Body\n\n{bodies['MIT']}")]
    texts += [("BSD-3-Clause", 0, f"BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n\n{bodies['BSD-3-Clause']}")]
    texts += [("Apache-2.0", 0, bodies["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some Body"))]
    texts += [("Apache-2.0", 0, bodies["Apache-2.0"].partition("APPENDIX")[0])]
    found = licences.scan(spark.createDataFrame([(k, t) for k, (_, _, t) in enumerate(texts)], "doc_id long, text string")).where("licence IS NOT NULL")
    got = {(r["doc_id"], r["line"], r["licence"]) for r in found.collect()}
    assert {(k, line, name) for k, (name, line, _) in enumerate(texts)} <= got


def test_licences_wrapped_anew(spark):
    """Every known text, wrapped at other widths, by paragraph and as a whole."""
    texts = []
    for name in licences.TITLES:
        body = (files("cpelens.llm") / "licence_texts" / f"{name}.txt").read_text()
        for width in (40, 60, 72, 80, 1000):
            texts.append((name, "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", body))))
            texts.append((name, textwrap.fill(" ".join(body.split()), width)))
    found = licences.scan(spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string")).where("line = 0").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {k: name for k, (name, _) in enumerate(texts)}


def test_own_notices_need_no_certain_words(spark):
    """A made-up notice; and each built-in text has a word by which texts are chosen."""
    known = licences.known_licences(spark, (("House", "Free for all pupils of the school"),))
    found = licences.scan(spark.createDataFrame([(1, "a\nfree for ALL pupils, of the school!\nb")], "doc_id long, text string"), known)
    assert [(r["line"], r["licence"]) for r in found.collect() if r["licence"]] == [(2, "House")]
    assert all(re.search(licences.HINT, text) for _, text in licences.KNOWN)


def test_first_of_each_text_stays_when_ids_repeat(spark):
    """Rows that share an id but not a text are documents of their own."""
    a, b, c = made_up(3, seed=4)
    rows = [(1, a), (5, a), (5, b), (5, b), (1, c), (None, a)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (5, b), (1, c), (None, a)], key=str)


def test_stop_words_judge_only_their_languages(spark):
    """Ordinary sentences, made up for the test, in a script and in a language without stop words here."""
    russian = " ".join("утром река была тихой и мы долго шли вдоль берега к старому мосту где нас ждали друзья с горячим чаем".split() * 1)
    polish = "rano rzeka była cicha więc długo szliśmy wzdłuż brzegu do starego mostu gdzie czekali nasi przyjaciele z gorącą herbatą oraz chlebem"
    docs = spark.createDataFrame([(1, russian, None), (2, polish, "pl"), (3, polish, "en")], "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["broken_rules"] for r in quality.judge(docs).collect()} == {1: [], 2: [], 3: ["stop_words"]}
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {1, 2}


def test_secrets_across_block_borders(monkeypatch):
    """The password is made up for the test; the run that holds it lies across a border wherever it stands."""
    monkeypatch.setattr(secrets, "BLOCK", 60_000)
    prose = " ".join(made_up(40)).encode()
    for size in (9000, 100_000):
        for wrap in (False, True):
            for before in range(48_000, 64_000, 3000):
                inner = base64.b64encode((prose * 9)[: size // 2] + b" password=hunter2hunter2 " + (prose * 9)[: size // 4])
                inner = base64.encodebytes(base64.b64decode(inner)) if wrap else inner
                coded = base64.b64encode(gzip.compress((prose * 9)[:before] + b": " + inner + b" " + prose)).decode()
                assert secrets.scan_text(coded) == [Span("assign", 0, len(coded), False)], (size, wrap, before)


def test_secrets_under_encodings():
    """The password is made up for the test."""
    plain = "password=hunter2hunter2"
    coded = base64.b64encode(plain.encode()).decode()
    zipped = base64.b64encode(gzip.compress(plain.encode())).decode()
    slash = chr(92)
    for hidden in (coded, zipped, base64.b64encode(f"say {coded}".encode()).decode(), plain.replace("=", "%3D"), plain.replace("=", slash + "u003d")):
        text = f"é {hidden} z"
        assert secrets.scan_text(text) == [Span("assign", 2, 2 + len(hidden), False)]
    assert secrets.scan_text(plain) == [Span("assign", 0, len(plain))]
    assert secrets.scan_text("token = short, %zz " + "A" * 31) == []


def test_secrets_in_wrapped_base64():
    """The passwords and the text around them are made up for the test."""
    prose = " ".join(made_up(3)).encode()
    for data in (prose[:50] + b" password=hunter2hunter2 " + prose, gzip.compress(prose + b" password=hunter2hunter2")):
        for end in ("\n", "\r\n  "):
            wrapped = base64.encodebytes(data).decode().strip().replace("\n", end)
            (found,) = secrets.scan_text(f"key: {wrapped}\nThe end")
            lines = wrapped if data[:1] == b"\x1f" else end.join(wrapped.split(end)[:2])
            assert found == Span("assign", 5, 5 + len(lines), False)


def test_secrets_deep_in_compressed_data(monkeypatch):
    """The password is made up for the test; it stands after many blocks of data that compress badly."""
    monkeypatch.setattr(secrets, "BLOCK", 5000)
    noise = base64.b85encode(random.Random(3).randbytes(60_000))
    data = noise + b" password=hunter2hunter2 " + noise[:9000]
    for inner in (gzip.compress, bz2.compress, lzma.compress):
        for outer in (gzip.compress, bz2.compress, lzma.compress):
            coded = base64.b64encode(outer(inner(data))).decode()
            assert Span("assign", 2, 2 + len(coded), False) in secrets.scan_text(f"a {coded}")


def test_secrets_with_escapes_and_spaces():
    """The passwords are made up for the test."""
    quote = chr(92) + "u0022"
    for hidden in (f"password{quote}: {quote}hunter2hunter2", "password%3D hunter2hunter2", "password%253A%20 hunter2hunter2"):
        assert secrets.scan_text(f"é%20{hidden}{quote} z") == [Span("assign", 4, 4 + len(hidden), False)]


def test_secrets_after_separators():
    """The password is made up for the test."""
    for data in (b"password=hunter2hunter2x", gzip.compress(b"password=hunter2hunter2")):
        coded = base64.urlsafe_b64encode(data).decode()
        for before in ("/v1/", "/v12/", "/v123/", "/v1234/", "id-", "key_", "a/b-c_"):
            assert secrets.scan_text(f"{before}{coded}") == [Span("assign", len(before), len(before) + len(coded), False)]


@pytest.mark.parametrize("rule", ["first", "last"])
def test_line_tokens(docs, rule):
    plain = Tokenizer.from_file(default_path())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in attribution.count_tokens(docs.distinct(), rule=rule).collect():
        spans = plain.encode(texts[r["doc_id"]], add_special_tokens=False).offsets
        place = [s if rule == "first" else e - 1 for s, e in spans]
        assert (r["tokens"], r["doc_tokens"]) == (sum(r["start"] <= p < r["end"] for p in place), len(spans))


def test_added_tokens_in_texts():
    plain, vocab = Tokenizer.from_file(default_path()), Vocabulary(default_path())
    end = "<|endoftext|>"
    for text in (end, f"one {end} two", f"é{end}{end}\n\n{end}  three", f"a  {end}b <|endoftext|", f"{end} "):
        coded = plain.encode(text, add_special_tokens=False)
        assert np.frombuffer(vocab.ids(text), "<u4").tolist() == coded.ids
        assert vocab.widths(text).sum() == len(text) and vocab.widths(text).size == len(coded.ids)
    assert np.frombuffer(vocab.ids(end), "<u4").tolist() == [plain.token_to_id(end)]


@pytest.mark.parametrize("change", [{"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {"type": "Whitespace"}}, {"pre_tokenizer": None}])
def test_other_tokenizers_are_refused(tmp_path, change):
    with open(default_path(), encoding="utf-8") as file:
        spec = json.load(file) | change
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(tmp_path / "other.json"))


def test_source_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and mixing.mix(docs).select("doc_id", "copies").collect() == [(r["doc_id"], r["copies"]) for r in rows]
    sources = {r["source"]: [r["source_size"], r["target"], 0, 0] for r in rows}
    for r in rows:
        sources[r["source"]][2] += r["taken"]
        sources[r["source"]][3] = max(sources[r["source"]][3], r["size"])
        assert r["taken"] <= 3 * r["size"]
    total, order = sum(s[0] for s in sources.values()), sorted(sources, key=lambda s: (s is None, s or ""))
    weight, target, open_ = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, {}, set(order)
    while open_:
        share = (total - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 3 * sources[s][0]}
        target |= {s: 3 * sources[s][0] for s in over} if over else {s: share * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    for s, (_, wanted, taken, largest) in sources.items():
        assert wanted == pytest.approx(target[s])
        assert abs(taken - wanted) <= largest / 2 + 1


def test_longer_documents_are_likelier_to_be_taken_again(spark):
    """Sizes of 50 and 150 words alternate; the hashes alone would take both alike."""
    rows = [(k, "w " * (150 if k % 2 else 50), "ab"[k % 4 < 2]) for k in range(4000)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        again = {size: [r["copies"] - min(q["copies"] for q in found if q["source"] == source) for r in found if r["source"] == source and r["size"] == size] for size in (50, 150)}
        assert 1.3 * sum(again[50]) / len(again[50]) < sum(again[150]) / len(again[150]) < 1


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (quality.judge(none), simhash.near_duplicates(none), packing.pack(none), personal.find(none, None), licences.scan(none), secrets.scan(none), attribution.count_tokens(none), mixing.mix(none)):
        assert found.count() == 0
    assert personal.train(personal.label(none)) is None


def test_queries_return_each_document(spark, sf_small):
    n = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
    for query in (queries.document_quality, queries.near_duplicates, queries.personal_data, queries.document_secrets, queries.source_mix):
        assert query(spark, sf_small).count() == n
    assert queries.packed_sequences(spark, sf_small).where("length < 1").isEmpty()


def test_pipeline(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
    assert packed.select("doc_id").distinct().count() > 50
