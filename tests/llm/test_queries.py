"""The corpus queries over whole tables, against plain Python over the same rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def sf_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(spark, sf_dir, table="documents"):
    return spark.read.parquet(f"{sf_dir}/{table}.parquet").collect()


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def _sha256(text):
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def _fold(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 5


def _same(got, expected):
    assert Counter(tuple(r) for r in got) == Counter(expected)


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _pattern_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return {
        kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if valid(m.group())]
        for kind, (pattern, valid) in kinds.items()
    }


def test_personal_data(spark, sf_dir):
    expected = []
    for r in _rows(spark, sf_dir):
        spans = _pattern_spans(r.text or "")
        expected.append((r.doc_id, *map(len, spans.values()), _sha256(",".join(sum(spans.values(), [])))))
    got = queries.personal_data(spark, sf_dir)
    _same(got.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect(), expected)


def test_source_mixture(spark, sf_dir):
    sizes, by_source = [], Counter()
    for r in _rows(spark, sf_dir):
        size = len(WORD.findall(r.text or ""))
        sizes.append((r.doc_id, size, r.source))
        by_source[r.source] += size
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(by_source.values()))
    while left > 1e-6:  # reshare by weight what exceeds three times a source's size
        free = [s for s in names if target[s] < 3 * by_source[s]]
        share = left / sum(weights[s] for s in free)
        for s in free:
            target[s] = min(3 * by_source[s], target[s] + share * weights[s])
        left = sum(by_source.values()) - sum(target.values())
    got = queries.source_mixture(spark, sf_dir).collect()
    _same([(r.doc_id, r.size, r.source_size, round(r.target)) for r in got],
          [(i, n, by_source[s], round(target[s])) for i, n, s in sizes])
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    taken = defaultdict(int)
    for r in got:
        taken[r.source_size, round(r.target)] += r.taken
    wanted = defaultdict(float)
    for s in names:
        wanted[by_source[s], round(target[s])] += target[s]
    assert all(abs(taken[k] - wanted[k]) <= 5 for k in wanted)
    _same(queries.source_mixture(spark, sf_dir).collect(), [tuple(r) for r in got])


def test_benchmark_passages(spark, sf_dir):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for r in _rows(spark, sf_dir, "benchmark"):
        item = words(r.text)
        for i in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[i : i + 10])].add(str(r.item_id))
    lengths, expected = {len(w) for w in windows}, []
    for r in _rows(spark, sf_dir):
        own, hit, items = words(r.text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                found = windows.get(tuple(own[i : i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        expected.append((r.doc_id, len(own), len(hit), len(items), _sha256(",".join(sorted(items))), bool(hit)))
    _same(queries.benchmark_passages(spark, sf_dir).collect(), expected)


def test_language_model_scores(spark, sf_dir):
    docs = [(r.doc_id, [*WORD.findall(_lower(r.text)), None]) for r in _rows(spark, sf_dir)]
    counts = Counter(t for i, tokens in docs if _fold(i) != 1 for t in tokens)
    total = sum(counts.values())
    log = lambda t: math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    got = queries.language_model_scores(spark, sf_dir).collect()
    _same(
        [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got],
        [(i, _fold(i) == 1, len(ts), sum(t in counts for t in ts), total, round(sum(map(log, ts)), 3)) for i, ts in docs],
    )
    assert all(r.score < 0 for r in got)
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_quality_verdicts(spark, sf_dir):
    expected = []
    for r in _rows(spark, sf_dir):
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        phrases = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(phrases)
        repeated = {i + k for i, p in enumerate(phrases) if times[p] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        measures = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        expected.append((r.doc_id, *measures, len(repeated), failed))
    got = queries.quality_verdicts(spark, sf_dir).collect()
    _same([tuple(r)[:7] for r in got], expected)
    assert not any(r.kept and r.base_failed for r in got)
    assert any(r.kept for r in got)


def test_token_positions(spark, sf_dir):
    tokenizer, expected = Tokenizer.from_file(queries.tokenizer_path()), []
    for r in _rows(spark, sf_dir):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, queries.END_ID]
        expected.append((r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = sorted(queries.token_positions(spark, sf_dir).collect(), key=lambda r: r.start)
    _same([(r.doc_id, r.n_tokens, r.ids_crc32) for r in got], expected)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    ids = [(r.doc_id is None, r.doc_id or 0) for r in got]
    assert ids == sorted(ids)


def test_formatted_conversations(spark, sf_dir):
    # Made up for the test: what a speaker says looks like the template's own marks.
    odd = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]
    rows = spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = rows.dropDuplicates(["conv_id", "turn"]).where("conv_id is not null and turn is not null")
    rows = rows.union(spark.createDataFrame(odd, rows.schema))
    said = defaultdict(list)
    for r in sorted(rows.collect(), key=lambda r: (r.conv_id, r.turn)):
        said[r.conv_id].append((r.role or "", r.text or ""))
    expected = []
    for conv_id, turns in said.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append((conv_id, len(turns), _sha256(whole), len(learnt), _sha256(learnt)))
    got = queries.formatted_conversations(rows).collect()
    _same([tuple(r)[:5] for r in got], expected)


def test_toxicity_scores(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    got = queries.toxicity_scores(spark, sf_dir).collect()
    _same([(r.doc_id, r.held_out) for r in got], [(r.doc_id, _fold(r.doc_id) == 0) for r in _rows(spark, sf_dir)])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    toxic = {r.doc_id: r.toxic for r in _rows(spark, sf_dir, "labels")}
    held_out = [(toxic[r.doc_id], r.predicted) for r in got if r.held_out and toxic.get(r.doc_id) is not None]
    right = {k: [p == y for y, p in held_out if y == k] for k in (0, 1)}
    # Some texts hold no sign of what their label says, so not all toxic ones can be told.
    assert sum(right[0]) >= 0.95 * len(right[0]) and sum(right[1]) >= 0.6 * len(right[1])


def test_collocations(spark, sf_dir):
    counts, totals = defaultdict(Counter), Counter()
    for r in _rows(spark, sf_dir):
        lang = "und" if r.lang is None else r.lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", _lower(r.text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 4):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    expected = []
    for lang, f in counts.items():
        covered = set()
        for longer, n in f.items():
            if len(longer) == 3 and n >= 10:
                covered.update(p for p in (longer[:2], longer[1:]) if 100 * n >= 50 * f[p])
        found = []
        for phrase, a in f.items():
            if 2 <= len(phrase) <= 3 and a >= 10 and phrase not in covered:
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:2000], 1):
            expected.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    _same(queries.collocations(spark, sf_dir).collect(), expected)
