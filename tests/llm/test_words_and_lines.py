"""Operators on words and lines against brute-force statements, over small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from chatframes.llm import importance_sampling, line_dedup, perfect_hash, spelling_variants

SPACE = " \t\n\x0b\x0c\r"
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _docs(spark, rows):
    # columns named like those of the results must not matter
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows],
                                 "doc_id long, text string, n int, word string, line int").repartition(3)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_perfect_hash_numbers_each_key_once():
    a, b = np.random.default_rng(5).integers(0, 2 ** 64, size=(2, 5000), dtype=np.uint64)
    a[1] = a[0]  # half a key may repeat
    bitmaps, numbers = perfect_hash.build(a[:3000], b[:3000])
    assert sorted(numbers) == list(range(3000))
    found = perfect_hash.find(bitmaps, 3000, a, b)
    assert (found[:3000] == numbers).all() and found.min() >= -1 and found.max() < 3000
    assert perfect_hash.build(a[:0], b[:0])[0] == b""


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(8)
    common = ["The same licence note", "  THE same licence note\t", "É is not é here, though", "é is not é here, though", "short", "", "   "]
    texts = ["\n".join(rng.choice(common) if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randint(0, 9)))
             for _ in range(60)]
    texts += [None, "", "\n\n", "The same licence note\n" * 300, "\r\nThe same licence note\r\n"]
    rows = [(None if k % 20 == 3 else 5 * k % 59, t) for k, t in enumerate(texts)]
    return rows + rows[:2]


@pytest.mark.parametrize("shard", [2, 1 << 17])
def test_common_lines(spark, lined, shard, monkeypatch):
    monkeypatch.setattr(line_dedup, "_SHARD", shard)
    key = lambda line: line.strip(SPACE).translate(ASCII_LOWER)
    order = lambda doc_id: -1 if doc_id is None else doc_id
    holders = defaultdict(list)
    for i, t in lined:
        for k in {key(x) for x in (t or "").split("\n")}:
            holders[k].append(order(i))
    expected = []
    for i, t in lined:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 8 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == order(i)]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert _rows(line_dedup.drop_common_lines(_docs(spark, lined), 5, 8)) == sorted(expected, key=repr)
    assert any(gone for _, _, gone, _ in expected)


def test_no_common_lines(spark):
    assert _rows(line_dedup.drop_common_lines(_docs(spark, []))) == []
    assert _rows(line_dedup.drop_common_lines(_docs(spark, [(1, "a\nb")]))) == [(1, 2, 0, "a\nb")]


def _drawn_by_sorting(docs, target, percent, min_words, longest, buckets):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([t for _, t in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)}
    rows = []
    for i, text in docs:
        n_words, found = runs(text)
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((n_words, (i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))))
    enough = sorted((r for n, r in rows if n >= min_words), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {r: k for k, r in enumerate(enough[:len(enough) * percent // 100], start=1)}
    return sorted(((*r, ranks.get(r)) for _, r in rows), key=repr)


@pytest.mark.parametrize("longest,percent", [(1, 30), (2, 50), (1, 0), (1, 100)])
def test_draw(spark, longest, percent, monkeypatch):
    monkeypatch.setattr(importance_sampling, "_FEW", 4)
    rng = random.Random(2)
    word = lambda: rng.choice(["Apfel", "apfel", "Äpfel", "äpfel", "x1", "b-c", "d_e", "3.5", "日本"])
    texts = [" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(300)] + [None, "", "--- !", "apfel " * 5000]
    docs = [(None if k == 5 else 3 * k, t) for k, t in enumerate(texts)]
    target = ["äpfel x1 " * 20, None, "", "unseen"]
    got = importance_sampling.draw_like_target(_docs(spark, docs), _docs(spark, enumerate(target)), percent, 5, longest, 50)
    assert _rows(got) == _drawn_by_sorting(docs, target, percent, 5, longest, 50)


def test_draw_among_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "_FEW", 4)
    docs = [(7, "one and the same text")] * 90 + [(None, "one and the same text")] * 10
    got = importance_sampling.draw_like_target(_docs(spark, docs), _docs(spark, []), 50, 1).collect()
    assert sorted(r.rank for r in got if r.rank) == list(range(1, 51))
    assert importance_sampling.draw_like_target(_docs(spark, []), _docs(spark, [])).count() == 0


def _one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(25):
        word = "".join(rng.choice("abcéÿZ") for _ in range(rng.randint(4, 9)))
        texts += [word] * 150
        for _ in range(12):  # slips, and slips of slips
            i = rng.randrange(len(word))
            slip = rng.choice([word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "É" + word[i + 1:]])
            texts += [slip] * rng.choice([1, 2, 14])
            if rng.random() < 0.4:
                texts += [slip + "a"]
    texts += ["aaaaaaa", "aaaaaa", "aaaaaaaa", None, "", "12 345", "x" * 5000, "x" * 5001]
    docs = [(None if k % 9 == 0 else k % 50, t) for k, t in enumerate(texts)]
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(ASCII_LOWER)) if len(w) >= 4)
    near = {w: [v for v in n if _one_edit_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 10 * n[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    expected = sorted(((w, n[w], len(near[w]), form[w], form[w] and n[form[w]], root(w)) for w in n), key=repr)
    assert _rows(spelling_variants.group_variants(_docs(spark, docs), 4, 1)) == expected
    assert any(form[w] and form[form[w]] for w in n)
    assert spelling_variants.group_variants(_docs(spark, [(1, None)])).count() == 0
