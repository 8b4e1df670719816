"""Spelling variants on made-up words, against all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from scorewire.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _words():
    choose = random.Random(2)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "short", "ésotérique", "ésoterique", "esoterique", None]
    for _ in range(60):
        base = "".join(choose.choices("abcé", k=choose.randint(6, 12)))
        for _ in range(8):
            at, letter = choose.randrange(len(base) + 1), choose.choice("abcé")
            words.append(choose.choice([base, base[:at] + letter + base[at:], base[:at] + base[at + 1 :], base[:at] + letter + base[at + 1 :]]))
    return [word for word in words for _ in range(choose.choice([1, 2, 3, 30, 400]))]


def test_variants_match_all_pairs(spark):
    words = _words()
    table = spark.createDataFrame([(word, "own") for word in words], "word string, n string").repartition(3)
    path = f"{spark.conf.get('spark.checkpoint.dir')}/spelling"
    rows = {row.word: row for row in spelling.spelling_variants(table, path).collect()}
    counts = {word: n for word, n in Counter(words).items() if word and len(word) >= 7 and n >= 2}
    near = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    assert rows.keys() == counts.keys() and sum(map(len, near.values())) > 300
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))


def test_words_of_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "An ÉCLAIRS-Sandwich×es x1 Sandwic"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(row) for row in spelling.document_words(docs).collect()] == [(1, "Éclairs"), (1, "sandwich×es"), (1, "sandwic")]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/no-words"
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0)), path).count() == 0
