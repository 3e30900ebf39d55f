"""The filter audit against filtering the documents in every order."""

from __future__ import annotations

import re
from itertools import permutations

from feedlens.llm import filter_audit

DOCS = "doc_id long, text string, source string, rows int, failed string"
LABELS = "doc_id long, quality int, toxic int, part string"
LONG = " ".join(f"word{i}" for i in range(250))
# Made-up texts, each failing other filters; ids 9 and 10 repeat a text, one row has no id.
TEXTS = [
    (1, LONG, "a"), (2, LONG, "b"), (3, LONG + " $5", "a"), (4, "short", "a"), (5, "SHORT", "b"), (6, "so " * 300, "b"),
    (7, "SO & " * 300, None), (8, None, "a"), (9, "", ""), (10, "short", "a"), (10, "short", "a"), (None, "short", "a"),
    (4, "short", "a"), (12, LONG.upper(), "b"), (13, "é\x0bß\xa0x" * 300, "a"),
]
MARKS = [(1, 1, 0), (2, 1, 0), (3, 1, None), (4, 0, 1), (4, 1, 0), (7, 0, 1), (8, None, 1), (10, 0, 1), (None, 1, 1), (99, 1, 1)]


def plain_audit(texts, marks):
    good, toxic = ({m[0] for m in marks if m[at] == 1 and m[0] is not None} for at in (1, 2))
    first = {}
    for doc, text, _ in texts:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    parts, out = {}, {}
    for doc, text, source in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc is not None and doc > first[text],
        }
        parts.setdefault(source or "", []).append((doc, {name for name, fail in fails.items() if fail}))
    for part, rows in parts.items():
        by_filter = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                by_filter[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in r[1] for r in rows) - len(gone), sum(r[1] == {name} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                ]
        for order, step in [(o, s) for p, o, s in out if p == part]:
            out[part, order, step].append(by_filter[order[step - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    docs = spark.createDataFrame([(*row, 1, "x") for row in TEXTS], DOCS)
    labels = spark.createDataFrame([(*row, "x") for row in MARKS], LABELS)
    rows = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == plain_audit(TEXTS, MARKS)


def test_matrix_holds_every_word(spark):
    docs = spark.createDataFrame([(1, "a b a", "s"), (2, "b\tc", "s"), (3, None, "s")], "doc_id long, text string, source string")
    matrix, found = filter_audit.document_terms(docs.repartition(3), [docs["doc_id"]]), {}
    for shard in matrix.collect():
        for at, row in enumerate(shard["rows"]):
            cells = range(shard["row_starts"][at], shard["row_starts"][at + 1])
            found[row["doc_id"]] = {shard["terms"][shard["columns"][i]]: shard["counts"][i] for i in cells}
    number = {bytes(row["word"]): row["term"] for row in filter_audit.dictionary(matrix).collect()}
    a, b, c = (number[word] for word in (b"a", b"b", b"c"))
    assert found == {1: {a: 2, b: 1}, 2: {b: 1, c: 1}, 3: {}} and len({a, b, c}) == len(number) == 3


def test_empty_tables(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
