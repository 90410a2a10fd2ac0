"""Filter interactions against a plain walk through every order of the filters."""

import re
from itertools import permutations

from marquee.llm import filter_audit
from tests.llm.rows import ODD, documents, prose

SHOUT = " ".join(f"LOUD{i}" for i in range(60))
TEXTS = [prose(i, 30 + 8 * i) for i in range(8)] + [SHOUT, f"{SHOUT} #", "same " * 70, prose(3, 54), prose(3, 54), *ODD, *ODD]
LABELS = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, len(TEXTS), 2)] + [(4, 1, None), (None, 1, 1), (999, 1, 1)]


def walked(rows: list[tuple]) -> dict:
    """``rows`` are (part, failed letters, good, toxic)."""
    out = {}
    for part in {row[0] for row in rows}:
        own, total = [row for row in rows if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                total[name] += len(gone)
                failing = sum(name in r[1] for r in own)
                alone = sum(r[1] == {name} for r in own)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (at, order, step), row in out.items():
            if at == part:
                row.append(total[order[step - 1]])
    return out


def failed(text: str, earlier: set[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }
    return {name for name, fails in tests.items() if fails}


def test_interactions_equal_a_walk_through_every_order(spark):
    docs = documents(spark, TEXTS)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(row)[:3]: list(row)[3:] for row in filter_audit.filter_interactions(docs, labels).collect()}
    rows, earlier = [], set()
    for doc in sorted(docs.collect(), key=lambda doc: doc.doc_id):
        marks = [label for label in LABELS if label[0] == doc.doc_id]
        rows.append((doc.source or "", failed(doc.text or "", earlier), any(m[1] == 1 for m in marks), any(m[2] == 1 for m in marks)))
        earlier.add(doc.text or "")
    assert all(any(name in row[1] for row in rows) for name in "ABCDE")
    assert got == walked(rows)


def test_rows_with_equal_or_missing_ids_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "text", "s"), (1, "text", "s"), (None, "text", "s"), (2, "text", "s")], "doc_id long, text string, source string")
    masks = filter_audit.document_masks(docs).collect()
    assert sorted((row.doc_id or 0, row.failed >= filter_audit.COPY) for row in masks) == [(0, False), (1, False), (1, False), (2, True)]


def test_an_empty_table_has_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(documents(spark, ["x"]).limit(0), labels).count() == 0


def test_fields_hold_the_largest_counts():
    _, wide = filter_audit.outcomes()
    removed = filter_audit.unpack(2**62 * wide[1] + (2**62 - 1) * wide[3])
    assert removed.max() == 2**63 - 1 and removed.min() == 0
