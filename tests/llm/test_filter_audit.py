"""The filter audit against a run of all orders in plain Python, on small made-up tables."""

import re
from itertools import permutations

from conftest import frame

from citeflow.llm import filter_audit


def failures(rows):
    """The filters that each (id, text, part) fails."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        earlier = any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in rows)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), earlier]
        out.append({f for f, failed in zip("ABCDE", fails) if failed})
    return out


def audited(rows, labels):
    """All steps of all orders, by applying the filters one after another."""
    fails, out = failures(rows), {}
    for part in {p or "" for *_, p in rows}:
        mine = [(i, f) for (i, _, p), f in zip(rows, fails) if (p or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                totals[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    *(sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1))]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(totals[order[step - 1]])
    return out


def test_every_order_as_if_run(spark, texts):
    texts = texts + [" ".join(f"w{k}" for k in range(250))] * 3 + [" ".join(f"W{k % 90}|" for k in range(250))] * 2
    ids = [*range(len(texts) - 4), 5, None, None, 900]
    docs = frame(spark, texts, ids)
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)}
    labels = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in marks.items()] + [(0, None, 0, "x"), (None, 1, 1, "x")],
                                   "doc_id long, quality int, toxic int, part string")
    want = audited([(r.doc_id, r.text, r.source) for r in docs.collect()], marks)
    got = filter_audit.filter_steps(spark, filter_audit.failed_sets(docs, labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want and len(got) == len(want)


def test_shares_of_all_orders():
    weights = filter_audit.shapley_weights(3)
    # Player 0 adds 6 to every coalition; 1 and 2 remove the same 4.
    value = [6 * (s & 1) + 4 * (s > 1) for s in range(8)]
    assert [sum(w * v for w, v in zip(row, value)) for row in weights] == [36, 12, 12]


def test_nothing_to_audit(spark):
    docs = frame(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_steps(spark, filter_audit.failed_sets(docs, labels)).count() == 0
