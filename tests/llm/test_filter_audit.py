"""The audit of quality filters against a plain recount. All texts are made up."""

from __future__ import annotations

import random
from itertools import permutations

from talentlens.llm import filter_audit
from talentlens.llm.scratch import Scratch

DOCS = "doc_id long, text string, lang string, part string, n int"


def failed(doc, text, firsts):
    words = text.split()
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": firsts[text] < doc,
    }
    return {f for f, x in checks.items() if x}


def recount(docs, labels):
    firsts = {}
    for doc, text, *_ in docs:
        firsts[text or ""] = min(doc, firsts.get(text or "", doc))
    rows = [(lang or "", failed(doc, text or "", firsts), *labels.get(doc, (0, 0))) for doc, text, lang, *_ in docs]
    expected, share = {}, {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            for i, f in enumerate(order):
                before, here = set(order[:i]), [r for r in own if f in r[1]]
                out = [r for r in here if not before & r[1]]
                share[part, f] = share.get((part, f), 0) + len(out)
                kept = sum(not r[1] & {*before, f} for r in own)
                alone, good, toxic = sum(r[1] == {f} for r in own), sum(r[2] == 1 for r in out), sum(r[3] == 1 for r in out)
                expected[part, "".join(order), i + 1] = (kept, len(out), len(here) - len(out), alone, good, toxic)
    return {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def audited(spark, folder, labels):
    stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", "1").parquet(folder)
    marks = spark.createDataFrame([(doc, *x, "y") for doc, x in labels.items()], "doc_id long, quality int, toxic int, text string")
    counts = filter_audit.count_failures(stream, marks, Scratch(spark, "test"), keys=3)
    return {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(counts).collect()}


def test_audit_matches_a_recount_whatever_order_files_come_in(spark, scratch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)]
    texts = [None, "", "A$B", "LOUD WORDS", " ".join(words), " ".join(words[:50] * 3), " ".join(words) + " #", "é ß " * 80]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None]), "x", 1) for i in range(120)]
    rng.shuffle(docs)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    for i in range(0, 120, 40):  # three micro-batches: smaller ids come after greater ones
        spark.createDataFrame(docs[i : i + 40], DOCS).repartition(1).write.mode("append").parquet(scratch)
    assert audited(spark, scratch, labels) == recount(docs, labels)


def test_no_documents_give_no_rows(spark, scratch):
    spark.createDataFrame([], DOCS).write.mode("append").parquet(scratch)
    assert audited(spark, scratch, {1: (1, 1)}) == {}
