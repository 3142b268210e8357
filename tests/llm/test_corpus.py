"""Corpus operators against brute force on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlens.llm import exact, forest, markov, minhash, mixing, packing, quality, shards, surrogates, url_lists
from talentlens.llm.components import connected_components
from talentlens.llm.scratch import ROW, Scratch

SCHEMA = "doc_id long, text string, source string, name int, pos int, kept string"


@pytest.fixture()
def scratch(spark):
    return Scratch(spark, "test")


def rows(texts, sources="ab"):
    """Documents with extra columns whose names the operators use themselves."""
    return [(i, t, sources[i % len(sources)], 1, 2, "x") for i, t in enumerate(texts)]


def odd_texts():
    long = " ".join(f"w{i}" for i in range(9000))
    return ["a b c", "a b c", "a b d", None, "", " \n\t", "a b c ", long, long, long + " end", "é ß", "é ß"]


def test_equal_texts_form_groups(spark, scratch):
    data = [*rows(odd_texts()), (3, None, "a", 1, 2, "x"), (None, "a b d", "a", 1, 2, "x")]
    found = exact.copy_groups(spark.createDataFrame(data, SCHEMA), scratch, block_bytes=16).collect()
    same = {}
    for doc, text in {(d[0], d[1]) for d in data}:
        same.setdefault(text or "", []).append(doc)
    expected = {(d, max((x for x in g if x is not None), default=None), len(g)) for g in same.values() for d in g}
    assert {(r[ROW].id, r.keep_id, r.group_size) for r in found} == expected


def test_one_copy_stays_with_all_columns(spark, scratch):
    docs = spark.createDataFrame([*rows(["x", "x", "y"]), (2, "y", "a", 1, 2, "x")], SCHEMA)
    left = exact.drop_copies(docs, scratch)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2]


def overlap_components(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    names = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    names[i] = names[j] = min(names[i], names[j])
    return {i: (len(s), names[i]) for i, s in enumerate(sets)}


def test_near_copies_match_all_pairs(spark, scratch):
    rng, texts = random.Random(1), ["", None, "one", "one", "Two words"]
    for _ in range(12):
        base = [f"t{rng.randrange(400)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = f"t{rng.randrange(400)}"
            texts.append(" ".join(edited))
    found = minhash.near_groups(spark.createDataFrame(rows(texts), SCHEMA), scratch, words=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == overlap_components(texts, 3, 85)


def test_components_of_a_long_chain(spark, scratch):
    links = [(i, i + 1) for i in range(40) if i != 20] + [(50, 50), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch, "chain").collect()
    assert {r.node: r.component for r in found} == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_vector_links_match_all_pairs(spark, scratch):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + rng.standard_normal((20, 16)) * 0.1, base[:5] * 3, np.tile(base[0], (90, 1)) + rng.standard_normal((90, 16)) * 0.02])
    data = [(i, v.tolist(), i % 5) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, data[0][1], None), (905, [1.0], 0)]
    docs = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")
    found = {r.id: (r.n_links, r.component) for r in forest.linked_vectors(docs, scratch, leaf=16).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 5 == np.arange(len(unit)) % 5)
    names = np.arange(len(unit))
    for _ in names:
        names = np.where(near, names[None, :], 10**6).min(axis=1)
    assert all(found[i] == (near[i].sum() - 1, names[i]) for i in range(len(unit)))
    assert all(found[i] == (0, i) for i in range(900, 906))


def test_votes_tell_held_out_documents_apart(spark):
    rng = random.Random(3)
    make = lambda good: " ".join(rng.choice("alpha beta gamma delta".split()) + ("" if good else "$$$") for _ in range(40))
    data = [(make(i % 2 == 0), float(i % 2 == 0)) for i in range(80)]
    model = quality.QualityVote.fit(spark.createDataFrame(data, "text string, label double"))
    texts = spark.createDataFrame([(make(True), 1), (make(False), 0), (None, None), ("", None)], "text string, good int")
    scores = texts.select("good", quality.quality_score(model).alias("s")).collect()
    assert all(0 <= r.s <= 1 and (r.good is None or (r.s >= 0.7) == r.good) for r in scores)


def test_texts_without_terms_get_the_mean_label(spark):
    examples = spark.createDataFrame([("good words here", 1.0), ("more good words", 1.0), ("bad bad bad", 0.0), ("fine words too", 1.0)], "text string, label double")
    model = quality.QualityVote.fit(examples)
    found = spark.createDataFrame([("",), (None,), (" \n",)], "text string").select(quality.quality_score(model)).collect()
    assert [r[0] for r in found] == [0.75] * 2 + [found[2][0]] and 0 <= found[2][0] <= 1


def test_likelihoods_count_every_token(spark, scratch):
    texts = ["a b a b", "c d c d", None, "a  B x", "new words a"] * 80
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = markov.score_texts(docs, scratch, F.col("doc_id") % 5 != 4, states=2, rounds=3).collect()
    tokens = [[*(t or "").encode().lower().split(), b" "] for t in texts]
    counts = Counter(t for i, ts in enumerate(tokens) if i % 5 != 4 for t in ts)
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r[ROW].id]
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_states_learn_topics(spark, scratch):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["a b c d", "p q r s"][i % 2].split()) for _ in range(40)) for i in range(200)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    held_out = [r for r in markov.score_texts(docs, scratch, F.col("doc_id") % 5 != 1, states=4, rounds=8).collect() if r[ROW].id % 5 == 1]
    assert all(r.score > r.base_score for r in held_out)


def test_states_learn_rare_words(spark, scratch):
    # 40,000 common words fill the texts with odd ids; the others use rare words of two topics.
    rng = random.Random(8)
    common = [" ".join(f"c{j}" for j in range(i * 2000 % 40000, i * 2000 % 40000 + 2000)) for i in range(200)]
    topics = [[f"{t}{i}" for i in range(300)] for t in "pq"]
    rare = [" ".join(rng.choice(topics[i % 2]) for _ in range(40)) for i in range(80)]
    docs = spark.createDataFrame(rows([*rare, *common]), SCHEMA)
    found = markov.score_texts(docs, scratch, F.col("doc_id") % 10 < 8, states=4, rounds=8).collect()
    held_out = [r for r in found if r[ROW].id < 80 and r[ROW].id % 10 >= 8]
    assert sum(r.score - r.base_score for r in held_out) > 0.2 * sum(r.n_tokens for r in held_out)


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(7)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(size=shape))
    chain = markov.Chain(share(3), share(3, 3), share(3, 4).T)
    signs = [np.array(s) for s in ([0], [1, 3, 2, 2, 0], [3, 3])]
    found = markov._likelihood(signs, chain)
    for total, s in zip(found, signs, strict=True):
        paths = itertools.product(range(3), repeat=len(s))
        steps = lambda p: chain.start[p[0]] * np.prod([chain.move[a, b] for a, b in itertools.pairwise(p)]) * np.prod(chain.emit[s, list(p)])
        assert 10**total == pytest.approx(sum(map(steps, paths)))


def test_expected_counts_weigh_all_paths(monkeypatch):
    monkeypatch.setattr(markov, "BATCH", 6)
    rng = np.random.default_rng(9)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(size=shape))
    chain = markov.Chain(share(3), share(3, 3), share(3, 4).T)
    signs = [np.array(s) for s in ([0], [1, 3, 2, 2, 0], [3, 3], [2, 1, 0])]
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s in signs:
        paths = list(itertools.product(range(3), repeat=len(s)))
        weigh = lambda p: chain.start[p[0]] * np.prod([chain.move[a, b] for a, b in itertools.pairwise(p)]) * np.prod(chain.emit[s, list(p)])
        total = sum(map(weigh, paths))
        for p in paths:
            start[p[0]] += weigh(p) / total
            np.add.at(emit, (s, list(p)), weigh(p) / total)
            for a, b in itertools.pairwise(p):
                move[a, b] += weigh(p) / total
    for found, expected in zip(markov._posterior_counts(signs, chain), (start, move, emit), strict=True):
        np.testing.assert_allclose(found, expected, rtol=1e-4)


def test_sources_meet_their_targets(spark, scratch):
    rng = random.Random(4)
    texts = [" ".join("w" * rng.randrange(30)) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame([(i, t, rng.choice(["a", "a", "a", "b", "c", None]), 1, 2, "x") for i, t in enumerate(texts)], SCHEMA)
    found = mixing.mix_sources(docs, scratch).toPandas()
    by_source = found.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert len(found) == len(texts) and (found.taken <= 3 * found["size"]).all()
    assert (abs(by_source.taken - by_source.target) <= 1).all() and (by_source.index == by_source["size"]).all()


def test_packed_ids_are_those_of_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    blanks = " \n" * 600_000
    texts = [*odd_texts(), f"a{blanks}b", f"{blanks}\t", f"a {blanks} <|endoftext|>\x1c", "It's 10  o'clock\n\n <|endoftext|> ok", "日本語 🙂"]
    data = rows(texts)
    pieces = packing.pack_documents(spark.createDataFrame([*data, (None, "x", "a", 1, 2, "x")], SCHEMA), capacity=64).collect()
    for doc, text, *_ in data:
        own = sorted((p for p in pieces if p.id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(p.ids) // 4
    assert max(sequences.values()) <= 64 and sum(n & (n - 1) and 64 - n for n in sequences.values()) < 0.05 * sum(sequences.values())


def test_shards_are_even_and_keep_copies_together(spark, scratch):
    rng = random.Random(5)
    texts = ["x" * rng.randrange(400) for _ in range(500)] + [None, ""] + ["same" * 40] * 60
    found = shards.balanced_shards(spark.createDataFrame(rows(texts), SCHEMA), scratch, 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 6 and sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    assert found.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert all(r.text_crc32 == zlib.crc32((texts[r.id] or "").encode()) for r in found.itertuples())


def plain_best_fit(sizes, capacity):
    """Rooms of the bins when every item is packed by itself."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return sorted(rooms)


def test_counted_sizes_pack_like_single_items():
    rng = random.Random(8)
    for _ in range(200):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 60))]
        capacity = rng.randrange(30, 90)
        counted = sorted(Counter(sizes).items(), reverse=True)
        expected = plain_best_fit(sizes, capacity)
        left = Counter()
        for size, chosen, count in shards.best_fit(counted, capacity, len(expected)):
            left[chosen] += size * count
        assert sorted(capacity - x for x in left.values()) == expected
        assert shards.best_fit(counted, capacity, len(expected) - 1) is None


def test_equal_sizes_and_huge_texts_fill_all_shards(spark, scratch):
    even = shards.balanced_shards(spark.createDataFrame(rows([f"{i:05}" for i in range(7000)]), SCHEMA), scratch, 7).toPandas()
    assert set(even.groupby("shard").size()) == {1000}
    texts = ["x" * 90000, "y" * 50000, *[f"{i:05}" for i in range(500)], *["copy"] * 300]
    docs = spark.createDataFrame([*rows(texts), *rows(texts)[:1]], SCHEMA)
    found = shards.balanced_shards(docs, Scratch(spark, "test"), 4).toPandas()
    sizes = found.groupby("shard")["size"].sum().sort_values().tolist()
    assert sizes[2:] == [50008, 180016] and sizes[1] - sizes[0] <= 13 and len(found) == len(texts) + 1


def test_surrogates_keep_kind_and_coreference(spark, scratch):
    # Invented addresses, numbers and names.
    texts = ["write to Ann.Lee7@mail.example.com or 10.20.30.40", "Ann.Lee7@mail.example.com!", "call +1 (017) 555-7713 now", "Mr. John Smith and Mrs Smith", "card 4111111111111111", "nothing", None, ""]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    out = surrogates.replace_entities(docs, scratch, "secret")
    found = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and [found[i] for i in (5, 6, 7)] == ["nothing", None, ""]
    mail = found[1][:-1]
    assert found[0].startswith(f"write to {mail} or ") and mail != "Ann.Lee7@mail.example.com" and mail.endswith(".com")
    assert [c.isdigit() for c in found[2]] == [c.isdigit() for c in texts[2]] and found[2] != texts[2]
    assert found[3].startswith("Mr. ") and " and Mrs " in found[3] and "Smith" not in found[3] and "John" not in found[3]
    assert "4111111111111111" not in found[4] and found[4][5:].isdigit()


def test_common_formats_are_replaced(spark, scratch):
    # Invented numbers, keys and names.
    private = ["(555) 555-0132", "020 7946 0958", "555-555-0132", "078-05-1120", "3782 822463 10005", "sk-abcDEF1234567890xyz", "Dr. Ann Lee", "Prof. Dr. J. O'Brien"]
    plain = ["on 2024-05-17 at 10:30", "pages 100-200", "version 1.2.3", "in 2019 2020 2021"]
    texts = [*[f"see {x}, please" for x in private], *plain, "Mr. John Smith came. Smith left, John's hat and Smithsonian stayed."]
    found = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows(texts), SCHEMA), scratch, "secret").collect()}
    assert all(x not in found[i] and found[i].startswith("see ") and found[i].endswith(", please") for i, x in enumerate(private))
    assert "see sk-" in found[5] and "Lee" not in found[6] and "Brien" not in found[7]
    assert [found[len(private) + i] for i in range(len(plain))] == plain
    _, given, surname, _, again, _, owner, *rest = found[len(texts) - 1].split()
    assert again == surname != "Smith" and owner == f"{given}'s" != "John's" and rest == ["hat", "and", "Smithsonian", "stayed."]


def test_values_keep_their_surrogate_in_any_format(spark, scratch):
    # Invented numbers, addresses and names.
    texts = ["+1 (017) 555-7713", "+10175557713", "4111 1111 1111 1111", "4111111111111111", "Ann@Mail.example.com", "ann@mail.example.com", "MR. JOHN SMITH", "Mr.\nJohn Smith", "2001:db8::8a2e:370", "ab12" * 50]
    found = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows(texts), SCHEMA), scratch, "secret").collect()}
    digits = lambda i: "".join(c for c in found[i] if c.isdigit())
    assert all(found[i] != t for i, t in enumerate(texts))
    assert digits(0) == digits(1) and found[0].startswith("+1 (") and digits(2) == digits(3) == found[3]
    assert found[4].lower() == found[5] and found[4][0].isupper()
    assert found[6].startswith("MR. ") and found[7].startswith("Mr.\n") and found[6].split() == found[7].upper().split()
    assert found[8].count(":") == 4 and len(found[9]) == 200
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(found[3]))]
    assert sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_other_numbers_stay(spark, scratch):
    texts = ["rows 2019 2020 2021 2022", "ISBN 9783161484100", "order 0123456789", "section 4.3.2.1", "at 10:30:15", "std::vector"]
    out = surrogates.replace_entities(spark.createDataFrame(rows(texts), SCHEMA), scratch, "secret")
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(texts))


def test_surnames_never_run_out(spark, scratch, monkeypatch):
    # Invented names. Two syllables make 16 surnames of the shortest form, for 40 people.
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", "ba de")
    people = [f"Q{a}{b}" for a in "abcdefgh" for b in "vwxyz"]
    docs = spark.createDataFrame(rows([f"Mr {p}, Mr John {p}, Mrs {p}" for p in people]), SCHEMA)
    found = [[n.split()[-1] for n in r.text.split(", ")] for r in surrogates.replace_entities(docs, scratch, "secret").collect()]
    assert all(len(set(names)) == 1 for names in found) and len({names[0] for names in found}) == len(people)


def test_captures_meet_the_entries_of_their_day(spark):
    entries = [("Bad.example", "spam", True, "2025-01-10"), ("bad.example", "spam", False, "2025-03-01"), ("ok.example/ads", "ads", True, "2025-02-01"), (None, "ads", True, "2025-01-01")]
    captures = [(1, "http://www.bad.example/x", "2025-01-09"), (2, "https://WWW.bad.example:80/x?y", "2025-01-10"), (3, "bad.example", "2025-03-01"), (4, "http://ok.example/ads/1", "2026-06-01"), (5, "http://ok.example/adsense", "2026-06-01"), (6, None, "2025-02-01"), (7, "http://bad.example", None)]
    listed = spark.createDataFrame(entries, "pattern string, category string, listed boolean, changed_at string")
    seen = spark.createDataFrame(captures, "id long, url string, at string")
    found = {r.id: r.categories for r in url_lists.listed_captures(seen, listed, "id", "url", "at").collect()}
    assert found == {1: [], 2: ["spam"], 3: [], 4: ["ads"], 5: [], 6: [], 7: []}


def test_lists_without_captures_or_times(spark):
    listed = spark.createDataFrame([("a.example", "ads", True, "2025-01-01")] * 2, "pattern string, category string, listed boolean, changed_at string")
    seen = spark.createDataFrame([(1, "http://a.example/", None)], "id long, url string, at string")
    found = url_lists.listed_captures(seen, listed, "id", "url", "at")
    assert [(r.id, r.blocked, r.categories) for r in found.collect()] == [(1, False, [])]
    assert url_lists.listed_captures(seen.limit(0), listed, "id", "url", "at").count() == 0
    assert [r.blocked for r in url_lists.listed_captures(seen, listed.limit(0), "id", "url", "at").collect()] == [False]


def test_deep_list_entries_are_met(spark):
    listed = spark.createDataFrame([("a.example/1/2/3/4/5/6", "ads", True, "2025-01-01")], "pattern string, category string, listed boolean, changed_at string")
    captures = [(1, "http://a.example/1/2/3/4/5/6/7", "2025-01-02"), (2, "http://a.example/1/2/3/4/5", "2025-01-02")]
    seen = spark.createDataFrame(captures, "id long, url string, at string")
    found = {r.id: r.categories for r in url_lists.listed_captures(seen, listed, "id", "url", "at").collect()}
    assert found == {1: ["ads"], 2: []}


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = {
        "exact": exact.copy_groups(docs, scratch),
        "near": minhash.near_groups(docs, Scratch(spark, "test")),
        "vectors": forest.linked_vectors(none, Scratch(spark, "test")),
        "likelihood": markov.score_texts(docs, Scratch(spark, "test"), F.lit(True)),
        "mix": mixing.mix_sources(docs, Scratch(spark, "test")),
        "packing": packing.pack_documents(docs),
        "shards": shards.balanced_shards(docs, Scratch(spark, "test"), 4),
        "surrogates": surrogates.replace_entities(docs, Scratch(spark, "test"), "secret"),
    }
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, 0)
    model = quality.QualityVote.fit(spark.createDataFrame([], "text string, label double"))
    assert spark.createDataFrame([("x",)], "text string").select(quality.quality_score(model)).first()[0] == 0.5
