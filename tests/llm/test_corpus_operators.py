"""Corpus operators against brute-force versions, library results and odd rows (all texts are made up)."""

import functools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supplysentry.llm import boilerplate, context_tree, mixing, neighbour_graph, pieces, piecewise_hash, quotation, simhash, token_prefixes, toxicity

DOCS = "doc_id bigint, text string, source string, score string, row int"
SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "va", "é", "ß", "qui", "no", "'s", "re"]


def prose(rng, words):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls in every column, empty, blank and long texts, repeated rows and ids; columns named like results."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(40)] + [prose(rng, 9000), "", None, " \t\n", "a", "one two", "  spaced   out \n\n text  "]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, texts[1], "s1", None, None), (None, None, None, None, None), (5, texts[2], "s2", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_fingerprints_equal_a_plain_walk_over_the_sorted_rows(docs, nothing):
    rows = docs.select("doc_id", "text", F.xxhash64("text")).collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    expected = []
    for (doc_id, text, _), (_, following, _) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        own, other, after = map(piecewise_hash.fingerprint, (text, piecewise_hash.edited(text, following), following))
        expected.append((doc_id, len(text), own, other, piecewise_hash.likeness(own, other), piecewise_hash.likeness(own, after)))
    got = piecewise_hash.compare_with_edits(docs).drop("edited_sha256").collect()
    assert ordered(got) == ordered(expected)
    assert piecewise_hash.compare_with_edits(nothing).count() == 0


def test_likeness_tells_edited_texts_from_others():
    rng = random.Random(1)
    a, b = prose(rng, 500), prose(rng, 500)
    near = piecewise_hash.likeness(piecewise_hash.fingerprint(a), piecewise_hash.fingerprint(piecewise_hash.edited(a, b)))
    assert near > 0.35 and piecewise_hash.likeness(piecewise_hash.fingerprint(a), piecewise_hash.fingerprint(b)) < 0.2


def test_mix_meets_targets_with_whole_copies(spark, docs, nothing):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    rng = random.Random(2)
    many = spark.createDataFrame([(i, prose(rng, rng.randint(1, 40)), f"s{min(i % 9, 4)}", None, 0) for i in range(3000)], DOCS)
    sources = mixing.mix(many).join(many, "doc_id").groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).orderBy("source").collect()
    size = {r.source: r["size"] for r in sources}
    weights, target, left = dict(zip(size, (3, 1, 2, 3, 1))), {}, 1.5 * sum(size.values())
    while weights:  # give shares by weight, fix those above the limit, share the rest anew
        level = left / sum(weights.values())
        full = [s for s in weights if level * weights[s] >= 2 * size[s]]
        for s in full or list(weights):
            target[s] = 2 * size[s] if full else level * weights[s]
            left -= target[s]
            del weights[s]
    for r in sources:
        assert r.target == pytest.approx(target[r.source]) and r.taken == pytest.approx(r.target, rel=0.01)
    assert mixing.mixed(docs).columns == docs.columns and mixing.mix(nothing).count() == mixing.mixed(nothing).count() == 0


def test_rates_equal_a_plain_solution(spark):
    rng = random.Random(9)
    sizes = {f"s{i}": Counter(int(math.exp(rng.gauss(4, 1.2))) for _ in range(300)) for i in range(6)}
    shares = [0.2, 0.9, 1.0, 1.7, 1.99966, 2.0]
    total = {s: sum(w * n for w, n in c.items()) for s, c in sizes.items()}
    table = spark.createDataFrame([(s, w, n) for s, c in sizes.items() for w, n in c.items()], "source string, size bigint, documents bigint")
    targets = spark.createDataFrame([(s, total[s], share * total[s]) for s, share in zip(sizes, shares)], "source string, size bigint, target double")
    rates = {(r.source, r["size"]): r.rate for r in mixing.entropy_balanced_rates(table, targets).collect()}
    for (source, counts), share in zip(sizes.items(), shares):
        low, high = -1.0, 1.0  # the multiplier by halving
        taken = lambda m: sum(n * w * min(2.0, math.exp(min(m * w, 50))) for w, n in counts.items())
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if taken(middle) < share * total[source] else (low, middle)
        for w in counts:
            expected = 2.0 if share == 2.0 and w else min(2.0, math.exp(min(high * w, 50)))
            assert rates[source, w] == pytest.approx(expected, abs=2e-3)
    assert len({round(rates["s1", w], 6) for w in sizes["s1"]}) > 50
    with pytest.raises(ArithmeticError):
        mixing.entropy_balanced_rates(table, targets, max_steps=2)


def test_names_used_inside_may_be_columns(spark):
    table = spark.createDataFrame([(i, "some words here", "s", 1, 2, 3) for i in range(9)], "doc_id bigint, text string, source string, _id int, copy int, size int")
    assert mixing.mixed(table).columns == table.columns and mixing.mixed(table).count() > 9


def test_prefix_counts_equal_the_library_on_every_prefix(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    with open(path, "rb") as file:
        counter = token_prefixes.PrefixCounter(file.read())
    rng = random.Random(4)
    parts = ["'s", "'ll", "'re", " ", "  ", "\n", "\t", "\x85", "\xa0", "　", "Hello", "12", "é", "漢字", "<|endoftext|>", "<|end", "!!", "==== ", "😀"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))
        assert counter.counts(text).tolist() == [count(text[:i]) for i in range(len(text) + 1)], repr(text)
    got = token_prefixes.token_prefixes(docs, path)
    kept = got.select("doc_id", token_prefixes.token_count().alias("n"), token_prefixes.longest_prefix(5).alias("kept"))
    texts = docs.select("doc_id", "text").collect()
    assert ordered(kept.select("doc_id", "n").collect()) == ordered((d, count(t or "")) for d, t in texts)
    assert token_prefixes.token_prefixes(nothing, path).count() == 0


def test_quotes_rebuild_threads(spark):
    first, second = "Shall we meet?\n\nI am free on Monday.", "Monday is fine."
    rows = [
        (1, first, 0),
        (2, "> Shall we meet?\n>\n> I am free on Monday.\n\n" + second, 0),
        (3, "> > Shall we  MEET?\n> Monday is fine.\nSee you then.", 0),
        (4, ">> lost words\n> I am free on Monday.\nMe too.", 0),
        (5, None, 0),
        (6, "> nobody wrote this\nHello", 0),
        (3, "> > Shall we  MEET?\n> Monday is fine.\nSee you then.", 1),
        (None, "> Monday is fine.\nno id", 0),
    ]
    got = quotation.conversations_from_quotes(spark.createDataFrame(rows, "message_id bigint, text string, depth int")).collect()
    assert ordered(got) == ordered([(1, 0, 1, None, first), (1, 1, 2, 1, second), (1, 2, 3, 2, "See you then."), (1, 1, 4, 1, "Me too."), (5, 0, 5, None, ""), (6, 0, 6, None, "Hello")])


def test_repeated_words_are_answered_where_they_were_last_said(spark):
    # Made-up threads that all begin alike and end with the same thanks, over several partitions.
    rows, expected = [], []
    for first in range(0, 3000, 10):
        texts = ["Any news?", "> Any news?\nNot yet.", f"> > Any news?\n> Not yet.\nPlan {first}.\n\nThanks.", f"> Plan {first}.\n>\n> Thanks.\nThanks."]
        rows += [(first + i, t) for i, t in enumerate(texts)]
        expected += [(first, i, first + i, first + i - 1 if i else None) for i in range(4)]
    # Only the first of these was said, long before most of the quotes.
    rows += [(5000, "Who comes?")] + [(5001 + i, f"> Who comes?\nGuest {i}") for i in range(2000)]
    expected += [(5000, 0, 5000, None)] + [(5000, 1, 5001 + i, 5000) for i in range(2000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = quotation.conversations_from_quotes(spark.createDataFrame(rows, "message_id bigint, text string")).drop("text").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ordered(got) == ordered(expected)


def test_pieces_equal_the_library_and_decode_to_the_text(docs, nothing):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = pieces.encode_and_decode(docs, path).collect()
    assert ordered((r.doc_id, r.ids, r.decoded) for r in got) == ordered((d, ids := library.encode(t or ""), library.decode(ids)) for d, t in docs.select("doc_id", "text").collect())
    encoder = pieces.PieceEncoder(open(path, "rb").read())
    for word in ("▁thelongestwordinthewholetext", "▁▁▁aaaaaaaa", "▁naïve漢字\n"):
        assert encoder._merge_long(word) == encoder._merge_short(word)
        assert encoder.merge(word) == library.encode(word[1:])
    assert pieces.encode_and_decode(nothing, path).count() == 0
    encoder.costs.clear()  # now nothing merges
    with pytest.raises(ValueError, match="▁hello"):
        encoder.encode(["hello"])


def groups_by_brute_force(prints):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                root[find(a)] = find(b)
    return {frozenset(p for p in prints if find(p) == r) for r in {find(p) for p in prints}}


@pytest.mark.parametrize("pairs_up_to", [64, 1])
def test_close_fingerprints_reach_the_same_groups(spark, monkeypatch, pairs_up_to):
    rng = random.Random(5)
    prints = {0, -1} | {rng.getrandbits(63) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            p ^= (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))
            prints.add(p)
    monkeypatch.setattr(simhash.close_fingerprints, "__defaults__", (2, 4, pairs_up_to))
    rows = simhash.fingerprint_groups(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    found = {frozenset(r.fingerprint for r in rows if r.root == root) for root in {r.root for r in rows}}
    assert found == groups_by_brute_force(prints)


def test_near_duplicates_and_what_is_kept(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count() and {r.component_id for r in rows if r.fingerprint == "0" * 16} == {41}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in rows})
    assert simhash.near_duplicates(nothing).count() == simhash.one_per_group(nothing).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, nothing):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        text = prose(rng, 60) + (" zorbad gruntface " if toxic else "") + prose(rng, 20)
        rows.append((i, text, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.toxicity(table, table.select("doc_id", "toxic")).join(table, "doc_id").where("held_out").collect()
    assert len(scored) > 200 and sum(r.predicted == r.toxic for r in scored) / len(scored) > 0.97
    odd = toxicity.toxicity(docs, table.select("doc_id", F.lit(None).cast("int").alias("toxic"))).collect()
    assert len(odd) == docs.count() and all(0 <= r.score < 0.7 for r in odd)
    assert toxicity.toxicity(nothing, table).count() == 0


def test_context_tree_scores(spark, docs, nothing, monkeypatch):
    training = F.col("doc_id") % 3 != 1
    rows = context_tree.score_texts(docs, training).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    source = docs.select("doc_id", "text").collect()
    counts = Counter(w for d, t in source if d is not None and d % 3 != 1 for w in tokens(t))
    total = sum(counts.values())
    base = lambda text: round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text)), 6)
    assert ordered((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == ordered(
        (d, len(tokens(t)), sum(w in counts for w in tokens(t)), total, base(t)) for d, t in source
    )
    # With hardly anything at hand, joins give the same scores.
    monkeypatch.setattr(context_tree, "AT_HAND", {"bytes": 50, "words": 5})
    joined = context_tree.score_texts(docs, training).collect()
    assert ordered((r.doc_id, round(r.score, 6), round(r.base_score, 6)) for r in joined) == ordered((r.doc_id, round(r.score, 6), round(r.base_score, 6)) for r in rows)
    assert context_tree.score_texts(nothing, training).count() == 0


def test_context_tree_learns_what_a_whole_word_tells(spark):
    # Made-up words whose last letter repeats the first one, five letters before.
    rows = [(i, " ".join([["amnopa", "bmnopb"][(i + j) % 2] for j in range(41)])) for i in range(20)] + [(100, "amnopa"), (101, "amnopb")]
    scores = {r.doc_id: r.score for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 100).collect()}
    assert scores[100] > scores[101] + 1


def test_context_tree_gives_each_context_a_distribution():
    rng = np.random.default_rng(1)
    text = bytes(rng.choice(list(b"abcab \n"), 400))
    contexts = {text[i - context_tree.DEPTH : i] for i in range(context_tree.DEPTH, 60)}
    key = lambda context, byte: int.from_bytes(context[::-1] + bytes([byte]), "big")
    seen = Counter(key(text[i - context_tree.DEPTH : i], text[i]) for i in range(context_tree.DEPTH, len(text)))
    keys = np.array(sorted({key(c, b) for c in contexts for b in range(256)} | set(seen)))
    levels = context_tree.tree(keys, np.array([seen[k] for k in keys.tolist()]), context_tree.DEPTH, 1)
    top = [levels[-1], context_tree._shorter(levels[-1])]
    chance = dict(zip(keys.tolist(), 10 ** context_tree.log10_probabilities(keys, np.array([seen[k] for k in keys.tolist()]), context_tree.DEPTH, top)))
    for context in contexts:
        assert sum(chance[key(context, b)] for b in range(256)) == pytest.approx(1)


def plain_tree_scores(texts, training):
    """Log10 probability of each text, one bit after the other, by following the mixing rule recursively."""
    steps = lambda text: [(text[i - 6 : i], text[i], k) for i in range(6, len(text)) for k in range(8)]
    seen, longer = {}, {}
    for text in (t for t, teaches in zip(texts, training) if teaches):
        for context, byte, k in steps(text):
            for d in range(7):
                node = (context[6 - d :], byte >> (8 - k), k)
                seen.setdefault(node, [0, 0])[byte >> (7 - k) & 1] += 1
                if d:
                    longer.setdefault((context[7 - d :], *node[1:]), set()).add(node)
    kt = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.lgamma(sum(n) + 1) - math.log(math.pi)

    @functools.cache
    def weighted(node):
        if len(node[0]) == 6:
            return kt(seen[node])
        below = sum(map(weighted, longer[node]))
        return np.logaddexp(kt(seen[node]), below) - math.log(2)

    def chance(context, byte, k, d=0):
        node = (context[6 - d :], byte >> (8 - k), k)
        n = seen.get(node, [0, 0])
        own = (n[byte >> (7 - k) & 1] + 0.5) / (sum(n) + 1)
        if d == 6 or (context[5 - d :], *node[1:]) not in seen:
            return own
        share = math.exp(kt(n) - math.log(2) - weighted(node))
        return share * own + (1 - share) * chance(context, byte, k, d + 1)

    return [sum(math.log10(chance(*step)) for step in steps(text)) for text in texts]


def test_counts_handed_on_early_add_up(odd_rows, monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array([r[1] for r in odd_rows]), pa.array([i % 3 > 0 for i in range(len(odd_rows))])], names=["text", "training"])
    tables = []
    for keys_at_once in (1_000_000, 300):
        monkeypatch.setattr(context_tree, "KEYS_AT_ONCE", keys_at_once)
        tallied = pa.Table.from_batches(context_tree._tally(iter([batch] * 6)))
        tables.append((tallied.num_rows, pa.Table.from_batches(context_tree._merged(iter(tallied.sort_by("part").to_batches())))))
    assert tables[1][0] > 2 * tables[0][0] and tables[0][1].equals(tables[1][1])


def test_context_tree_equals_a_plain_recursion(spark, docs):
    rows = docs.where("length(text) < 400").select("doc_id", "text").collect()
    texts = [b"\n" * 6 + b" ".join(r.text.encode().lower().split()) + b"\n" for r in rows]
    expected = plain_tree_scores(texts, [r.doc_id is not None and r.doc_id % 3 != 1 for r in rows])
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = context_tree.score_texts(table, F.col("doc_id") % 3 != 1).collect()
    assert ordered((r.doc_id, round(r.score, 6)) for r in got) == ordered((r.doc_id, round(e, 6)) for r, e in zip(rows, expected))


def test_boilerplate_goes_and_copies_stay(spark, docs, nothing):
    notice, copied = "All of this is free to use.", "A whole text\nthat many sites took over."
    rows = [(i, f"Own words {i}.\n {notice}\n\nMore {i}.", f"s{i}", None, 0) for i in range(12)]
    rows += [(100 + i, copied, f"s{i}", None, 0) for i in range(12)] + [(200 + i, f"seen {i}\non few sites", f"s{i % 9}", None, 0) for i in range(30)]
    rows += [(300, None, "s1", None, 0), (301, notice, "s1", None, 0)]
    table = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(table).collect()}
    assert got == {i: f"Own words {i}.\n\nMore {i}." if i < 100 else text for i, text, *_ in rows}
    assert boilerplate.without_boilerplate(docs).columns == docs.columns and boilerplate.without_boilerplate(docs).count() == docs.count()
    assert boilerplate.without_boilerplate(nothing).count() == 0


def test_boilerplate_counts_the_sites_of_all_copies(spark):
    # Made-up pages: two texts share a notice, and only their copies bring it to many sites.
    notice = "Printed with kind permission."
    rows = [(i, f"First page.\n{notice}", f"s{i % 11}", None, 0) for i in range(22)] + [(50, f"Second page.\n{notice}", "s0", None, 0)]
    rows += [(100 + i, f"Other page {i % 2}.\nSeen on nine sites.", f"s{i % 9}", None, 0) for i in range(36)]
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.removesuffix(f"\n{notice}") for i, text, *_ in rows}


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] + [1.0] * 15, 0), (5060, [None] + [1.0] * 15, 0), (None, [1.0] * 16, 0), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int")
    got = {}
    for r in neighbour_graph.nearest(table, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        hits += len(set(best.tolist()) & set(got[q].values()))
        assert sorted(got[q]) == list(range(1, 21)) and q not in got[q].values()
    assert len(got) == 150 and hits >= 0.9 * 150 * 20
    assert neighbour_graph.nearest(table.limit(0), F.lit(True)).count() == 0


def unequal_vectors(spark, size, longest):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((size, 12))
    vectors *= rng.uniform(1, longest, (size, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>"), scores


def test_largest_inner_products_of_unequal_vectors(spark):
    table, scores = unequal_vectors(spark, 3000, 4)
    found = neighbour_graph.nearest(table, F.col("vec_id") % 20 == 0).collect()
    assert sum(r.vec_id in np.argsort(-scores[r.query_id])[:20] for r in found) >= 0.9 * 150 * 20


def test_descent_mends_a_rough_graph(spark, monkeypatch):
    table, scores = unequal_vectors(spark, 1500, 1)
    monkeypatch.setattr(neighbour_graph, "CELL", 48)
    monkeypatch.setattr(neighbour_graph, "GROUPINGS", 2)

    def right():
        graph = neighbour_graph.build_graph(neighbour_graph.usable(table), 1)
        ids = {r.node: r.ids[0] for r in graph.nodes.select("node", "ids").collect()}
        return np.mean([ids[e.other] in np.argsort(-scores[ids[r.node]])[:24] for r in graph.lists.collect() for e in r.near])

    mended = right()
    monkeypatch.setattr(neighbour_graph, "MOST_STEPS", 0)
    assert mended > 0.9 and right() < 0.6


def test_shards_are_searched_in_blocks_without_moving_vectors_in_each_step(spark, monkeypatch):
    table, scores = unequal_vectors(spark, 2000, 2)
    monkeypatch.setattr(neighbour_graph, "SHARD", 500)
    monkeypatch.setattr(neighbour_graph, "QUERIES", 40)
    found = neighbour_graph.nearest(table, F.col("vec_id") % 20 == 0)
    plan = found._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("Exchange") <= 5
    rows = found.collect()
    assert len({(r.query_id, r["rank"]) for r in rows}) == len(rows) == 2000
    assert sum(r.vec_id == np.argsort(-scores[r.query_id])[r["rank"] - 1] for r in rows) >= 0.9 * 2000
    assert all(r.score == pytest.approx(scores[r.query_id, r.vec_id]) for r in rows)


def test_vectors_with_missing_numbers_at_the_end(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, [0.0, 1.0, 5.0]), (3, [0.0, 0.0])]
    got = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]


def test_boilerplate_equals_a_plain_count_of_sites(spark):
    # Made up for the test: one line on every page, lines on about 10 sites, and many copies of one text.
    rng = random.Random(3)
    rows = [(1000, None, "s1"), (1001, "", None)]
    for i in range(1000):
        near = [f"near {k}" for k in range(40) if i % 20 < 6 + k % 9 and rng.random() < 0.3]
        text = "\n".join([f"line {rng.randrange(10**6)}", "everywhere", *near]) if i % 3 else "one copied page\neverywhere\nnear 1"
        rows.append((i, text, f"s{i % 20}"))
    sites, texts = {}, {}
    for _, text, site in rows:
        for line in {part.strip() for part in (text or "").split("\n")} - {""}:
            sites.setdefault(line, set()).add(site)
            texts.setdefault(line, set()).add(text)
    shared = {line for line in sites if len(sites[line] - {None}) >= 10 and len(texts[line]) > 1}
    assert 2 < len(shared) < 41

    def plain(text):
        kept = [line for line in (text or "").split("\n") if line.strip() not in shared]
        return "\n".join(kept) if any(line.strip() for line in kept) else text

    cleaned = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {doc_id: plain(text) for doc_id, text, _ in rows}
