"""Phrase mining, conversation repair and URL filters against plain versions (all texts are made up)."""

import random
import re
import tracemalloc
from collections import Counter
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supplysentry.llm import phrases, turn_repair, url_filter

DOCS = "doc_id bigint, text string, lang string, phrase string, n int"


def plain_collocations(rows, least, absorbed_percent, most):
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            counts.update((lang, *piece[i : i + k]) for k in range(1, 6) for i in range(len(piece) - k + 1))
    candidates = {g: a for g, a in counts.items() if len(g) > 2 and a >= least}
    result = {}
    for (lang, *phrase), a in candidates.items():
        longer = [b for (other, *p), b in candidates.items() if other == lang and any(p[i : i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1)) and len(p) > len(phrase)]
        if any(100 * b >= absorbed_percent * a for b in longer):
            continue
        cuts = [(counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, _, (l, r) = min((1000 * a * words[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        result.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, words[lang], -s) for lang, found in result.items() for rank, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1))


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(1)
    vocabulary = ["the", "The", "Straße", "new", "york", "a", "é", "of", "漢字", "x" * 40]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\u00a0"]) for _ in range(n))
    rows = [(i, text(rng.randint(0, 80)), rng.choice(["en", "de", None]), "x", None) for i in range(300)]
    rows += [(1, None, "en", None, None), (None, "", None, None, None), rows[0], rows[0], (7, "a a a a a a a a a", "en", None, 1), (8, text(5000), "en", None, 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for least, percent, most in ((20, 100, 2000), (5, 60, 25)):
        got = phrases.collocations(docs, least, percent, most).collect()
        expected = plain_collocations(rows, least, percent, most)
        assert expected and sorted(map(tuple, got)) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_equal_fingerprints_of_other_text_are_told_apart():
    data = np.frombuffer(b"one two one six\n", np.uint8)
    stretch = phrases.Stretch(data, np.array([0]), np.array([5], np.uint64))
    stretch.words[:] = 9  # as if all words had the same fingerprint
    numbers = stretch.numbered()
    assert numbers[0] == numbers[2] and len(set(numbers.tolist())) == 3


def test_many_frequent_phrases_take_little_memory():
    rng = random.Random(2)
    text = " ".join(str(rng.randrange(10**6)) for _ in range(100_000)) + "\n"
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": [text, None, text]})
    all_pass = SimpleNamespace(value=np.full(1 << (phrases.FILTER_BITS - 3), 255, np.uint8))
    tracemalloc.start()
    found = pa.Table.from_batches(phrases._materialised([all_pass] * phrases.LONGEST)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.group_by("words").aggregate([("n", "sum")]).sort_by("words").column("n_sum").to_pylist() == [200_000, *(200_000 - 2 * i for i in range(5))]
    assert peak < 120e6, peak


def plain_repair(initials, faults):
    """Cheapest edits, and of equal ones the first, by trying every edit at every turn."""

    @lru_cache(None)
    def best(i, state, inserts_left):
        found = [(0, "")] if i == len(initials) and state in ("start", "u") else []
        add = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1]))
        wanted = "a" if state == "a" else "u"
        following = "u" if wanted == "a" else "a"
        if inserts_left:
            add(3, "I", best(i, following, inserts_left - 1))
        if i < len(initials):
            add(4, "D", best(i + 1, state, inserts_left))
            if faults[i] not in ("blank", "duplicate"):
                extra, fits = 3 * (faults[i] == "truncated"), initials[i] == wanted
                add(extra + 3 * (not fits), "K" if fits else "R", best(i + 1, following, inserts_left))
                if state == "start" and initials[i] == "s":
                    add(extra, "K", best(i + 1, "after system", inserts_left))
        return min(found, default=(10**9, ""))

    return best(0, "start", 8)


def test_alignment_finds_the_cheapest_and_first_edits():
    rng = random.Random(2)
    for _ in range(3000):
        size = rng.randint(0, 9)
        initials = tuple(rng.choice("uuuaaas x") for _ in range(size))
        faults = tuple(rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(size))
        assert turn_repair.Alignment(list(initials), list(faults)).best() == plain_repair(initials, faults)


def test_conversations_with_known_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Well?"), (2, 5, "user", "Well?"), (2, 8, "assistant", "So it is"),
        (3, None, None, "Who?"), (3, None, "assistant", None),
        (None, 4, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    got = {r.conv_id: r for r in turn_repair.repair_conversations(turns).collect()}
    assert [tuple(t) for t in got[1].turns] == [r[2:] for r in rows[:3]] and (got[1].cost, got[1].audit) == (0, "KKK")
    assert (got[2].gaps, got[2].duplicate, got[2].truncated, got[2].illegal, got[2].cost, got[2].audit) == (2, 1, 1, 1, 7, "KDK")
    assert (got[3].gaps, got[3].blank, got[3].cost, got[3].audit) == (0, 1, 8, "DD")
    assert [tuple(t) for t in got[None].turns] == [("user", ""), ("assistant", "Alone.")]
    others = spark.createDataFrame([(1,), (9,), (None,)], "conv_id bigint")
    report = {r.conv_id: r for r in turn_repair.repair_report(turns, others).collect()}
    assert set(report) == {1, 9, None} and report[9].audit == "" and report[9].repaired_sha256.startswith("e3b0c442") and report[9].cost == 0
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]


def test_rules_decide_by_host_and_path(spark):
    cases = {
        "http://WWW.Example.ORG/es/1?x=/": ("www.example.org", "/es/1", "example.org/es/"),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/"),
        "x://example.org?q": ("example.org", "", None),
        "http://a.com/de/#top": ("a.com", "/de/", "com/de/"),
        "a.com/de/": ("", "", None),
        "http://org/a\nb": ("org", "/a\nb", "org/"),
        None: ("", "", None),
        "http://long.com/" + "é/" * 50000: ("long.com", "/" + "é/" * 50000, None),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id bigint, url string, score string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(cases))] == list(cases.values())
    assert got[0].verdict == "block" and got[1].verdict == "allow" and {r.verdict for r in got.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0


def test_letters_tell_unwanted_sites_that_training_never_saw(spark):
    # Made-up sites that the labelled ones don't hold.
    unwanted = "night-casino casino-bonus sport-bets pills-shop discount-pills adult-films ads-click spam-mail free-casino-spins bets-online".split()
    wanted = "news-archive school-library old-theatre bird-garden river-museum chess-forum film-club town-history weather-maps music-school".split()
    assert not {*unwanted, *wanted} & {*url_filter.UNWANTED, *url_filter.WANTED}
    pages = spark.createDataFrame([(i, f"https://{site}.example.net/en/{i}") for i, site in enumerate(unwanted + wanted)], "page_id bigint, url string")
    got = url_filter.judge_urls(pages, []).collect()
    assert sum((r.verdict == "block") == (r.page_id < len(unwanted)) for r in got) >= 18
    untaught = url_filter.judge_urls(pages, [], url_filter.default_examples(spark).limit(0)).collect()
    assert {r.score for r in untaught} == {0.5}
