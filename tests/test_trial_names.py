"""Loosely typed trial names (all made up) against a comparison of all pairs."""

import random
import re

import pytest

from supplysentry.operators.trial_names import match_trial_names

ALIASES = ["CT-1234-ABC", "ct-1234-abc ", "CT-1243-XYZ", "CT-9876-ABD", "CT-5555-XYZ", "CT-12-QRS", "XR-777", "XR-777-LMN", None]


def words(name):
    found = [w for w in re.findall(r"[^\W_]+", name.upper()) if w not in ("TRIAL", "STUDY", "PROTOCOL", "THE") and not re.fullmatch("V[0-9]+", w)]
    if len(found) == 1:
        found = [w for w in re.findall(r"[^\W\d_]+|\d+", name.upper()) if w not in ("TRIAL", "STUDY", "PROTOCOL", "THE") and not re.fullmatch("V[0-9]+", w)]
    return list(dict.fromkeys(found))


def distance(a, b):
    d = {(i, j): max(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def best_of_all(name):
    fits = []
    for alias in sorted({a.strip().upper() for a in ALIASES if a}):
        typed, parts = words(name), words(alias)
        found = [min((min(distance(w, p), 2), i) for i, p in enumerate(parts)) for w in typed]
        if typed and sum(e for e, _ in found) <= 1 and len({i for _, i in found}) == len(typed):
            fits.append((sum(e for e, _ in found), len(parts) - len(typed), alias))
    return [alias for errors, left_out, alias in sorted(fits) if (errors, left_out) == min(fits)[:2]]


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([(a,) for a in ALIASES], "trial_alias string")


def test_names_resolve_as_when_all_trials_are_compared(spark, aliases):
    rng = random.Random(1)
    names = ["", " - ", "the trial", "ct", "xyz", "trial 777", "v2", "CT–1234–ABC", "abc/1234 (ct)", "CT1234ABC_v3", "ct 1234 abc lmn", "x" * 5000]
    for _ in range(400):
        parts = rng.choice([a for a in ALIASES if a]).strip().split("-")
        rng.shuffle(parts)
        name = list(rng.choice("-_ /").join(parts[: rng.randint(1, 3)]))
        i = rng.randrange(len(name))
        for _ in range(rng.randint(0, 2)):
            name[i : i + 2] = rng.choice([name[i : i + 2][::-1], [rng.choice("AB12X")] + name[i + 1 : i + 2], name[i + 1 : i + 2], [*name[i : i + 2], "7"]])
        names.append("".join(name))
    requests = spark.createDataFrame([(f"R{i}", name) for i, name in enumerate(names)], "request_number string, requested_name string")
    got = {r.request_number: r for r in match_trial_names(requests, aliases).collect()}
    assert len(got) == len(names)
    for i, name in enumerate(names):
        row, expected = got[f"R{i}"], best_of_all(name)
        assert row.candidates == expected, name
        assert row.status == ("UNKNOWN", "MATCHED", "AMBIGUOUS")[min(2, len(expected))]
        assert row.trial_alias == (expected[0] if len(expected) == 1 else None)
    assert {r.status for r in got.values()} == {"UNKNOWN", "MATCHED", "AMBIGUOUS"}


def test_typical_names(spark, aliases):
    cases = {"Study CT 9876": "CT-9876-ABD", "ct-1234-bac": "CT-1234-ABC", "CT-1243-XYZ_v5": "CT-1243-XYZ", "trial qrs": "CT-12-QRS", "777": "XR-777", "YY-1234-ABC": None}
    requests = spark.createDataFrame([(n, n) for n in cases], "request_number string, requested_name string")
    assert {r.request_number: r.trial_alias for r in match_trial_names(requests, aliases).collect()} == cases
