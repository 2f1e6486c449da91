"""Find the stored trial that a loosely typed name means.

A name is taken apart into words; each must be a part of the trial's alias, and one
typing error is forgiven in all: a wrong, missing or surplus letter or two neighbours
swapped.  Order, case and separators don't matter, parts may be left out, and versions
and words like "trial" say nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplysentry.operators.quality import canonical_alias

# Words that name no trial.
FILLERS = ("TRIAL", "STUDY", "PROTOCOL", "THE")
# Longer words are only found as they are spelt.
LONGEST_WITH_ERROR = 64

MATCHED, AMBIGUOUS, UNKNOWN = "MATCHED", "AMBIGUOUS", "UNKNOWN"


def name_words(name: Column) -> Column:
    """The distinct words of a name in upper case, without fillers and versions.

    A name written as one word is cut where letters and digits meet.
    """
    words = F.regexp_extract_all(F.upper(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    cut = F.regexp_extract_all(F.upper(name), F.lit(r"\p{L}+|\p{N}+"), 0)
    empty = lambda word: word.isin(*FILLERS) | word.rlike("^V[0-9]+$")
    telling = F.filter(words, lambda word: ~empty(word))
    return F.array_distinct(F.when(F.size(telling) == 1, F.filter(cut, lambda word: ~empty(word))).otherwise(telling))


def spellings(word: Column) -> Column:
    """The word itself and with each one of its letters left out.

    Two words that one typing error tells apart have one of these in common.
    """
    without = lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    places = F.when(F.length(word).between(1, LONGEST_WITH_ERROR), F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, without)))


def typing_errors(a: Column, b: Column) -> Column:
    """0 for equal words, 1 where one typing error tells them apart, else 2."""
    letter = lambda i: F.substring(a, i, F.lit(1))
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), letter(i + 1), letter(i), F.substring(a, i + 2, F.length(a))) == b
    short = F.length(a).between(2, LONGEST_WITH_ERROR) & (F.length(a) == F.length(b))
    places = F.when(short, F.sequence(F.lit(1), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    near = (F.length(a) <= LONGEST_WITH_ERROR) & ((F.levenshtein(a, b, 1) == 1) | F.exists(places, swapped))
    return F.when(a == b, 0).when(near, 1).otherwise(2)


def match_trial_names(requests: DataFrame, aliases: DataFrame) -> DataFrame:
    """``request_number, requested_name, status, trial_alias, typing_errors, candidates`` for every request.

    ``aliases`` holds stored spellings in ``trial_alias``.  The trial with the fewest typing
    errors is taken, and of those the one with the fewest parts left out.  Several equally
    good ones make a name ``AMBIGUOUS``, with all of them in ``candidates``.
    """
    trials = aliases.where("trial_alias is not null").select(canonical_alias(F.col("trial_alias")).alias("alias")).distinct()
    trials = trials.withColumn("parts", name_words(F.col("alias")))
    index = trials.withColumn("part", F.explode("parts")).select("alias", "parts", F.explode(spellings(F.col("part"))).alias("spelling")).distinct()

    # Every word must fit, so looking one up finds all trials in question; the longest one finds the fewest.
    names = requests.select("requested_name").distinct().withColumn("words", name_words(F.col("requested_name")))
    longest = F.array_max(F.transform("words", lambda word: F.struct(F.length(word), word.alias("word"))))["word"]
    looked_up = names.withColumn("spelling", F.explode(spellings(longest)))
    pairs = looked_up.join(index, "spelling").select("requested_name", "words", "alias", "parts").distinct()

    nearest = lambda word: F.array_min(F.transform("parts", lambda part, place: F.struct(typing_errors(word, part).alias("errors"), place.alias("place"))))
    pairs = pairs.withColumn("found", F.transform("words", nearest))
    errors = F.aggregate("found", F.lit(0), lambda total, f: total + f["errors"])
    each_its_own = F.size(F.array_distinct(F.transform("found", lambda f: f["place"]))) == F.size("words")
    fitting = pairs.select("requested_name", F.struct(errors.alias("errors"), (F.size("parts") - F.size("words")).alias("left_out"), "alias").alias("fit"), each_its_own.alias("own"))
    fits = fitting.where("own and fit.errors <= 1").groupBy("requested_name").agg(F.array_sort(F.collect_set("fit")).alias("fits"))
    equally_good = lambda f: (f["errors"] == F.col("fits")[0]["errors"]) & (f["left_out"] == F.col("fits")[0]["left_out"])
    best = fits.select("requested_name", F.col("fits")[0]["errors"].alias("typing_errors"), F.transform(F.filter("fits", equally_good), lambda f: f["alias"]).alias("candidates"))

    count = F.coalesce(F.size("candidates"), F.lit(0))
    return requests.join(best, "requested_name", "left").select(
        "request_number",
        "requested_name",
        F.when(count < 1, UNKNOWN).when(count == 1, MATCHED).otherwise(AMBIGUOUS).alias("status"),
        F.when(count == 1, F.col("candidates")[0]).alias("trial_alias"),
        "typing_errors",
        F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
    )
