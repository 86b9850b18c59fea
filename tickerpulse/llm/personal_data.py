"""Personal data in texts: fixed patterns, and credentials found by voting labellers.

E-mail addresses, IP addresses, card and phone numbers follow exact patterns.
Keys and passwords have no fixed form, so three labellers vote on every
candidate: its shape (a pattern), its first letters (a list of known
prefixes) and the words before it (the context). Expectation maximisation
estimates how reliable each one is, and its soft labels train a classifier
on the candidate's own make-up that decides every span.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.storage import stored
from tickerpulse.llm.weak_supervision import fit_reliability

#: Patterns by kind, in the order in which spans are listed. Possessive repeats and the look-behind only
#: keep the search linear: a match starts where a run starts or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Runs of 12 or more letters, digits, ``_`` and ``-`` with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+"
#: How issued keys begin.
KEY_PREFIXES = ["AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk_live_", "sk-", "xoxb-", "xoxp-", "glpat-"]
NAMED = r"(?i)(?:pass(?:word|wd)?|secret|token|api[_-]?key|access[_-]?key|credential)\w*[\"']?\s{0,3}[:=]\s{0,3}[\"']?$"
#: Characters before a candidate that the context labeller sees.
CONTEXT = 40
#: Matches whose offsets are summed together.
BLOCK = 256
SPAN = "array<struct<start:int,stop:int,value:string,before:string>>"


def _spans(text: Column, pattern: str, worth: Column) -> Column:
    """All matches of ``pattern`` from left to right with code-point offsets; none where ``worth`` is false.

    Offsets are first summed within blocks of matches and then over the blocks.
    Every step copies what its sum has gathered so far, so one sum over all
    matches would cost the square of their number.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(stop.alias("at"), F.array_append(seen["spans"], span).alias("spans"))

    def in_block(pairs: Column, block: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(F.slice(pairs, block * BLOCK + 1, F.lit(BLOCK)), begin, step)

    def moved(seen: Column, block: Column) -> Column:
        spans = F.transform(
            block["spans"],
            lambda s: F.struct((s["start"] + seen["at"]).alias("start"), (s["stop"] + seen["at"]).alias("stop"), s["value"].alias("value"), s["before"].alias("before")),
        )
        return F.struct((seen["at"] + block["at"]).alias("at"), F.array_append(seen["blocks"], spans).alias("blocks"))

    def placed(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int")), lambda block: in_block(pairs, block))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, begin, moved)["blocks"])

    # As the only element of an array, the matches are searched once and not again for every block.
    return F.when(worth, F.transform(F.array(pairs), placed)[0]).otherwise(F.array().cast(SPAN))


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(value: Column) -> Column:
    """16 to 19 digits with a right check digit (Luhn)."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    doubled = F.transform(backwards, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.when(F.length(digits).between(16, 19), F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)


def _candidate_votes(span: Column) -> Column:
    """Votes of the labellers, and the make-up that the classifier sees, as one key."""
    value = span["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    changes = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0]", ""))  # runs of digits
    shape = F.when(value.rlike("^([0-9a-f]{16,}|[0-9A-Z]{16,}|(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]{20,})$"), 1).when(value.rlike("[a-z]{5}"), -1).otherwise(0)
    prefix = F.when(F.array_contains(F.transform(F.array(*map(F.lit, KEY_PREFIXES)), lambda p: F.startswith(value, p)), True), 1).otherwise(0)
    context = F.when(span["before"].rlike(NAMED), 1).otherwise(0)
    make_up = [F.least(F.length(value), F.lit(47)) / 8, F.least(changes, F.lit(4)), 4 * digits / F.length(value), value.contains("-")]
    return F.concat_ws(",", *(v.cast("int").cast("string") for v in [shape, prefix, context, *make_up]))


def _train(candidates: dict[str, int]) -> dict[str, float]:
    """Probability that a candidate with each key is a credential.

    The labellers' posterior gives every key a soft label. Naive Bayes over
    the make-up learns from the labels, and its odds join the labellers'.
    """
    rows = [(tuple(map(int, key.split(","))), n) for key, n in candidates.items()]
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for values, n in rows:
        patterns[values[:3]] += n
    model = fit_reliability(patterns, 3)
    yes, no, total = defaultdict(float), defaultdict(float), [0.0, 0.0]
    for values, n in rows:
        label = model.posterior(values[:3])
        total = [total[0] + n * label, total[1] + n * (1 - label)]
        for trait in enumerate(values[3:]):
            yes[trait] += n * label
            no[trait] += n * (1 - label)
    out = {}
    for (values, _), key in zip(rows, candidates, strict=True):
        odds = sum(math.log((yes[t] + 1) / (total[0] + 8) * (total[1] + 8) / (no[t] + 1)) for t in enumerate(values[3:]))
        label = min(1 - 1e-9, max(1e-9, model.posterior(values[:3])))
        out[key] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds / 2 + math.log(label / (1 - label))))))
    return out


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, email, ip, card, phone, secret)``: arrays of spans with start, stop (exclusive) and value.

    Offsets count code points of the whole text. Matches of one kind do not
    overlap and are taken from the left; a match that fails its check (number
    range, check digit, number of digits) is dropped. A null text has no
    spans; repeated rows give repeated results; an empty table gives no rows.
    """
    text = F.col("text")
    texts = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digit = text.rlike("[0-9]")
    candidates = F.transform(_spans(text, CANDIDATE, digit), lambda s: F.struct(s["start"], s["stop"], s["value"], _candidate_votes(s).alias("key")))

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["value"]))

    found = stored(
        texts.select(
            id_col,
            plain(_spans(text, EMAIL, text.contains("@"))).alias("email"),
            plain(F.filter(_spans(text, IP, text.rlike(r"[0-9]\.[0-9]")), lambda s: _is_ip(s["value"]))).alias("ip"),
            plain(F.filter(_spans(text, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")), lambda s: _is_card(s["value"]))).alias("card"),
            plain(F.filter(_spans(text, PHONE, text.contains("+")), lambda s: _is_phone(s["value"]))).alias("phone"),
            candidates.alias("candidates"),
        ),
        "personal-data",
    )
    counted = found.select(F.explode("candidates.key").alias("key")).groupBy("key").count()
    secret = [key for key, p in _train({r["key"]: r["count"] for r in counted.collect()}).items() if p >= 0.5]  # keys have few values each
    sure = F.filter("candidates", lambda s: s["key"].isin(secret) if secret else F.lit(False))
    return found.withColumn("secret", plain(sure)).drop("candidates")
