"""Find secrets in text: known formats by pattern, others by how random their characters are.

Everything is SQL expressions. Matches get their places from the lengths of the pieces between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsleuth.llm.graph import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind and pattern of the known formats. Of assignments, the value must have 12 characters.
KINDS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
SYMBOL = "[A-Za-z0-9+/_-]"
#: Strings that may be encoded random bytes: 20 or more characters with their padding. An equals sign before a
#: further symbol is no padding: it parts a name from its value.
PADDED = "|".join(rf"{SYMBOL}{{{4 - n}}}={{{n},}}+(?!{SYMBOL})" for n in range(1, 5))
CANDIDATE = rf"{SYMBOL}{{16}}(?:{SYMBOL}{{4,}}+(?:=++(?!{SYMBOL}))?|{PADDED})"
#: The alphabets they may be written in, smallest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64url": "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
#: Share of non-random strings tolerated among the reported ones of one encoding and length.
FALSE_SHARE = 0.1
#: Strings less likely than this to be random are never reported; about 3 % of random ones are missed by it.
LEAST_P = 0.01


def _spans(kind: str, found: Column, between: Column) -> Column:
    """``kind:start:end`` of each match, comma-joined; places count characters from 0."""
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("n")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("spans"))
    step = lambda done, m: F.struct(
        (done["at"] + m["gap"] + m["n"]).alias("at"),
        F.concat(done["spans"], F.lit(f",{kind}:"), (done["at"] + m["gap"]).cast("string"), F.lit(":"), (done["at"] + m["gap"] + m["n"]).cast("string")).alias("spans"),
    )
    return F.split(F.substring(F.aggregate(pairs, start, step)["spans"], 2, 2**31 - 1), ",")


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds z (logistic approximation)."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), 1.5976 * z + 0.07056 * z * z * z))))


def randomness(token: Column, symbols: Column) -> Column:
    """Chance of a token at least this far from uniformly random characters of its alphabet.

    Three tests: chi-squared of the character counts (too uneven), runs above and below the alphabet's
    middle, and correlation of neighbouring characters (either way); joined by Fisher's method.
    """
    n, k = F.length(token).cast("double"), F.length(symbols).cast("double")
    chars = F.split(token, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), 2.0))
    chi = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    middle = F.floor(k / 2).cast("int")
    sides = F.call_function("translate", token, symbols, F.concat(F.repeat(F.lit("0"), middle), F.repeat(F.lit("1"), (k - middle).cast("int"))))
    turns = (2 * F.length(sides) - F.length(F.replace(sides, F.lit("01"), F.lit(""))) - F.length(F.replace(sides, F.lit("10"), F.lit("")))) / 2
    runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    places = F.transform(chars, lambda c: (F.instr(symbols, c) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12))
    products = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: a * b)
    serial = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / F.sqrt(n - 1)
    chances = [_upper_tail(chi), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial))]
    half = -sum(F.log(F.greatest(F.lit(1e-300), F.least(F.lit(1.0), p))) for p in chances)
    return F.exp(-half) * (1 + half + half * half / 2)


def _alphabet(token: Column) -> Column:
    """The smallest alphabet that covers a token (padding left out) with digits and letters in it, else null."""
    chosen = F.lit(None).cast("string")
    for symbols in reversed(ENCODINGS.values()):
        chosen = F.when(F.translate(token, symbols, "") == "", F.lit(symbols)).otherwise(chosen)
    return F.when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), chosen)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, assign, access, hex, random): the secrets of every whole text, each an array of
    ``kind:start:end`` in order of place; a null text has none.

    ``random`` holds strings of 20 or more characters that look like encoded random bytes. The
    least randomness reported is set per encoding and length, from the strings of the whole corpus:
    random strings spread evenly over all chances, so those above one half tell how many there are, and
    the others above the limit may make up at most FALSE_SHARE.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {**KINDS, "random": CANDIDATE}
    found = docs.select("doc_id", text.alias("text"), *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in patterns.items()))
    none = F.array().cast("array<string>")
    spans = {k: F.when(F.size(f"{k}_found") > 0, _spans(k, F.col(f"{k}_found"), F.split("text", p, -1))).otherwise(none) for k, p in patterns.items()}
    long = F.transform(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(2)), lambda v: F.length(v) >= 12)
    spans["assign"] = F.when(F.size("assign_found") > 0, F.transform(F.filter(F.arrays_zip(spans["assign"].alias("span"), long.alias("long")), lambda m: m["long"]), lambda m: m["span"])).otherwise(none)
    tokens = F.zip_with(spans["random"], "random_found", lambda span, t: F.struct(span.alias("span"), F.rtrim(t, F.lit("=")).alias("token"), _alphabet(F.rtrim(t, F.lit("="))).alias("symbols")))
    listed = stored(found.select("doc_id", *(spans[k].alias(k) for k in KINDS), F.filter(tokens, lambda t: t["symbols"].isNotNull() & (F.length(t["token"]) >= 16)).alias("tokens")), "secrets")
    tested = F.transform("tokens", lambda t: F.struct(t["span"].alias("span"), _group(t["token"], t["symbols"]).alias("like"), randomness(t["token"], t["symbols"]).alias("p")))
    tested = stored(listed.select("doc_id", *KINDS, tested.alias("tokens")), "tested")
    limits = _limits(tested.select(F.explode("tokens").alias("t")).select("t.like", "t.p"))
    least = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map(F.lit(""), F.lit(1.0))
    random = F.transform(F.filter("tokens", lambda t: t["p"] >= F.coalesce(F.try_element_at(least, t["like"]), F.lit(2.0))), lambda t: t["span"])
    return tested.select("doc_id", *KINDS, random.alias("random"))


def _group(token: Column, symbols: Column) -> Column:
    """Encoding size and length, in steps of a quarter of a power of two up to 1024."""
    return F.concat_ws("/", F.length(symbols), F.least(F.lit(40), F.floor(F.log2(F.length(token)) * 4)))


def _limits(tokens: DataFrame, steps: int = 50) -> dict[str, float]:
    """For each kind of token (a few hundred at most), the least chance to report."""
    counted = tokens.groupBy("like", F.least(F.lit(steps - 1), F.floor(F.col("p") * steps)).cast("int").alias("step")).agg(F.count("*"), F.sum((F.col("p") < LEAST_P).cast("int"))).collect()
    limits = {}
    for like in {r[0] for r in counted}:
        n = [0] * steps
        for _, step, rows, refuted in (r for r in counted if r[0] == like):
            n[step] = rows - refuted
        random = 2 * (sum(n[steps // 2 :]) + 1) / steps
        for step in range(steps):
            above = sum(n[step:])
            if above and above - random * (steps - step) <= FALSE_SHARE * above:
                limits[like] = max(LEAST_P, step / steps)
                break
    return limits


def ordered(spans: Column) -> Column:
    """Spans of several kinds by start, then kind as listed, comma-joined."""
    rank = F.create_map(*(F.lit(x) for i, k in enumerate([*KINDS, "random"]) for x in (k, i)))
    keyed = F.transform(spans, lambda s: F.struct(F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"), F.element_at(rank, F.split_part(s, F.lit(":"), F.lit(1))).alias("rank"), s.alias("span")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["span"]), ",")
