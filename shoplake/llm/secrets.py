"""Secrets in texts: known forms by pattern, others by tests of randomness.

Everything here is built from SQL functions. A token without a known form is
a secret if its characters look drawn at random from the alphabet of its
encoding. Three tests give a p-value for "random" each; tokens proven not to
be random, at a false-discovery rate controlled per class of length, go.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Kind, pattern and the group whose length counts, with the least length.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Runs of encoded characters with both letters and digits.
TOKEN = r"(?=[A-Za-z+/_-]{0,64}[0-9])(?=[0-9+/_-]{0,64}[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
SPAN = "array<struct<kind:string,start:int,end:int>>"
#: P-values are counted in bins of equal ratio, so many to a power of ten, down to the least one that is told apart.
BINS_PER_TEN = 100
LEAST_P = 1e-30


def places(text: Column, pattern: str) -> Column:
    """Start and end, in code points, of each match of ``pattern``, from the lengths of what lies between."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(found, F.length).alias("own"),
                         F.slice(F.transform(between, F.length), F.lit(1), F.size(found)).alias("gap"))
    start = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(steps, start, lambda done, s: F.concat(done, F.array(F.struct(
        (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + s["gap"]).alias("start"),
        (F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + s["gap"] + s["own"]).alias("end")))))


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The spans of one form as an array of kind, start and end; most texts take a single scan."""
    sized = F.arrays_zip(places(text, pattern).alias("at"), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("n"))
    own = F.transform(F.filter(sized, lambda s: s["n"] >= least),
                      lambda s: F.struct(F.lit(kind).alias("kind"), s["at"]["start"].alias("start"), s["at"]["end"].alias("end")))
    return F.when(text.rlike(pattern), own).otherwise(F.array().cast(SPAN))


def listed(found: Column) -> Column:
    """``kind:start:end`` by start, then kind as listed, comma-joined."""
    order = {kind: i for i, kind in enumerate([*(f[0] for f in FORMS), "random"])}
    keyed = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(F.create_map(*(F.lit(x) for kv in order.items() for x in kv)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def two_sided(z: Column) -> Column:
    """P-value of a standard normal value, within a millionth of itself however small (Chebyshev fit of erfc)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + x / 2)
    fit = F.lit(0.17087277)
    for c in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806, 0.09678418, 0.37409196, 1.00002368, -1.26551223):
        fit = fit * t + c
    return F.least(F.lit(1.0), t * F.exp(fit - x * x))


def randomness(token: Column) -> Column:
    """P-value for "the characters are drawn uniformly and independently from the token's encoding"."""
    text = F.rtrim(token, F.lit("="))
    n = F.length(text).cast("double")
    # Encodings by what the token holds: hex, base 32, letters and digits, base 64.
    alphabet = (F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "0123456789abcdef").when(text.rlike("^[A-Z2-7]+$"), "abcdefghijklmnopqrstuvwxyz234567")
                .when(text.rlike("^[a-z0-9]+$") | text.rlike("^[A-Z0-9]+$"), "0123456789abcdefghijklmnopqrstuvwxyz")
                .otherwise("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ+/abcdefghijklmnopqrstuvwxyz"))
    one_case = F.length(alphabet) < 64
    size = F.length(alphabet).cast("double")
    read = F.translate(F.when(one_case, F.lower(text)).otherwise(text), "-_", "+/")
    codes = F.transform(F.split(read, ""), lambda c: F.position(c, alphabet).cast("double"))
    # How often a character occurs is what the text loses without it: linear in the length of long tokens.
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(read, c, F.lit(""))), F.lit(2.0)))
    # Pairs of equal characters follow a shifted gamma distribution with their mean, variance and third moment;
    # its cube root is close to normal (Wilson-Hilferty), also where most characters don't occur.
    chance, pairs = 1 / size, (squares - n) / 2
    mean = n * (n - 1) / 2 * chance
    variance = mean * (1 - chance)
    third = variance * (1 - 2 * chance) + n * (n - 1) * (n - 2) * chance * chance * (1 - chance)
    shape = 4 * F.pow(variance, F.lit(3.0)) / (third * third)
    off = pairs - mean - F.signum(pairs - mean) / 2
    gamma = F.greatest(F.lit(0.0), 1 + off / F.sqrt(variance * shape))
    uniform = (F.cbrt(gamma) - (1 - 1 / (9 * shape))) * F.sqrt(9 * shape)
    middle = (size + 1) / 2
    following = F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
    changes = F.size(F.filter(following, lambda p: (p["a"] > middle) != (p["b"] > middle)))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    # Divided by the token's own spread, neighbours' products have no heavier tail than a normal value.
    spread = F.aggregate(codes, F.lit(0.0), lambda s, c: s + (c - middle) * (c - middle))
    first, last = F.element_at(codes, 1) - middle, F.element_at(codes, -1) - middle
    serial = (F.aggregate(following, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
              * F.sqrt(n - 1) / F.sqrt((spread - first * first) * (spread - last * last)))
    return F.least(F.lit(1.0), 3 * F.least(two_sided(uniform), two_sided(runs), two_sided(serial)))


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` is the
    SHA-256 of that list without the kind ``random``. A random token that
    touches a span of a known form isn't listed again. Of the tokens that are
    dropped as not random, about ``rate`` at most are truly random, in every
    class of length (powers of two).

    Only tokens with both a letter and a digit are tested. Random ones without
    a digit are missed: about 3% of base 64 secrets of 20 characters, 0.1% of
    those of 40, and every key from an alphabet of letters alone.

    Null and empty texts have no secrets. Rows with a null or repeated doc_id
    are searched each on its own; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [spans(text, *form).alias(form[0]) for form in FORMS]
    tokens = F.when(text.rlike(TOKEN), F.arrays_zip(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)).alias("token"), places(text, TOKEN).alias("at")))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *own, tokens.alias("tokens"))
    base = F.concat(*(F.col(f[0]) for f in FORMS))
    # What touches a known secret needs no test.
    rest = F.filter("tokens", lambda t: ~F.exists(F.col("base"), lambda b: (b["start"] < t["at"]["end"]) & (t["at"]["start"] < b["end"])))
    tested = F.transform(rest, lambda t: F.struct(
        t["at"]["start"].alias("start"), t["at"]["end"].alias("end"), F.floor(F.log2(F.length(t["token"]).cast("double"))).cast("int").alias("size"),
        F.ceil(F.log10(F.greatest(randomness(t["token"]), F.lit(LEAST_P))) * BINS_PER_TEN).cast("int").alias("bin")))
    found = stored(found.withColumn("base", base).withColumn("tested", tested).drop("tokens", "base"), "secrets")

    # Benjamini-Hochberg on binned p-values: the last bin with p <= rate * tokens up to it / all tokens.
    bins = found.select(F.explode("tested").alias("t")).groupBy("t.size", "t.bin").agg(F.count("*").alias("n"))
    by_size = Window.partitionBy("size")
    limits = (bins.withColumn("all", F.sum("n").over(by_size)).withColumn("below", F.sum("n").over(by_size.orderBy("bin")))
              .where(F.pow(F.lit(10.0), F.col("bin") / BINS_PER_TEN) <= rate * F.col("below") / F.col("all"))
              .groupBy("size").agg(F.max("bin").alias("bin")))
    limit = F.create_map(*(F.lit(int(x)) for r in limits.collect() for x in (r["size"], r["bin"])), F.lit(-1), F.lit(0))
    random = F.transform(F.filter("tested", lambda t: F.coalesce(t["bin"] > F.element_at(limit, t["size"]), F.lit(True))),
                         lambda t: F.struct(F.lit("random").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return found.select("doc_id", *(F.size(f[0]).cast("long").alias(f"n_{f[0]}") for f in FORMS),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.concat(base, F.coalesce(random, F.array().cast(SPAN)))).alias("spans"))
