"""Finds secrets in texts: by their usual forms, and by a battery of randomness tests. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, saved

#: Kinds of spans in the order in which they are listed, with their patterns and what a match must fulfil.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
               lambda m: F.length(F.regexp_extract(m, r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""", 1)) >= 12),
    "access": (r"AKIA[A-Z0-9]{14,}", None),
    "hex": (r"[0-9a-f]{16,}", None),
}
#: Encodings from the narrowest on: name, the characters a string of it may have, and its symbols in order.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    ("hex", r"[0-9a-f]+", DIGITS + LOWER[:6]),
    ("upper_hex", r"[0-9A-F]+", DIGITS + LOWER[:6].upper()),
    ("upper", r"[A-Z]+", LOWER.upper()),
    ("lower", r"[a-z]+", LOWER),
    ("base32", r"[A-Z2-7]+", LOWER.upper() + "234567"),
    ("base36", r"[0-9a-z]+", DIGITS + LOWER),
    ("letters", r"[A-Za-z]+", LOWER.upper() + LOWER),
    ("base64", r"[A-Za-z0-9+/_-]+", LOWER.upper() + LOWER + DIGITS + "+/"),
]
#: Chance that two letters of ordinary text are equal, and that two digits of ordinary numbers are.
TEXT_REPEAT = 0.066
#: Strings of these lengths and more are tested together, those without a digit apart from the others, as most of them
#: are ordinary words; the false-discovery rate holds in each group.
LENGTHS = (20, 32, 64, 128)


def found_spans(text: Column, kind: int, pattern: str, passes) -> Column:
    """Leftmost, non-overlapping matches as ``(start, kind, end, match)``, offsets in code points.

    Spark has no function for the places of all matches; they follow from the lengths of the
    matches and of what lies between them.
    """
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = lambda s: s["at"] + F.length(s["gap"])
    spans = F.aggregate(
        F.arrays_zip(matches.alias("m"), F.slice(between, 1, F.size(matches)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>").alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["gap"]) + F.length(x["m"])).alias("at"),
            F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
                (s["at"] + F.length(x["gap"]) + F.length(x["m"])).alias("end"), x["m"].alias("match")))).alias("spans")),
        lambda s: s["spans"])
    spans = F.when(F.size(matches) > 0, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>"))
    return F.filter(spans, lambda s: passes(s["match"])) if passes else spans


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal number exceeds ``z`` (logistic approximation, within 0.0002 near the middle)."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z))


def battery(value: Column) -> Column:
    """Tests of one string: the chance of its evenness if it were ordinary text, and of its order if it were random."""
    branches = None
    n = F.length(value).cast("double")
    for _, chars, symbols in ENCODINGS:
        k = len(symbols)
        plain = F.translate(value, "-_", "+/") if k == 64 else value
        # Chi-squared distance from an even use of the symbols, against what ordinary text would have.
        squares = F.aggregate(F.array_distinct(F.split(plain, "")), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(plain, c, F.lit(""))), F.lit(2)))
        chi = squares * k / n - n
        skew = max(0.5, k * TEXT_REPEAT - 1)
        as_text = normal_tail(-(chi - (k - 1 + n * skew)) / F.sqrt(2 * (k - 1 + 2 * n * skew)))
        even = normal_tail((chi - (k - 1)) / F.sqrt(F.lit(2.0 * (k - 1))))
        # Runs of symbols from the alphabet's lower and upper half.
        halves = F.translate(plain, symbols, "0" * (k // 2) + "1" * (k - k // 2))
        ones = n - F.length(F.replace(halves, F.lit("1"), F.lit("")))
        expected = 2 * ones * (n - ones) / n + 1
        runs = F.size(F.split(halves, "(?<=0)(?=1)|(?<=1)(?=0)"))
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
        order = 2 * normal_tail(F.abs((runs - expected) / spread))
        # Correlation of each symbol with the next.
        numbers = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: (F.instr(F.lit(symbols), c) - 1).cast("double"))
        mean = F.lit((k - 1) / 2)
        together = F.aggregate(F.zip_with(F.slice(numbers, F.lit(1), F.size(numbers) - 1), F.slice(numbers, F.lit(2), F.size(numbers) - 1), lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda s, x: s + x)
        serial = 2 * normal_tail(F.abs(together / ((k * k - 1) / 12) / F.sqrt(n)))
        result = F.struct(as_text.alias("as_text"), F.least(even, order, serial).alias("random"))
        test = F.regexp_like(value, F.lit(f"^{chars}$"))
        branches = F.when(test, result) if branches is None else branches.when(test, result)
    return branches


def find_secrets(docs: DataFrame, false_share: float = 0.01, least_random: float = 0.001) -> DataFrame:
    """``doc_id, base, random`` for every row: spans of the usual forms, and further spans that only their randomness gives away.

    Spans are ``(start, kind, end)`` in code points of the whole text, the end exclusive; ``kind`` counts
    through ``FORMS``, random ones come after. A further candidate is a string of 20 or more characters
    that some encoding allows and no usual form overlaps. Its symbols are tested for
    an even use, for runs and for serial correlation. It is reported if none of these speaks
    against a random string, and if ordinary text would so rarely be as even that, among all
    strings of its group in the corpus, at most ``false_share`` of the reported ones should be false.

    A null text counts as an empty one and has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[found_spans(F.col("text"), k, *form) for k, form in enumerate(FORMS.values())])
    free = lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    long = found_spans(F.col("text"), len(FORMS), r"[A-Za-z0-9+/_-]{20,}", None)
    spans = docs.select("doc_id", text.alias("text")).select("doc_id", base.alias("base"), long.alias("long"))
    tested = F.transform(F.filter("long", free), lambda c: F.struct(
        c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"),
        (sum((F.length(c["match"]) >= n).cast("int") for n in LENGTHS)
         + F.when(F.regexp_like(c["match"], F.lit("[0-9]")), 0).otherwise(len(LENGTHS))).alias("size"), battery(c["match"]).alias("p")))
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    spans = saved(spans.select("doc_id", F.transform("base", plain).alias("base"), tested.alias("long")), "secret-candidates")

    # Benjamini and Hochberg's rule on counts of rounded chances: a few hundred rows, whatever the corpus.
    bin_ = lambda p: F.floor(-10 * F.log10(F.greatest(p["as_text"], F.lit(1e-30))))
    tests = spans.select(F.explode("long").alias("c")).groupBy(F.col("c.size").alias("size"), bin_(F.col("c.p")).alias("bin")).agg(F.count("*").alias("n"))
    rarer = Window.partitionBy("size").orderBy(F.desc("bin"))
    limits = tests.withColumn("found", F.sum("n").over(rarer)).withColumn("all", F.sum("n").over(Window.partitionBy("size"))).filter(
        F.pow(F.lit(10.0), -F.col("bin") / 10) * F.col("all") <= false_share * F.col("found")).groupBy("size").agg(F.min("bin").alias("bin"))
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct("size", "bin"))).alias("limits"))
    rare = lambda c: (bin_(c["p"]) >= F.element_at("limits", c["size"])) & (c["p"]["random"] >= least_random)
    return spans.join(F.broadcast(limits), how="left").select(
        "doc_id", "base", F.transform(F.filter("long", lambda c: F.coalesce(rare(c), F.lit(False))), plain).alias("random"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, [*FORMS, "random"]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans each usual form has, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(FORMS)],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.concat("base", "random")).alias("spans"))
