"""Groups of near-duplicate texts, from weighted MinHash signatures made of hashed darts."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import WORD, arrow_map, lowered, read_table, saved, texts
from txnrisk.llm.components import connected_components


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def shingles(text: str, words: int = 5) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Hashes of a text's distinct word shingles, how often each occurs, and a key of its words.

    Case and punctuation do not count. A text of fewer words is one shingle; one without words has none, and its own characters as key.
    """
    found = WORD.findall(lowered(text))
    if not found:
        return np.empty(0, np.uint64), np.empty(0), b"-" + xxhash.xxh3_128_digest(text)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(h) - words + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(words, len(h))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n]
    values, counts = np.unique(mixed(out), return_counts=True)
    return values, counts, xxhash.xxh3_128_digest(h.tobytes())


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """A signature of ``size`` darts for each weighted set; two sets agree in a share of places equal to their weighted Jaccard similarity.

    Every element has endless darts that depend on it alone, each with a weight, a time and a place
    in the signature. A dart hits a set that gives the element more than the dart's weight; the
    earliest hit of each place is kept. Darts are thrown only up to the time by which a set's
    places should all be hit, which costs about as many darts for a long text as for a short one.
    A set left with an empty place is thrown at for longer.
    """
    out = np.zeros((n_sets, size), np.uint64)
    total = np.bincount(sets, weights, n_sets)
    until = size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    todo = total > 0
    while todo.any():
        own = todo[sets]
        levels = np.ceil(weights[own]).astype(np.int64)  # darts' weights lie in bands of width 1
        row = np.repeat(np.flatnonzero(own), levels)
        band = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
        seed = mixed(elements[row] + mixed(band.astype(np.uint64) + np.uint64(1)))
        time, found = np.zeros(len(row)), []
        at = np.uint64(1)
        while len(row):
            each = 1 if len(row) > 20_000 else 16
            h = mixed(seed[:, None] + (at + np.arange(each, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15))
            at += np.uint64(each)
            times = time[:, None] + np.cumsum(-np.log(unit(h)), axis=1)
            dart = mixed(h + np.uint64(0x632BE59BD9B4E019))
            hit = times <= until[sets[row]][:, None]
            if weights.max() > 1 or weights.min() < 1:
                hit &= band[:, None] + unit(mixed(dart)) <= weights[row][:, None]
            r, c = np.nonzero(hit)
            found.append((sets[row[r]] * size + (dart[r, c] % np.uint64(size)).astype(np.int64), times[r, c], dart[r, c]))
            going = times[:, -1] <= until[sets[row]]
            row, band, seed, time = row[going], band[going], seed[going], times[going, -1]
        place, times, dart = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((times, place))
        place, dart = place[order], dart[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        hits = np.bincount(place[first] // size, minlength=n_sets)
        out.reshape(-1)[place[first]] = dart[first]
        todo &= hits < size
        until[todo] *= 2
    return out


def signed(docs: DataFrame, bands: int, rows: int, weighted: bool) -> DataFrame:
    """``doc_id``, the ``key`` of its words and a hash for each band of its signature."""
    def sign():
        def step(batch):
            sets = [shingles(t) for t in texts(batch)]
            sizes = [len(s[0]) for s in sets]
            counts = np.concatenate([s[1] for s in sets]).astype(float)
            signatures = dart_signatures(np.concatenate([s[0] for s in sets]), counts if weighted else np.ones(len(counts)),
                                         np.repeat(np.arange(len(sets)), sizes), len(sets), bands * rows)
            value = np.zeros((len(sets), bands), np.uint64)
            for k in range(rows):
                value = mixed(value + signatures[:, k::rows])
            value = value.view(np.int64)
            return {"doc_id": batch.column("doc_id"), "key": [s[2] for s in sets],
                    "bands": [v if n else None for v, n in zip(value, sizes)]}
        return step

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), sign, f"doc_id {id_type}, key binary, bands array<bigint>")


def compared(pairs: DataFrame, docs: DataFrame, weighted: bool) -> DataFrame:
    """``(a, b)`` pairs of documents with ``apart``, the exact Jaccard distance of their shingles."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(
        pairs.select("b"), "b", "left_semi")  # few texts are a second one, so few meet the first ones' shuffle

    def compare():
        last: list = [None, None]  # many pairs in a row share their second text

        def step(batch):
            apart = []
            for x, y in zip(texts(batch, "text_a"), texts(batch, "text_b")):
                if y != last[0]:
                    last[:] = y, shingles(y)
                (s, n, _), (t, m, _) = shingles(x), last[1]
                _, i, j = np.intersect1d(s, t, assume_unique=True, return_indices=True)
                both = np.minimum(n[i], m[j]).sum() if weighted else len(i)
                apart.append(1 - both / ((n.sum() + m.sum() if weighted else len(s) + len(t)) - both))
            return {"a": batch.column("a"), "b": batch.column("b"), "apart": apart}
        return step

    return arrow_map(pairs.join(left, "a").join(right, "b"), compare, pairs.select("a", "b").withColumn("apart", F.lit(0.0)).schema)


def shared_sizes(ids: DataFrame, docs: DataFrame, weighted: bool) -> DataFrame:
    """``size`` of each text ``a`` in ``ids`` in shingles, and how many of them are ``common``: held by another of these texts too."""
    def cut():
        def step(batch):
            sets = [shingles(t) for t in texts(batch)]
            return {"a": batch.column("a"), "shingles": [s.view(np.int64) for s, _, _ in sets],
                    "weights": [n if weighted else np.ones(len(n)) for _, n, _ in sets]}
        return step

    held = ids.join(docs.select(F.col("doc_id").alias("a"), "text"), "a")
    id_type = ids.schema["a"].dataType.simpleString()
    each = arrow_map(held, cut, f"a {id_type}, shingles array<bigint>, weights array<double>").select(
        "a", F.explode(F.arrays_zip("shingles", "weights")).alias("x")).select("a", "x.shingles", "x.weights")
    of_shingle = each.groupBy("shingles").agg(F.count("*").alias("n"), F.min("a").alias("a"), F.sum("weights").alias("weights"))
    own = of_shingle.filter("n = 1").groupBy("a").agg(F.sum("weights").alias("own"))
    return each.groupBy("a").agg(F.sum("weights").alias("size")).join(own, "a", "left").select(
        "a", "size", (F.col("size") - F.coalesce("own", F.lit(0.0))).alias("common"))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, bands: int = 16, rows: int = 5,
                          weighted: bool = False) -> DataFrame:
    """``(doc_id, group_id)`` for every document: the smallest id it is linked with through near-duplicates.

    Texts are linked if their sets of five-word shingles have a Jaccard similarity of ``threshold``
    or more; ``weighted`` counts each shingle as often as it occurs. Texts with the same words are
    one class from the start and go on as a single text. Texts that share a band of their
    signatures are candidates, and every link is checked on the whole texts. With the default bands
    a pair at 0.8 is a candidate with a chance of 99.8 %.

    A bucket's texts are first compared with its hub only, the text that has most company in all its
    buckets, so a large group of copies costs one comparison for each text. Where that leaves a
    bucket with texts outside the hub's group, those are compared with the texts of other groups too,
    unless a bound rules out a link: their distances from the hub differ too much (the triangle
    inequality), or too many of their shingles occur in no other text. So no candidate's link is lost.

    Texts without words are linked only if they are equal, a null one with empty ones. A row without
    an id has a null group.
    """
    docs = docs.select("doc_id", "text")
    named = docs.filter("doc_id is not null")
    signs = saved(signed(named, bands, rows, weighted), "signatures")
    classes = saved(signs.groupBy("key").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "text-classes")
    limit = 1 - threshold + 1e-12
    members = classes.select("id", F.posexplode("bands").alias("band", "value"))
    shared = saved(members.groupBy("band", "value").agg(F.count("*").alias("n")).filter("n > 1"), "buckets")
    inside = saved(members.join(shared, ["band", "value"]), "bucket-members")
    company = inside.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = inside.join(company, "id").groupBy("band", "value").agg(F.min_by("id", F.struct(-F.col("company"), "id")).alias("b"))
    inside = saved(inside.join(saved(hubs, "hubs"), ["band", "value"]).select("band", "value", F.col("id").alias("a"), "b"), "hub-members")
    first = saved(compared(saved(inside.filter("a != b").select("a", "b").distinct(), "pairs"), named, weighted), "hub-distances")
    links = first.filter(F.col("apart") <= limit).select("a", "b")

    groups = saved(connected_components(links), "groups").withColumnRenamed("id", "a")
    inside = inside.join(first, ["a", "b"], "left").join(groups, "a", "left").select(
        "band", "value", "a", F.coalesce("component", "a").alias("g"), F.coalesce("apart", F.lit(0.0)).alias("from_hub"))
    several = inside.groupBy("band", "value").agg(
        F.min_by("g", "from_hub").alias("main"), F.min("g").alias("low"), F.max("g").alias("high")).filter("low != high")
    rest = saved(inside.join(several.select("band", "value", "main"), ["band", "value"]), "mixed-buckets")
    unsettled = saved(rest.select("a").distinct(), "unsettled")  # its size then decides whether all texts are shuffled to meet it
    sizes = saved(shared_sizes(unsettled, named, weighted), "shared-sizes")
    linkable = sizes.filter(F.col("common") >= (1 - limit) * F.col("size")).join(classes.select(F.col("id").alias("a"), "bands"), "a")
    rest = saved(rest.join(linkable, "a"), "linkable")
    strays = rest.filter("g != main").select(
        "band", "value", *(F.col(c).alias(f"{c}_b") for c in ("a", "g", "from_hub", "size", "common", "bands")))
    first_shared = F.array_position(F.zip_with("bands", "bands_b", lambda x, y: x == y), True) - 1
    common = F.least("common", "common_b")
    near = ((F.col("g") == F.col("main")) | (F.col("g") < F.col("g_b"))) & (F.col("g") != F.col("g_b")) \
        & (F.abs(F.col("from_hub") - F.col("from_hub_b")) <= limit) \
        & (common >= (1 - limit) * (F.col("size") + F.col("size_b") - common)) & (F.least("from_hub", "from_hub_b") > 0) \
        & (F.col("band") == first_shared)  # a pair that meets in several buckets counts in the first
    pairs = rest.join(strays, ["band", "value"]).filter(near).select(F.least("a", "a_b").alias("a"), F.greatest("a", "a_b").alias("b"))
    across = saved(pairs.distinct(), "pairs-across")
    more = saved(compared(across, named, weighted).filter(F.col("apart") <= limit).select("a", "b"), "links-across")
    groups = connected_components(links.union(more))

    of_text = classes.join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("group_id"))
    of_doc = signs.select("doc_id", "key").join(saved(of_text, "text-groups"), "key", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    return of_doc.union(docs.filter("doc_id is null").select("doc_id", F.col("doc_id").alias("group_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
