"""Exact, seeded stratified splits.

Rows are put in a random but reproducible order inside each class by a seeded 128-bit hash of the
whole row. Quotas are integers, so sizes are exact. A split needs no ranks: counts per range of hashes
show in which range a quota ends, and only that range is sorted, to find the hash at the cut. Each row
then finds its part by comparing hashes, without a shuffle.
Identical rows tie on the hash; they are interchangeable, so which copy goes where does not change
the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import row_hash
from riskframe.operators.ranking import BUCKET, hash_bits, row_ranks, with_hash_bucket


def rank_within_class(df: DataFrame, label: str, seed: int, bits: int | None = None) -> DataFrame:
    """Add ``_rank``: 1-based, in a seeded random order within each label class."""
    cols = df.columns
    keyed = df.withColumn("_h1", row_hash(seed, cols)).withColumn("_h2", row_hash(seed + 7919, cols))
    bits = bits or hash_bits(df.count())
    ranked = row_ranks(with_hash_bucket(keyed, "_h1", bits), [label], ["_h1", "_h2"], rank_col="_rank")
    return ranked.drop("_bucket", "_h1", "_h2")


def _cuts(keyed: DataFrame, label: str, quotas: dict, bits: int) -> list[dict]:
    """Where each quota of each class ends: the class, the quota's place in its list, the hashes of the last
    row inside, how many copies of that row there are and how many of them are inside."""
    wanted = [(k, place, q) for k, qs in quotas.items() for place, q in enumerate(qs)]
    kind = keyed.schema[label].dataType.simpleString()
    wanted = keyed.sparkSession.createDataFrame(wanted, f"_class {kind}, place int, quota long")
    ranged = with_hash_bucket(keyed, "_h1", bits)
    upto = Window.partitionBy(label).orderBy(BUCKET)
    sizes = ranged.groupBy(label, BUCKET).agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(upto))
    ends = sizes.join(F.broadcast(wanted), sizes[label].eqNullSafe(wanted["_class"]))
    ends = ends.where("upto - n < quota and quota <= upto").select("_class", BUCKET, "place", (F.col("quota") - F.col("upto") + F.col("n")).alias("left"))
    ends = ends.collect()  # one row per class and quota
    if not ends:
        return []
    here = F.lit(False)
    for end in ends:
        here = here | (F.col(label).eqNullSafe(F.lit(end["_class"])) & (F.col(BUCKET) == end[BUCKET]))
    copies = ranged.where(here).groupBy(label, BUCKET, "_h1", "_h2").agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy(label, BUCKET).orderBy("_h1", "_h2")
    running = copies.withColumn("upto", F.sum("copies").over(order))
    left = keyed.sparkSession.createDataFrame(ends, f"_class {kind}, _end long, place int, left long")
    found = running.join(F.broadcast(left), running[label].eqNullSafe(left["_class"]) & (running[BUCKET] == left["_end"]))
    inside = (F.col("left") - F.col("upto") + F.col("copies")).alias("inside")
    return [r.asDict() for r in found.where("upto - copies < left and left <= upto").select("_class", "place", "_h1", "_h2", "copies", inside).collect()]


def split_by_quota(df: DataFrame, label: str, quotas: dict, names: Sequence[str], seed: int, out_col: str = "split") -> DataFrame:
    """Give each row the name of its part: the first ``quotas[class][0]`` rows of a class in random order get
    ``names[0]``, those up to ``quotas[class][1]`` get ``names[1]``, and so on; the rest get the last name."""
    cols = df.columns
    keyed = df.withColumn("_h1", row_hash(seed, cols)).withColumn("_h2", row_hash(seed + 7919, cols))
    cuts = _cuts(keyed.select(label, "_h1", "_h2"), label, quotas, hash_bits(sum(max(q, default=0) for q in quotas.values())))

    part, torn = F.lit(names[-1]), F.lit(False)
    for place in range(len(names) - 2, -1, -1):
        inside = F.lit(False)
        for cut in (c for c in cuts if c["place"] == place):
            same = F.col(label).eqNullSafe(F.lit(cut["_class"]))
            at_cut = (F.col("_h1") == cut["_h1"]) & (F.col("_h2") == cut["_h2"])
            before = (F.col("_h1") < cut["_h1"]) | ((F.col("_h1") == cut["_h1"]) & (F.col("_h2") < cut["_h2"]))
            if cut["inside"] < cut["copies"]:
                torn = torn | (same & at_cut)
                at_cut = at_cut & (F.col("_copy") <= cut["inside"])
            inside = inside | (same & (before | at_cut))
        part = F.when(inside, F.lit(names[place])).otherwise(part)

    if all(c["inside"] == c["copies"] for c in cuts):
        return keyed.withColumn(out_col, part).select(*cols, out_col)
    # A cut falls among copies of one row: these alone are numbered.
    copies = Window.partitionBy("_h1", "_h2").orderBy("_h1")
    numbered = keyed.where(torn).withColumn("_copy", F.row_number().over(copies))
    others = keyed.where(~torn).withColumn("_copy", F.lit(0))
    return others.unionByName(numbered).withColumn(out_col, part).select(*cols, out_col)


def stratified_split(
    df: DataFrame,
    label: str,
    seed: int = 42,
    shares: Sequence[tuple[str, int]] = (("train", 70), ("valid", 15), ("test", 15)),
    out_col: str = "split",
) -> DataFrame:
    """Cumulative percentage quotas per class: with c rows in a class, the first
    ``floor(70c/100)`` ranks are 'train', up to ``floor(85c/100)`` 'valid', the rest 'test'."""
    upto = [sum(pct for _, pct in shares[: i + 1]) for i in range(len(shares) - 1)]
    quotas = {k: [n * pct // 100 for pct in upto] for k, n in class_counts(df, label).items()}
    return split_by_quota(df, label, quotas, [name for name, _ in shares], seed, out_col)


def largest_remainder_quotas(class_counts: dict, share: float | Fraction) -> dict:
    """Per-class quotas summing to ``ceil(share * m)``: floors of the proportional shares, then one
    extra row each to the classes with the largest remainders (ties by class value)."""
    share = Fraction(str(share)) if not isinstance(share, Fraction) else share
    m = sum(class_counts.values())
    if m == 0:
        return {k: 0 for k in class_counts}
    total = -((-share.numerator * m) // share.denominator)
    quotas = {k: (total * c) // m for k, c in class_counts.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda k: (-((total * class_counts[k]) % m), str(k)))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def class_counts(df: DataFrame, label: str, max_classes: int = 10_000) -> dict:
    """Row count per class. The class list is small by nature; it is checked, then collected."""
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} classes; not a stratification label")
    return {r[label]: int(r["n"]) for r in rows}


def stratified_holdout(
    df: DataFrame,
    label: str,
    test_share: float = 0.20,
    seed: int = 42,
    names: tuple[str, str] = ("train", "test"),
    out_col: str = "split",
) -> DataFrame:
    """Two-way split with ``ceil(test_share * m)`` held-out rows, shared among classes by largest
    remainder."""
    counts = class_counts(df, label)
    quotas = largest_remainder_quotas(counts, test_share)
    return split_by_quota(df, label, {k: [q] for k, q in quotas.items()}, [names[1], names[0]], seed, out_col)


def stratified_three_way(
    df: DataFrame,
    label: str,
    holdout_share: float = 0.30,
    test_share_of_holdout: float = 0.50,
    seed: int = 42,
    names: tuple[str, str, str] = ("train", "valid", "test"),
    out_col: str = "split",
) -> DataFrame:
    """Two stratified holdout steps: hold out 30% (the rest is train), then split the held-out
    rows 50/50 into test and valid, each step with largest-remainder class quotas."""
    counts = class_counts(df, label)
    held = largest_remainder_quotas(counts, holdout_share)
    test = largest_remainder_quotas(held, test_share_of_holdout)
    quotas = {k: [test[k], held[k]] for k in counts}
    return split_by_quota(df, label, quotas, [names[2], names[1], names[0]], seed, out_col)
