"""Declarative fraud rules as column expressions.

A rule is a name, a boolean predicate, a confidence and a reason text. Every
predicate is wrapped in ``coalesce(..., false)`` so a null comparison never
fires. All rules evaluate inside one projection (whole-stage codegen); the
combined result keeps the highest confidence, the first fired rule in rule
order, and the list of all fired names.

User rules can be a ``Column``, a SQL expression, or a Python function of a
row's fields. The Python form runs as a vectorised pandas UDF and treats a row
whose function raises as not fired.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ship_by_value
from ..sources.tables import AMOUNT, DEVICE

# Substrings of a lower-cased device name that suggest a rooted, debug or test build.
SUSPICIOUS_DEVICE_WORDS = ("unknown", "root", "debug", "test")


@dataclass
class Rule:
    name: str
    predicate: Column
    confidence: float
    reason: Column


def high_amount(limit: float = 1000.0, amount: str = AMOUNT) -> Rule:
    return Rule("high_amount", F.col(amount) > limit, 0.3,
                F.format_string(f"amount %.2f is above {limit:.2f}", F.col(amount)))


def cross_border(card_country: str = "card3", bill_country: str = "addr2", min_amount: float = 500.0,
                 amount: str = AMOUNT) -> Rule:
    a, b = F.col(card_country), F.col(bill_country)
    pred = a.isNotNull() & b.isNotNull() & (a != b) & (F.col(amount) > min_amount)
    return Rule("cross_border", pred, 0.5,
                F.format_string("card country %s differs from billing country %s",
                                a.cast("string"), b.cast("string")))


def velocity(count_col: str = "cnt_3600", limit: int = 10) -> Rule:
    return Rule("velocity", F.col(count_col) > limit, 0.6,
                F.format_string(f"%d earlier transactions of the card within the hour (limit {limit})",
                                F.col(count_col)))


def missing_identity(device: str = DEVICE, email: str = "p_emaildomain") -> Rule:
    return Rule("missing_identity", F.col(device).isNull() & F.col(email).isNull(), 0.4,
                F.lit("neither device nor purchaser e-mail is known"))


def suspicious_device(device: str = DEVICE, words=SUSPICIOUS_DEVICE_WORDS) -> Rule:
    low = F.lower(F.col(device))
    pred = None
    for w in words:
        hit = low.contains(w)
        pred = hit if pred is None else pred | hit
    return Rule("suspicious_device", pred, 0.5, F.format_string("suspicious device name '%s'", F.col(device)))


def default_rules(velocity_limit: int = 10) -> list[Rule]:
    """The standard rule set, in evaluation order."""
    return [high_amount(), cross_border(), velocity(limit=velocity_limit), missing_identity(),
            suspicious_device()]


def fired(rule: Rule) -> Column:
    return F.coalesce(rule.predicate, F.lit(False))


def rule_result(rule: Rule) -> list[Column]:
    """(flagged, confidence, reason) columns of one rule."""
    f = fired(rule)
    return [f.alias("flagged"), F.when(f, F.lit(rule.confidence)).otherwise(F.lit(0.0)).alias("confidence"),
            F.when(f, rule.reason).alias("reason")]


def evaluate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds flagged, confidence (highest fired, 0 if none), first_rule ('none' if none) and fired names."""
    hits = [F.when(fired(r), F.struct(F.lit(i).alias("i"), F.lit(r.name).alias("name"),
                                      F.lit(r.confidence).alias("conf"))) for i, r in enumerate(rules)]
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    out = df.withColumn("_hits", arr)
    return out.withColumns({
        "flagged": F.size("_hits") > 0,
        "confidence": F.coalesce(F.array_max(F.transform("_hits", lambda x: x["conf"])), F.lit(0.0)),
        "first_rule": F.coalesce(F.try_element_at("_hits", F.lit(1))["name"], F.lit("none")),
        "fired": F.transform("_hits", lambda x: x["name"]),
    }).drop("_hits")


def sql_rule(name: str, expression: str, confidence: float, reason: str | None = None) -> Rule:
    """A rule from a SQL boolean expression."""
    return Rule(name, F.expr(expression), confidence, F.lit(reason or f"rule {name} matched"))


def python_rule(name: str, fn: Callable[[dict], bool], columns: list[str], confidence: float,
                reason: str | None = None) -> Rule:
    """A rule from a Python function of a row's fields (a dict). Rows where it raises do not fire.

    Runs as an Arrow-batched pandas UDF on the executors; ``fn`` is shipped with the task.
    """
    ship_by_value(fn)

    @pandas_udf("boolean")
    def apply(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1, keys=columns)
        out = []
        for rec in frame.to_dict("records"):
            try:
                out.append(bool(fn(rec)))
            except Exception:
                out.append(None)
        return pd.Series(out, dtype="object")

    return Rule(name, apply(*[F.col(c) for c in columns]), confidence,
                F.lit(reason or f"rule {name} matched"))
