"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule compares one measure of the text with a cutoff. Per stratum (a language, say), all
rules tighten together along one fixed list of steps, from the loosest to the strictest, on
documents labelled good: a step holds if an exact binomial test shows that all rules together
reject at most the allowed share of them. Testing stops at the first step that fails, which
needs no correction along the list; the level is divided by the number of strata (Bonferroni).

A rule that does not suit a language would end the common list early for all others. So half of the
level goes to a second set of cutoffs, which tests every rule by itself with its part of the
share. That takes more labels. Both sets hold at once, and the one that got further counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelworks.llm.frames import bound_batches, broadcast_if_small, packed
from panelworks.session import materialize

ASCII_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``measure`` is an SQL expression over the measures; a document above the cutoff is rejected."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("long_words", "try_divide(word_chars, n_words)", (20, 16, 14, 12, 11, 10, 9.5, 9, 8.5, 8, 7.5, 7)),
    Rule("short_words", "-try_divide(word_chars, n_words)", (-1.2, -1.5, -2, -2.5, -3, -3.2, -3.4, -3.6, -3.8, -4)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (2, 1, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2)),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1)),
)


def text_measures(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The measures of one text; words are runs of characters other than ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - len(data.translate(None, ASCII_SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(ASCII_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated, covered = 0, 0
    seen = Counter(windows)
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), len(text) - spaces, symbols, len(lines), len(lines) - len(set(lines)), repeated


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(text: pd.Series) -> pd.DataFrame:
    """``text_measures`` of every text as a struct."""
    return pd.DataFrame([text_measures(t) for t in text], columns=list(MEASURES))


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) of a binomial distribution, by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1.0 - p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b
    return front * _beta_fraction(a, b, x) / a


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Lentz's evaluation of the continued fraction."""
    tiny = 1e-300
    c, d = 1.0, 1.0 / ((1.0 - (a + b) * x / (a + 1.0)) or tiny)
    result, m = d, 1
    while True:
        for numerator in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                          -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 / ((1.0 + numerator * d) or tiny)
            c = (1.0 + numerator / c) or tiny
            result *= c * d
        if abs(c * d - 1.0) < 1e-13:
            return result
        m += 1


def controlled_cutoffs(good: DataFrame, measured: str, stratum: str, rules: tuple[Rule, ...] = RULES,
                       share: float = 0.02, level: float = 0.05) -> DataFrame:
    """One row per stratum with ``cutoffs``, one per rule; NULL where no cutoff is proven.

    ``good`` holds documents labelled good, with their measures in the struct ``measured``. With
    probability ``1 - level``, no stratum loses more than ``share`` of its good documents to all rules together.
    The table has a row per stratum; a NULL stratum is one too.
    """
    steps = common_steps(rules)
    over = [[F.expr(f"coalesce({r.measure} > {c}D, false)") for c in r.cutoffs] for r in rules]
    first = F.array_min(F.array(*[F.when(over[r][i], at) for at, (r, i) in enumerate(steps)]))
    values = (good.select(F.col(stratum).alias("stratum"), f"{measured}.*").where("n_words > 0")
              .withColumn("first_step", first))
    counts = materialize(values.groupBy("stratum").agg(
        F.count("*").alias("n"),
        F.array(*[F.count_if(F.col("first_step") <= at) for at in range(len(steps))]).alias("together"),
        F.array(*[F.array(*[F.count_if(c) for c in one]) for one in over]).alias("alone")))
    sizes = {r.n: r.strata for r in counts.groupBy("n").agg(F.count("*").alias("strata")).collect()}
    part = share / len(rules)
    fewest, each = testable(sizes, share, level / 2)
    fewest_alone, each_alone = testable(sizes, part, level / 2 / len(rules))
    lists = [list(map(float, r.cutoffs)) for r in rules]

    @F.pandas_udf("array<double>")
    def strictest(n: pd.Series, together: pd.Series, alone: pd.Series) -> pd.Series:
        def one(total, by_step, by_rule):
            common, own = [0] * len(lists), [0] * len(lists)
            if total >= fewest:
                for r, i in steps[:steps_that_hold(by_step, total, share, each)]:
                    common[r] = i + 1
            if total >= fewest_alone:
                own = [steps_that_hold(rejected, total, part, each_alone) for rejected in by_rule]
            return [cutoffs[taken - 1] if taken else None for cutoffs, taken in zip(lists, max(common, own, key=sum))]
        return pd.Series([one(*x) for x in zip(n, together, alone)], dtype=object)

    return counts.select("stratum", strictest("n", "together", "alone").alias("cutoffs"))


def common_steps(rules: tuple[Rule, ...]) -> list[tuple[int, int]]:
    """Numbers of rule and cutoff in the order of the common list: by how far along its rule's own list a cutoff stands."""
    steps = [(r, i) for r, rule in enumerate(rules) for i in range(len(rule.cutoffs))]
    return sorted(steps, key=lambda s: ((s[1] + 1) / len(rules[s[0]].cutoffs), s[0]))


def testable(sizes: dict[int, int], share: float, level: float) -> tuple[float, float]:
    """The fewest documents with which a stratum is tested, and the level of each test.

    ``sizes`` has the number of strata by their number of documents. Strata too small to prove anything, even
    if no document is rejected, take no part of the level. Only sizes decide on this, so the level stays exact.
    """
    fewest, each, strata = math.inf, 0.0, 0
    for n in sorted(sizes, reverse=True):
        strata += sizes[n]
        if (1.0 - share) ** n > level / strata:
            break
        fewest, each = n, level / strata
    return fewest, each


def steps_that_hold(rejected: Iterable[int], total: int, share: float, level: float) -> int:
    """How many steps, from the first on, are proven to reject at most ``share``; ``rejected`` counts documents by step."""
    held = 0
    for k in rejected:
        if binomial_cdf(int(k), int(total), share) > level:
            break
        held += 1
    return held


def passes(measured: str, cutoffs: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a document is at or below every proven cutoff; texts without words have nothing to compare and pass."""
    fine = [f"coalesce({_of(r.measure, measured)} <= {cutoffs}[{i}], true)" for i, r in enumerate(rules)]
    return F.expr(f"{measured}.n_words = 0 OR ({' AND '.join(fine)})")


def _of(measure: str, struct: str) -> str:
    for name in MEASURES:
        measure = measure.replace(name, f"{struct}.{name}")
    return measure


def base_failed(measured: str) -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return F.expr(f"{measured}.n_words < 50 OR 100 * {measured}.n_repeat_words > 50 * {measured}.n_words")


def judge(docs: DataFrame, labels: DataFrame, measured: str = "measures", doc_id: str = "doc_id",
          stratum: str = "lang", share: float = 0.02, level: float = 0.05) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``docs``, whose struct column ``measured`` holds the measures.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); repeated or contradictory labels count as good
    if any says so. Cutoffs are proven on the good documents that pass the base rule. Without labels,
    and in strata with too few, only the base rule rejects. ``docs`` is read twice.
    """
    bound_batches(docs.sparkSession)
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    slim = docs.select(F.col(doc_id).alias("_id"), F.col(stratum).alias("_stratum"), F.col(measured).alias("_m"))
    held_out = slim.where(~base_failed("_m")).join(good, F.col("_id") == F.col("_good"), "left_semi")
    cutoffs = broadcast_if_small(controlled_cutoffs(held_out, "_m", "_stratum", share=share, level=level)
                                 .select(F.col("stratum").alias("_of"), F.col("cutoffs").alias("_cutoffs")))
    results = ["base_failed", "kept"]
    return (packed(docs, results, _stratum=F.col(stratum), _m=F.col(measured))
            .join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in results], base_failed("_m").alias("base_failed"),
                    (~base_failed("_m") & passes("_m", "_cutoffs")).alias("kept")))
