"""Judge web addresses by rules, and by character statistics where no rule fits, in DataFrame operations only.

Addresses that a rule allows or blocks train two variable-order Markov models of characters.  An
address without a rule is allowed if the model of allowed addresses explains it better: if the
difference of log-likelihoods per character reaches a limit set between the two training groups.

The models are exact counts of every run of characters, in tables that grow with the addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.runtime import one_row, stage

ORDER = 5
_WEIGHT = 0.5  # how many characters the estimate from the next shorter context counts for
_LETTERS = 64  # characters that an address may hold, about


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the url is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits: same host or a subdomain, path starts alike."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _spelled(host: Column, path: Column) -> Column:
    """What the models read: the address with all digits alike, between start and end marks."""
    return F.concat(F.lit("^" * ORDER), F.translate(F.concat(host, path), "123456789", "000000000"), F.lit("$"))


def _runs(text: Column) -> Column:
    """Each character of the address with the ``ORDER - 1`` characters before it."""
    return F.transform(F.sequence(F.lit(ORDER + 1), F.char_length(text)), lambda end: F.substring(text, end - ORDER + 1, F.lit(ORDER)))


def _run_ratios(addresses: DataFrame) -> DataFrame:
    """``run`` and ``ratio``: log P(last character | allowed) - log P(last character | blocked), for all runs.

    The estimate from a longer context leans on that from the next shorter one.  A run's last ``n`` characters
    and the ``n - 1`` before its last one are counted over all runs of ruled addresses.
    """
    kinds = ("allow", "block")
    runs = stage(addresses.select("verdict", F.explode(_runs(F.col("spelled"))).alias("run")).groupBy("run")
                 .agg(*[F.count_if(F.col("verdict") == kind).alias(kind) for kind in kinds]), "address-runs")

    def counted(start: int, length: int, name: str) -> DataFrame:
        return runs.groupBy(F.substring("run", start, length).alias(name)).agg(*[F.sum(k).alias(f"{name}_{k}") for k in kinds])

    totals = one_row(runs.agg(*[F.sum(k).alias(k) for k in kinds]))
    rated = runs.select("run", *[F.lit(1 / _LETTERS).alias(k) for k in kinds])
    for n in range(1, ORDER + 1):
        start = ORDER - n + 1
        rated = rated.join(counted(start, n, "seen"), F.substring("run", start, n) == F.col("seen"))
        if n == 1:
            before = {k: F.lit(totals[k] or 0) for k in kinds}
        else:
            rated = rated.join(counted(start, n - 1, "before"), F.substring("run", start, n - 1) == F.col("before"))
            before = {k: F.col(f"before_{k}") for k in kinds}
        rated = rated.select("run", *[((F.col(f"seen_{k}") + _WEIGHT * F.col(k)) / (before[k] + _WEIGHT)).alias(k) for k in kinds])
    return rated.select("run", (F.log("allow") - F.log("block")).alias("ratio"))


def judge(pages: DataFrame, url: str, key: str, rules: dict[str, str]) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting rule decides.
    Without one, ``score`` (mean log-likelihood difference less the limit, otherwise null) decides:
    0 and above is allowed.  If only one kind of verdict has examples, the rest is allowed.
    """
    host, path = address_parts(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    decided = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = stage(ruled.select("*", F.monotonically_increasing_id().alias("row"), decided[F.col("rule")].alias("verdict"),
                               _spelled(F.col("host"), F.col("path")).alias("spelled")), "judged-addresses")
    ratios = stage(_run_ratios(ruled), "address-run-ratios")
    means = (ruled.select("row", F.explode(_runs(F.col("spelled"))).alias("run")).join(ratios, "run")
             .groupBy("row").agg(F.avg("ratio").alias("ratio")))
    scored = stage(ruled.join(means, "row"), "address-scores")
    groups = scored.agg(*[f(F.when(F.col("verdict") == v, F.col("ratio"))).alias(f"{name}_{v}")
                          for v in ("allow", "block") for name, f in (("mean", F.avg), ("spread", F.stddev_pop))])
    # as many standard deviations from the mean of the allowed as from that of the blocked
    limit = groups.select(F.coalesce(
        (F.col("mean_allow") * (F.col("spread_block") + 1e-6) + F.col("mean_block") * (F.col("spread_allow") + 1e-6))
        / (F.col("spread_allow") + F.col("spread_block") + 2e-6), F.lit(float("-inf")))).scalar()
    score = F.when(F.col("rule").isNull(), F.col("ratio") - limit)
    return scored.select(F.col("key").alias(key), "host", "path", "rule",
                         F.coalesce("verdict", F.when(score >= 0, "allow").otherwise("block")).alias("verdict"),
                         score.alias("score"))
