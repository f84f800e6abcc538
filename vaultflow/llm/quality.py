"""Quality rules with verdicts per host.

Every document is measured against simple rules.  The failures of each rule are counted per host (the
``source`` column), and each host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so a host with few documents isn't condemned by one of them.
The verdicts are joined back:

* a document that clearly fails a rule goes, whatever its host;
* a document that fails a rule by little goes where its host fails this rule often (``ENFORCE_RATE``);
* a document that passes every rule stays, whatever its host.

All of it is DataFrame expressions.  A null text has no words and fails as too short; null sources
form one host; repeated rows count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.llm.common import SPACES, let, stored, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
ENFORCE_RATE = 0.2
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule is true for a document that fails it.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repeats": f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
    "symbols": "10 * n_symbols > n_words",
    "odd_words": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "dup_lines": "20 * n_dup_lines > n_words",
}
ALWAYS = ("short", "repeats")

#: True for a document that fails the rule clearly: at all, or by half more than the limit.
CLEAR = {rule: RULES[rule] for rule in ALWAYS} | {
    "symbols": "20 * n_symbols > 3 * n_words",
    "odd_words": "3 * word_chars < 4 * n_words OR word_chars > 30 * n_words",
    "dup_lines": "40 * n_dup_lines > 3 * n_words",
}


def _covered(starts: Column) -> Column:
    """Words covered by windows at the ascending positions ``starts``."""
    gaps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in ``tokens``."""

    def in_sorted(at: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(at, j)["h"] == x["h"], F.lit(False))
        twice = F.filter(at, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
        return let(F.array_sort(F.transform(twice, lambda x: x["i"])), _covered)

    def of_windows(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(pairs, in_sorted))

    def of_words(ids: Column) -> Column:
        starts = F.slice(ids, 1, F.size(ids) - (WINDOW - 1))
        return let(F.transform(starts, lambda _, i: F.xxhash64(F.slice(ids, i + 1, WINDOW))), of_windows)

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(hashed, of_words))


def measures(text: Column) -> Column:
    """The counts that the rules use, as one struct: see ``COUNTS``."""
    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
        )

    return let(words(text), counts)


def host_rates(measured: DataFrame) -> DataFrame:
    """One row per host: ``host``, ``documents`` and, for each rule, the shrunk failure rate.

    ``measured`` has ``source`` and the columns in ``COUNTS``.  The prior is a beta distribution with the mean
    and the spread of the hosts' own rates, after taking off the spread that chance alone gives.
    """
    failures = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = stored(measured.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("documents"), *failures), "hosts")
    n = F.col("documents")
    means = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), *[(F.sum(r) / F.sum(n)).alias(r) for r in RULES]).first()
    if not means["n"]:
        return hosts
    spread = hosts.agg(*[(F.sum(n * (F.col(r) / n - means[r]) ** 2) / means["n"]).alias(r) for r in RULES]).first()
    rates = []
    for rule in RULES:
        chance = means[rule] * (1 - means[rule])
        between = spread[rule] - chance * means["hosts"] / means["n"]
        strength = min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6
        rates.append(((F.col(rule) + strength * means[rule]) / (n + strength)).alias(rule))
    return hosts.select("host", "documents", *rates)


def judge(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to ``measured`` by its own failures and, for slight ones, its host's rates."""
    rates = hosts.select("host", F.struct(*RULES).alias("_rates"))
    hit = [F.expr(CLEAR[r]) | (F.expr(rule) & (F.col("_rates")[r] > ENFORCE_RATE)) for r, rule in RULES.items()]
    rejected = hit[0]
    for x in hit[1:]:
        rejected = rejected | x
    failed = F.expr(" OR ".join(f"({RULES[r]})" for r in ALWAYS))
    return (
        measured.join(rates, F.col("source").eqNullSafe(F.col("host")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~rejected)
        .drop("host", "_rates")
    )


def judged_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed`` and ``kept``."""
    m = docs.select("doc_id", "source", measures(F.col("text")).alias("m")).select("doc_id", "source", "m.*")
    m = stored(m, "measures")
    return judge(m, host_rates(m)).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all of their columns.

    Only the counts pass through the first step; the texts are read again for the second and never shuffled
    while the table of hosts is small enough for Spark to broadcast.
    """
    m = docs.select(F.struct("*").alias("doc"), "source", measures(F.col("text")).alias("m")).select("doc", "source", "m.*")
    return judge(m, host_rates(m.drop("doc"))).where("kept").select("doc.*")
