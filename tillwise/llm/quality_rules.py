"""Rule-based document filtering with verdicts on whole hosts.

Every text gets word, symbol and repetition counts from built-in column
functions.  Rule failures are then added up per host, each host's failure rate
is pulled towards the common rate by an empirical beta prior (so that a host
with three pages is not judged on three pages alone), and hosts whose rate
stays above the limit lose all their documents.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  A null text has no words.  Documents without a
host share one host of their own.  Repeated rows are judged and returned each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graphs import version, without
from tillwise.session import materialize
from tillwise.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
HOST_FAILURE_LIMIT = 0.5
#: A table of host verdicts is broadcast only up to this many rows.
BROADCAST_ROWS = 100_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted positions ``starts``."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        starts, start,
        lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(WINDOW_WORDS), at - acc["last"])).alias("words"),
            at.alias("last")),
        lambda acc: acc["words"].cast("long"))


def rule_counts(docs: DataFrame, text: Column, keep: list[Column]) -> DataFrame:
    """``keep`` and the counts of :data:`COUNTS` for every row of ``docs``."""
    kept = [f"kept_{i}" for i in range(len(keep))]
    names = [docs.select(c).columns[0] for c in keep]
    words = docs.select(*[c.alias(k) for c, k in zip(keep, kept)],
                        F.coalesce(text, F.lit("")).alias("text")).select(
        *kept, "text",
        F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"))
    hashed = words.select(
        *kept, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.select(
        *kept, *COUNTS[:4],
        F.transform(
            F.when(F.size("hashes") >= WINDOW_WORDS,
                   F.sequence(F.lit(1), F.size("hashes") - (WINDOW_WORDS - 1)))
            .otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS))).alias("windows"))
    # Only texts with some repeated window pay for the sort.
    ordered = windows.select(
        *kept, *COUNTS[:4],
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
               F.sort_array(F.transform("windows", lambda h, i: F.struct(
                   h.alias("h"), i.alias("i"))))).alias("ordered"))
    starts = ordered.select(
        *kept, *COUNTS[:4],
        F.sort_array(F.transform(
            F.filter("ordered", lambda x, j: (
                F.coalesce(F.get("ordered", j - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get("ordered", j + 1)["h"] == x["h"], F.lit(False)))),
            lambda x: x["i"])).alias("starts"))
    return starts.select(
        *[F.col(k).alias(n) for k, n in zip(kept, names)], *COUNTS[:4],
        F.coalesce(_repeated_words(F.col("starts")), F.lit(0)).cast("long")
        .alias("n_repeat_words"))


def failed_rules() -> Column:
    """True where a document has too few words or repeats too many of them."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))


def host_failures(counted: DataFrame, host: str) -> DataFrame:
    """Documents, failures and shrunk failure rate of every host.

    The prior is a beta distribution with the mean and variance of the hosts'
    own rates, weighted by documents; it weighs at least one document, and
    hosts that all agree are held to the common rate by a strong prior.
    """
    hosts = materialize(
        counted.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("docs"),
            F.sum(F.col("base_failed").cast("long")).alias("failed")), "host-failures")
    rate = F.col("failed") / F.col("docs")
    moments = hosts.agg(
        (F.sum("failed") / F.sum("docs")).alias("mean"),
        (F.sum(rate * rate * F.col("docs")) / F.sum("docs")).alias("square")).first()
    mean = moments["mean"] or 0.0
    variance = max((moments["square"] or 0.0) - mean * mean, 1e-6)
    weight = max(mean * (1 - mean) / variance - 1, 1.0)
    return hosts.withColumn(
        "failure_rate", (F.col("failed") + mean * weight) / (F.col("docs") + weight))


def judge(counted: DataFrame, host: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry the rule counts.

    ``counted`` should be stored: it is read for the host totals and again for
    the verdicts, and a filter on rows that are not would count anew for every
    condition.  Only rejected hosts are joined back; as a rule
    they are few and are broadcast, past :data:`BROADCAST_ROWS` they are shuffled.
    """
    counted = counted.withColumn("base_failed", failed_rules())
    rejected = (host_failures(counted, host)
                .filter(F.col("failure_rate") > HOST_FAILURE_LIMIT)
                .select("host", F.lit(True).alias("host_failed")))
    if rejected.count() <= BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return (counted.join(rejected, counted[host].eqNullSafe(rejected["host"]), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull())
            .drop("host", "host_failed"))


def filter_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    counted = rule_counts(docs, F.col("text"), [
        F.col("doc_id"), version("source").alias("version"), F.col("source")])
    return without(docs, judge(materialize(counted, "rule-counts"), "source").filter("not kept"), "source")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict for every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    counted = rule_counts(docs, F.col("text"), [F.col("doc_id"), F.col("source")])
    return judge(materialize(counted, "rule-counts"), "source").select("doc_id", *COUNTS, "base_failed", "kept")
