"""Quality rules for documents, and a verdict on the hosts that publish them.

Rules look at one document each: too few words, too much repetition, too many
symbols, repeated lines. Their failures are counted by host. The failure rate
of a host with few documents says little, so each rate is drawn towards the
others by a beta prior fitted to the rates of all hosts. Documents of a host
whose rate stays above the limit are left out together with its failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.llm.text import WORD, text_of, words
from usagemart.session import shared_dir

_SYMBOL = r"[#*$%&|<>]"


def _repeated_positions(grams: Column) -> Column:
    """Positions of windows whose hash occurs more than once, from structs (hash, position) sorted by hash."""
    def again(gram: Column, k: Column) -> Column:
        after = F.get(grams, k + 1)["hash"] == gram["hash"]
        before = F.when(k > 0, F.get(grams, k - 1)["hash"] == gram["hash"])
        return F.coalesce(after, F.lit(False)) | F.coalesce(before, F.lit(False))

    return F.array_sort(F.transform(F.filter(grams, again), lambda g: g["at"]))


def measure(docs: DataFrame, window: int = 3) -> DataFrame:
    """doc_id, host (its source) and the counts that the rules use, one row per row of ``docs``.

    n_repeat_words counts the words within ``window``-word windows that occur
    twice or more in the text. A null or empty text has zero of everything.
    """
    lines = F.filter(F.split(text_of(), "\n"), lambda line: line.rlike(WORD))
    base = docs.select("doc_id", F.col("source").alias("host"), words(text_of()).alias("words"),
                       F.regexp_count(text_of(), F.lit(_SYMBOL)).alias("n_symbols"),
                       (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    starts = F.when(F.size("words") >= window, F.sequence(F.lit(0), F.size("words") - window))
    gram = lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(window)]).alias("hash"), i.alias("at"))
    grams = base.withColumn("grams", F.array_sort(F.transform(F.coalesce(starts, F.array().cast("array<int>")), gram)))
    again = grams.withColumn("again", _repeated_positions(F.col("grams")))
    reach = F.transform("again", lambda at, k: F.least(F.lit(window), F.coalesce(F.get("again", k + 1) - at, F.lit(window))))
    return again.select("doc_id", "host", F.size("words").cast("long").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                        F.col("n_symbols").cast("long").alias("n_symbols"),
                        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
                        F.aggregate(reach, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"))


def host_rates(measured: DataFrame, strongest: float = 1000.0) -> DataFrame:
    """host, host_documents, host_failures and host_rate: the failure rate drawn towards that of all hosts.

    The beta prior's strength, in documents, follows from how much further the
    hosts' rates lie apart than chance alone would put them, given the size of
    each (the method of moments for beta-binomial counts). A host of n documents
    weighs n / (n + 10), so that neither many tiny hosts nor one huge host settle
    it. With one host, or rates no further apart than by chance, the strength is
    ``strongest``; it is at least one document.
    """
    hosts = (measured.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"),
                                          F.count_if("failed").alias("host_failures")).checkpoint())
    n = F.col("host_documents")
    rate, w = F.col("host_failures") / n, n / (n + 10)
    sums = {"w": w, "ww": w * w, "rate": w * rate, "squares": w * rate * rate, "chance": w / n, "chance_w": w * w / n}
    # One row, whatever the number of hosts.
    t = hosts.agg(*[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in sums.items()]).first()
    mean, strength = t.rate / t.w if t.w else 0.0, strongest
    if 0 < mean < 1:
        apart = (t.squares - t.w * mean * mean) / (mean * (1 - mean))
        by_chance, at_most = t.chance - t.chance_w / t.w, t.w - t.ww / t.w
        if at_most - by_chance > 1e-9 * t.w and apart - by_chance > 1e-9 * t.w:
            alike = (apart - by_chance) / (at_most - by_chance)  # the correlation of two documents of one host
            strength = min(strongest, max(1.0, 1 / alike - 1))
    drawn = (F.col("host_failures") + mean * strength) / (F.col("host_documents") + strength)
    return hosts.withColumn("host_rate", drawn)


def judge(docs: DataFrame, highest_rate: float = 0.5, fewest_words: int = 50, most_repeated: float = 0.5,
          most_symbols: float = 0.1, most_repeated_lines: int = 10) -> DataFrame:
    """The counts of every document, base_failed, failed, its host's rate, and kept.

    ``base_failed``: fewer than ``fewest_words`` words, or a larger share than
    ``most_repeated`` of them repeated; such documents are not kept. ``failed``
    adds symbols (a share of the characters in words) and repeated lines and
    counts against the host; hosts above ``highest_rate`` lose all documents.
    A null source is a host of its own. No documents give no rows.
    """
    shared_dir(docs.sparkSession)
    base = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    failed = (F.col("base_failed") | (F.col("n_symbols") > most_symbols * F.col("word_chars"))
              | (F.col("n_dup_lines") > most_repeated_lines))
    measured = measure(docs).withColumn("base_failed", base).withColumn("failed", failed).checkpoint()
    hosts = host_rates(measured).withColumnRenamed("host", "of")
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left").drop("of")
                    .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= highest_rate)))
