"""Quality rules with host-level verdicts, in DataFrame functions alone.

Hard rules reject a document by itself. Soft rules are signs of junk that good
pages show now and then: how strong they must be to reject a document depends on its
host's record of them, seen against all hosts. Documents that fail a hard rule aren't
part of that record. A host's rate is shrunk towards the rate of all hosts by an
empirical beta prior, so a host with few documents isn't judged by them alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from silvertide.llm.rates import beta_prior, shrunk
from silvertide.llm.state import checkpointed, set_aside

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _length(text: Column) -> Column:
    return F.char_length(text).cast("bigint")


def measure(documents: DataFrame, into: str = "measures") -> DataFrame:
    """Adds a struct column ``into`` with the counts named in MEASURES.

    Words are parted by ASCII white space; word_chars are code points in words;
    n_lines are lines with a word, and n_dup_lines those equal to an earlier one;
    n_repeat_words are words in a window of three that stands in the text twice or
    more. A null or empty text has zero of each.
    """
    text, words, windows, repeats = (f"{into}_{x}" for x in ("text", "words", "windows", "repeats"))
    body, word, window, repeat = map(F.col, (text, words, windows, repeats))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    trimmed = F.btrim(body, F.lit(_BLANKS))

    def stands_twice(w: Column, i: Column) -> Column:
        return F.coalesce(w.hash == F.get(window, i - 1).hash, F.lit(False)) | F.coalesce(
            w.hash == F.get(window, i + 1).hash, F.lit(False))

    documents = documents.withColumn(text, F.coalesce("text", F.lit("")))
    documents = documents.withColumn(words, F.when(trimmed == "", F.array().cast("array<string>"))
                                     .otherwise(F.split(trimmed, "[ \t-\r]+")))
    documents = documents.withColumn(windows, F.when(F.size(word) < 3, None).otherwise(F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(word) - 3),
        lambda i: F.struct(F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)).alias("hash"), i.alias("at"))))))
    documents = documents.withColumn(repeats, F.sort_array(F.filter(window, stands_twice)["at"]))
    covered = F.aggregate(
        F.transform(repeat, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(repeat, i + 1) - at, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    documents = documents.withColumn(into, F.struct(
        F.size(word).cast("bigint").alias("n_words"),
        _length(F.array_join(word, "")).alias("word_chars"),
        _length(F.regexp_replace(body, f"[^{_SYMBOLS}]+", "")).alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words")))
    return documents.drop(text, words, windows, repeats)


def hard_failure(m: Column, min_words: int = 50, max_repeat: float = 0.5) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (m.n_words < min_words) | (m.n_repeat_words > max_repeat * m.n_words)


def soft_failure(m: Column, max_symbols: float = 0.1, max_dup_lines: float = 0.3,
                 word_length: tuple[float, float] = (2.0, 12.0), times: Column | float = 1.0) -> Column:
    """Many symbols a word, many repeated lines, or words of unusual length: beyond its
    limit by a factor of over ``times``."""
    times = F.lit(times) if isinstance(times, float) else times
    return ((m.n_symbols > times * max_symbols * m.n_words) | (m.n_dup_lines > times * max_dup_lines * m.n_lines)
            | (times * m.word_chars < word_length[0] * m.n_words) | (m.word_chars > times * word_length[1] * m.n_words))


def judge(measured: DataFrame, measures: str = "measures", host: str = "source", ordinary: float = 2.0) -> DataFrame:
    """Adds base_failed, host_rate (the host's shrunken share of soft failures among
    documents that pass the hard rules) and kept: false for a hard failure, and for a
    soft one that is strong enough for its host. On a host with the rate of all hosts
    a sign must be ``ordinary`` times its limit; on others, as many times less or more
    as their rate is higher or lower, but never less than the limit.

    ``measured`` is read twice, so checkpoint it if it is costly to make. Documents
    without a host are judged as one host; other columns are kept, apart from ones
    named like the three results, which are replaced.
    """
    m, key = F.col(measures), f"{measures}_host"
    measured = measured.drop("base_failed", "host_rate", "kept")
    hosts = measured.groupBy(F.col(host).alias(key)).agg(
        F.count_if(~hard_failure(m)).alias("rows"), F.count_if(~hard_failure(m) & soft_failure(m)).alias("bad"))
    hosts = checkpointed(hosts).filter("rows > 0")
    mean, strength = beta_prior(hosts)
    rates = hosts.select(key, shrunk(F.col("bad"), F.col("rows"), mean, strength).alias("host_rate"))
    rate = F.coalesce("host_rate", F.lit(mean))  # a host of hard failures alone has no record
    times = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(F.lit(ordinary * mean), F.col("host_rate")), F.lit(1.0)))
    return measured.join(rates, measured[host].eqNullSafe(rates[key]), "left").drop(key).withColumn(
        "host_rate", rate).withColumn("base_failed", hard_failure(m)).withColumn(
        "kept", ~hard_failure(m) & ~soft_failure(m, times=times))


def keep_good(documents: DataFrame) -> DataFrame:
    """Documents that pass, with their columns unchanged."""
    plain, names = set_aside(documents, "text", "source")
    judged = judge(checkpointed(measure(plain, "quality")), "quality")
    return judged.filter("kept").select(plain.columns).withColumnsRenamed(names)
