"""Document quality: counts over whole texts, and thresholds that adapt to language and source.

Fixed cutoffs suit no two sources alike. Here each share of ``SHARES`` is summed up by a
mergeable quantile sketch for every language and source, and a document is judged against
the middle half of its own group, within wider limits that hold for the whole language: a
source that is mostly junk must not make junk usual. Groups with few documents use the merged
sketch of their language.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinesift.session import materialize

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50          # shorter documents fail at once
MAX_REPEAT_PERCENT = 50  # so do those with more of their words in repeated three-word windows
MIN_GROUP = 200         # documents that a language and source need for thresholds of their own
SKETCH_SIZE = 800       # k of the sketches: ranks are off by about 0.3 % at most
FENCE = 3.0             # how many spreads beyond the middle half are still good
LANGUAGE_FENCE = 4.5    # the same for the middle half of the whole language, which no source may exceed


class Share(NamedTuple):
    """A measure per document, its least spread in any group, and whether low values are bad too."""

    value: str
    least_spread: float
    both_sides: bool = False


SHARES = {
    "symbols": Share("try_divide(n_symbols, n_words)", 0.05),
    "capitals": Share("try_divide(n_capitals, word_chars)", 0.05),
    "word_length": Share("try_divide(word_chars, n_words)", 0.5, both_sides=True),
    "dup_lines": Share("try_divide(n_dup_lines, n_lines)", 0.15),
    "repeat_words": Share("try_divide(n_repeat_words, n_words)", 0.15),
}


def _without(data: bytes, drop: bytes) -> int:
    return len(data) - len(data.translate(None, drop))


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one text; a null text has no words.

    Words are what ASCII white space separates. A repeated line has a word and equals an
    earlier line. Words count as repeated if a window of three words that they are in occurs
    twice or more, its first place included.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    found = Counter(windows)
    repeated = 0
    if len(found) < len(windows):
        inside = np.zeros(len(words), dtype=bool)
        often = np.fromiter(map(found.__getitem__, windows), dtype=np.int64, count=len(windows)) > 1
        for place in range(3):
            inside[place:place + len(often)] |= often
        repeated = int(inside.sum())
    return (len(words), len(text or "") - _without(data, SPACES), _without(data, SYMBOLS), _without(data, CAPITALS),
            len(lines), len(lines) - len(set(lines)), repeated)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(x) for x in texts], columns=list(COUNTS), dtype="int64")


# Otherwise the planner would count every text twice, to filter by the counts before a join too.
_text_counts = _text_counts.asNondeterministic()


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``COUNTS`` and ``base_failed`` of every row."""
    counted = docs.select("doc_id", "lang", "source", _text_counts("text").alias("counts"))
    return counted.select("doc_id", "lang", "source", "counts.*").withColumn("base_failed", _base_failed())


def _base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def _quartiles(sketch: Column) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))


def thresholds(measured: DataFrame) -> DataFrame:
    """For each language and source, null included: ``low_<share>`` and ``high_<share>``.

    One sketch per share and group is built where the documents lie and merged after. A
    document is far out if it lies beyond the quartiles by more than ``FENCE`` times their
    distance, or times the share's least spread where all documents are much alike. No limit
    lies further out than ``LANGUAGE_FENCE`` allows around the quartiles of the language.
    """
    shares = measured.where("n_words > 0").select("lang", "source", *(F.expr(s.value).alias(k) for k, s in SHARES.items()))
    own = materialize(shares.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(k, SKETCH_SIZE).alias(k) for k in SHARES)), "sketches")
    by_lang = own.groupBy(F.col("lang").alias("of_lang")).agg(*(
        _quartiles(F.kll_merge_agg_double(k, SKETCH_SIZE)).alias(f"all_{k}") for k in SHARES))
    both = own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    found = both.select("lang", "source", *(f"all_{k}" for k in SHARES), *(
        F.when(F.col("docs") >= MIN_GROUP, _quartiles(F.col(k))).otherwise(F.col(f"all_{k}")).alias(k) for k in SHARES))
    bounds = []
    for k, share in SHARES.items():
        reach = f"{FENCE}D * greatest({k}[1] - {k}[0], {share.least_spread}D)"
        most = f"{LANGUAGE_FENCE}D * greatest(all_{k}[1] - all_{k}[0], {share.least_spread}D)"
        low = f"greatest({k}[0] - {reach}, all_{k}[0] - {most})"
        bounds.append(F.expr(low if share.both_sides else "CAST(NULL AS DOUBLE)").alias(f"low_{k}"))
        bounds.append(F.expr(f"least({k}[1] + {reach}, all_{k}[1] + {most})").alias(f"high_{k}"))
    return found.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *bounds)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: false for rows that failed at once or lie beyond a limit."""
    good = F.lit(True)
    for k, share in SHARES.items():
        value = F.expr(share.value)
        good &= value <= F.col(f"high_{k}")
        if share.both_sides:
            good &= value >= F.col(f"low_{k}")
    same = measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"])
    return measured.join(limits, same, "left").select(
        *(measured[c] for c in measured.columns), (~F.col("base_failed") & F.coalesce(good, F.lit(False))).alias("kept"))


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Repeated rows are judged alike; an empty table gives no rows.
    """
    measured = materialize(measure(docs), "measured")
    return judge(measured, materialize(thresholds(measured), "limits"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with the columns of ``docs``.

    Thresholds come from a first pass that only keeps the counts; the second pass counts
    again instead of moving texts between machines.
    """
    limits = materialize(thresholds(materialize(measure(docs), "measured")), "limits")
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "lang", "source",
                        _text_counts("text").alias("counts"))
    measured = whole.select("doc", "lang", "source", "counts.*").withColumn("base_failed", _base_failed())
    return judge(measured, limits).where("kept").select("doc.*")
