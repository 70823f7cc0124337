"""Quality rules for documents: counts over whole texts and a learned list of reject rules."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import flat_text, map_texts, mix, windows, word_hashes, words

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Labelled documents that the rules are learned from, chosen by the hash of their ids.
LABELLED_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_marks")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_IS_MARK = np.isin(np.arange(256), list(b"!?.,;:\"'()[]{}=+-_/\\~^`@"))
_DOC = np.uint64(0xD6E8FEB86659FD93)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order] = np.append(same, False) | np.insert(same, 0, False) if len(keys) else False
    return found


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` of every text. A null or empty text has one line and no words."""
    data, offsets = flat_text(column)

    def per_text(chosen: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(chosen)])[borders])

    starts, ends, first_word = words(data, offsets)
    solid = np.zeros(len(data) + 1, np.int64)
    np.add.at(solid, starts, 1)
    np.add.at(solid, ends, -1)
    in_word = np.cumsum(solid[:-1]) > 0
    found = {"n_words": np.diff(first_word),
             "word_chars": per_text(in_word & ((data & 0xC0) != 0x80), offsets),
             "n_symbols": per_text(_IS_SYMBOL[data], offsets),
             "n_capitals": per_text(_IS_CAPITAL[data], offsets),
             "n_marks": per_text(_IS_MARK[data], offsets)}

    # Lines: cut at every line feed and at the borders of texts.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    text_of_line = np.repeat(np.arange(len(column)), per_text(data == 10, offsets) + 1)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = word_hashes(data, line_starts, line_ends) + text_of_line.astype(np.uint64) * _DOC
    texts = text_of_line[worded]
    distinct = np.unique(mix(lines[worded]), return_index=True)[1]
    found["n_lines"] = np.bincount(text_of_line, minlength=len(column))
    found["n_dup_lines"] = (np.bincount(texts, minlength=len(column))
                            - np.bincount(texts[distinct], minlength=len(column)))

    # Words covered by a run of words that occurs again in the same text.
    text_of_word = np.repeat(np.arange(len(column)), found["n_words"])
    runs = windows(word_hashes(data, starts, ends), REPEAT_WINDOW)
    whole = np.flatnonzero(text_of_word[:len(runs)] == text_of_word[REPEAT_WINDOW - 1:][:len(runs)])
    again = whole[_repeated(mix(runs[whole] + text_of_word[whole].astype(np.uint64) * _DOC))]
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[again] += 1
    cover[again + REPEAT_WINDOW] -= 1
    found["n_repeat_words"] = per_text(np.cumsum(cover[:-1]) > 0, first_word)
    return found


def count_texts(docs: DataFrame, carried: Column | None = None) -> DataFrame:
    """``doc_id`` (or what is ``carried``) and the ``COUNTS`` of each document's whole text."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = text_counts(batch.column(1))
        return pa.record_batch([batch.column(0), *[pa.array(found[n], pa.int64()) for n in COUNTS]],
                               [batch.schema.names[0], *COUNTS])

    return map_texts(docs, count, ", ".join(f"{n} long" for n in COUNTS), carried)


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Condition:
    """One comparison of a statistic with a threshold."""

    statistic: str
    above: bool
    threshold: float

    def of(self, values: pd.DataFrame) -> np.ndarray:
        column = values[self.statistic].to_numpy()
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = statistics()[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _met(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *[c.of(values) for c in rule]])


def _grown(values: pd.DataFrame, bad: np.ndarray, most: int) -> Rule:
    """Adds the condition with the greatest information gain until only bad rows are left."""
    rule: Rule = ()
    inside = np.ones(len(values), bool)
    while len(rule) < most and (~bad & inside).any() and (bad & inside).any():
        share = np.log2(bad[inside].mean())
        best, gain = None, 1e-9
        for name in values.columns:
            order = np.argsort(values[name].to_numpy()[inside], kind="stable")
            column = values[name].to_numpy()[inside][order]
            hits = np.concatenate([[0], np.cumsum(bad[inside][order])])
            cuts = np.flatnonzero(column[1:] > column[:-1]) + 1
            for above in (False, True):
                caught = hits[-1] - hits[cuts] if above else hits[cuts]
                held = len(column) - cuts if above else cuts
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(caught > 0, caught * (np.log2(caught / held) - share), -1)
                if len(gains) and gains.max() > gain:
                    k = int(gains.argmax())
                    gain = gains[k]
                    middle = float(column[cuts[k] - 1] + column[cuts[k]]) / 2
                    best = Condition(name, above, middle)
        if best is None:
            break
        rule = (*rule, best)
        inside &= best.of(values)
    return rule


def learned_rules(values: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.95,
                  max_conditions: int = 4, seed: int = 7) -> list[Rule]:
    """Reject rules by sequential covering, each a conjunction of threshold conditions.

    A rule is grown on two thirds of the labelled rows that no earlier rule covers, and
    pruned on the rest by dropping its last conditions while that serves it. The list ends
    when a rule covers too few bad rows there or is right less often than ``min_precision``.
    Without labelled rows of both kinds there are no rules.
    """
    held_out = np.random.default_rng(seed).random(len(values)) < 1 / 3
    left, rules = np.ones(len(values), bool), []
    while (bad & left & ~held_out).any():
        grow, prune = left & ~held_out, left & held_out
        rule = _grown(values[grow], bad[grow], max_conditions)

        def worth(candidate: Rule) -> tuple[float, int]:
            met = _met(candidate, values[prune])
            right = int((met & bad[prune]).sum())
            return (2 * right - met.sum()) / max(1, met.sum()), right

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        score, right = worth(rule)
        if not rule or right < 3 or score < 2 * min_precision - 1:
            break
        rules.append(rule)
        left &= ~_met(rule, values)
    return rules


def statistics() -> dict[str, Column]:
    """What a learned rule may look at. None depends on a text's length alone."""
    return {"symbol_share": _ratio("n_symbols", "word_chars"),
            "capital_share": _ratio("n_capitals", "word_chars"),
            "mark_share": _ratio("n_marks", "word_chars"),
            "repeat_share": _ratio("n_repeat_words", "n_words"),
            "dup_line_share": _ratio("n_dup_lines", "n_lines"),
            "mean_word_chars": _ratio("word_chars", "n_words")}


def fit_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learns reject rules from labelled documents (``quality`` 0 is bad, 1 is good).

    At most ``labelled_rows`` labelled ids, chosen by hash, are used; only their texts are
    counted. An id with several labels is bad if one of them is 0.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    known = count_texts(docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).join(chosen, "doc_id")
    names = statistics()
    found = (known.where(F.col("n_words") >= MIN_WORDS)
             .select(*[c.alias(n) for n, c in names.items()], "quality")
             .orderBy(*names, "quality").toPandas())
    return learned_rules(found[list(names)], found["quality"].to_numpy() == 0)


def judge_documents(docs: DataFrame, labels: DataFrame, carried: Column | None = None) -> DataFrame:
    """Counts of every document and whether it is kept.

    ``base_failed`` holds for fewer than ten words or more than a fifth of them in repeated
    runs of five. Other documents are kept unless one of the learned rules rejects them
    (``fit_rules``); the rules form one conditional expression over the counts. A null text
    has no words and fails. Returns ``doc_id`` (or what is ``carried``), the ``COUNTS``, ``base_failed, kept``, one
    row per document row.
    """
    verdict = F.when(F.col("base_failed"), False)
    for rule in fit_rules(docs, labels):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        verdict = verdict.when(met, False)
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (count_texts(docs, carried).withColumn("base_failed", base)
            .withColumn("kept", verdict.otherwise(True)))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    judged = judge_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                             spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")
