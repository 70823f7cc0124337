"""Toxic words and passages found by a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import (
    flat_text, map_texts, per_batch, shipped, windows, word_hashes, words)
from cohortkit.session import new_work_dir

# Labelled documents that the model is fitted on, chosen by the hash of their ids.
LABELLED_ROWS = 12_000

# A feature needs this many toxic documents, and this share of toxic ones among its own.
MIN_DOCUMENTS = 3
MIN_SHARE = 0.4

# Beginnings of words in bytes; the last one stands for whole words.
STEMS = (4, 5, 6, 7, 8, 10, 1 << 30)

# Borders of the levels of evidence that a word can give; level 0 gives none.
LEVELS = np.array([MIN_SHARE, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95])
TOXIC_LEVEL = 2

_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Evidence:
    """How many toxic and clean documents each known feature occurs in."""

    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    prior: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def levels(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               label: np.ndarray | None = None) -> np.ndarray:
        """The strongest evidence among each word's features.

        ``label`` gives the label of each word's document if that document is among the
        counted ones; its own count is then left out.
        """
        share = np.zeros(len(starts))
        for size in STEMS:
            keys = _feature(data, starts, ends, size)
            hit = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
            known = self.keys[place] == keys[hit]
            hit, place = hit[known], place[known]
            toxic, clean = self.toxic[place], self.clean[place]
            if label is not None:
                toxic, clean = toxic - label[hit], clean - (1 - label[hit])
            share[hit] = np.maximum(share[hit],
                                    (toxic + 4 * self.prior) / (np.maximum(toxic + clean, 0) + 4))
        return np.searchsorted(LEVELS, share, "right")


def _feature(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return word_hashes(data, starts, np.minimum(ends, starts + size), lower=True) ^ np.uint64(size)


@dataclass
class Chain:
    """A chain of two states, clean and toxic, over a text's words.

    A word's weight depends on its level of evidence; ``enter`` and ``stay`` weigh a toxic
    word after a clean and after a toxic one. Words without evidence share one transition
    matrix, so a run of them is crossed at once by its power.
    """

    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(LEVELS) + 1))
    enter: float = -4.0
    stay: float = -1.0
    calibration: np.ndarray = field(default_factory=lambda: np.array([-4.0, 4.0, 2.0]))

    def _moves(self, gaps: np.ndarray) -> np.ndarray:
        """The transition matrix to the power of each gap, up to a common factor."""
        quiet = np.array([[1.0, np.exp(self.enter + self.weights[0])],
                          [1.0, np.exp(self.stay + self.weights[0])]])
        values, vectors = np.linalg.eig(quiet)
        powers = (values / values.max()) ** gaps[:, None]
        return np.einsum("ij,nj,jk->nik", vectors, powers, np.linalg.inv(vectors))

    def marginals(self, levels: np.ndarray, gaps: np.ndarray, counts: np.ndarray,
                  tails: np.ndarray) -> np.ndarray:
        """Each evident word's probability of being toxic, by a forward and a backward pass.

        ``levels`` and ``gaps`` (the words without evidence before each) run over all texts;
        ``counts`` are the evident words of each text and ``tails`` the words after the last.
        """
        step = np.array([[1.0, np.exp(self.enter)], [1.0, np.exp(self.stay)]])
        moves = self._moves(gaps) @ step
        moves[:, :, 1] *= np.exp(self.weights[levels])[:, None]
        order = np.argsort(-counts, kind="stable")  # texts with many such words come first
        counts, first = counts[order], (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
        forward = np.zeros((len(levels), 2))
        state = np.tile([1.0, 0.0], (len(counts), 1))
        for k, n in enumerate(active):
            state = (state[:n, :, None] * moves[first[:n] + k]).sum(axis=1)
            state /= state.sum(axis=1, keepdims=True)
            forward[first[:n] + k] = state
        toxic = np.zeros(len(levels))
        back = self._moves(tails[order]).sum(axis=2)
        for k in range(len(active) - 1, -1, -1):
            at = first[:active[k]] + k
            both = forward[at] * back[:active[k]]
            toxic[at] = both[:, 1] / both.sum(axis=1)
            earlier = (moves[at] * back[:active[k], None, :]).sum(axis=2)
            back[:active[k]] = earlier / earlier.sum(axis=1, keepdims=True)
        return toxic

    def fitted(self, levels: np.ndarray, beside: np.ndarray, toxic: np.ndarray,
               words: np.ndarray) -> Chain:
        """Fits the weights to labelled words by their pseudo-likelihood.

        Each entry stands for ``words`` words of one level, label and number of toxic words
        ``beside`` them. Given its neighbours, a word is toxic with the log-odds ``weight +
        enter + beside * (stay - enter)``, so this is a regularized logistic regression.
        """
        inputs = np.zeros((len(levels), len(LEVELS) + 2))
        inputs[np.arange(len(levels)), levels] = 1.0
        inputs[:, -1] = beside
        values, ridge = np.zeros(inputs.shape[1]), 0.5
        for _ in range(50):
            guess = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
            slope = inputs.T @ (words * (toxic - guess)) - ridge * values
            curve = (inputs * (words * guess * (1 - guess))[:, None]).T @ inputs
            change = np.linalg.solve(curve + ridge * np.eye(len(values)), slope)
            values = values + np.clip(change, -2, 2)
        enter = values[0]
        return replace(self, weights=np.append(0.0, values[1:-1] - enter), enter=float(enter),
                       stay=float(enter + values[-1]))

    def scores(self, strongest: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Document scores from the strongest marginal and the expected number of toxic words."""
        inputs = np.stack([np.ones(len(strongest)), strongest, np.log1p(expected)])
        return 1 / (1 + np.exp(-np.clip(self.calibration @ inputs, -30, 30)))

    def calibrated(self, strongest: np.ndarray, expected: np.ndarray, label: np.ndarray) -> Chain:
        """Fits ``scores`` to document labels by Newton's method."""
        inputs = np.stack([np.ones(len(strongest)), strongest, np.log1p(expected)], axis=1)
        chain, ridge = replace(self, calibration=np.zeros(3)), np.diag([0.01, 0.1, 0.1])
        for _ in range(30):
            guess = chain.scores(strongest, expected)
            slope = inputs.T @ (label - guess) - ridge @ chain.calibration
            curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + ridge
            chain = replace(chain, calibration=chain.calibration + np.linalg.solve(curve, slope))
        return chain


def _evident(column: pa.Array, evidence: Evidence, labels: np.ndarray | None = None) -> tuple:
    """The words with evidence of all texts, as ``Chain.marginals`` takes them, and where they
    stand in the text bytes."""
    data, offsets = flat_text(column)
    starts, ends, first = words(data, offsets, _IS_BREAK)
    number = np.repeat(np.arange(len(column)), np.diff(first))
    levels = evidence.levels(data, starts, ends, None if labels is None else labels[number])
    found = np.flatnonzero(levels)
    counts = np.bincount(number[found], minlength=len(column))
    before = np.append(-1, found[:-1]) if len(found) else found
    gaps = found - np.maximum(before + 1, first[number[found]])
    last = first[:-1] - 1
    np.maximum.at(last, number[found], found)
    return levels[found], gaps, counts, first[1:] - 1 - last, starts[found], ends[found]


def _per_text(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greatest value and sum of values of each text."""
    strongest, owner = np.zeros(len(counts)), np.repeat(np.arange(len(counts)), counts)
    np.maximum.at(strongest, owner, values)
    return strongest, np.bincount(owner, values, minlength=len(counts))


def _training_texts(docs: DataFrame, labels: DataFrame, labelled_rows: int) -> DataFrame:
    """A bounded sample of labelled texts, of near copies only one, written once."""
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_text(batch.column(1))
        starts, ends, first = words(data, offsets, _IS_BREAK)
        hashes = word_hashes(data, starts, ends, lower=True)
        runs = [windows(own, min(3, len(own))) for own in (hashes[a:b] for a, b in zip(first, first[1:]))]
        ends = [[int(end(own)) >> 1 if len(own) else 0 for own in runs] for end in (np.min, np.max)]
        return pa.record_batch([*batch.columns, *(pa.array(x, pa.int64()) for x in ends)],
                               ["toxic", "text", "least", "greatest"])

    # Near copies mostly share their least and their greatest run of three words; counted one by
    # one, they would make every word of a copied toxic text look toxic. Other texts that have a
    # phrase in common hardly share both.
    sample = (docs.select("doc_id", F.col("text").cast("string"))
              .join(F.broadcast(chosen), "doc_id").select("toxic", "text")
              .mapInArrow(per_batch(sign, "text"), "toxic int, text string, least long, greatest long")
              .groupBy("toxic", "least", "greatest").agg(F.min("text").alias("text")))
    table = new_work_dir(docs.sparkSession, "toxicity-sample")
    sample.select("toxic", "text").write.parquet(table)
    return docs.sparkSession.read.parquet(table)


def _documents_per_feature(texts: DataFrame, known: np.ndarray | None) -> DataFrame:
    """In how many texts each feature occurs; only ``known`` ones if given."""
    wanted = shipped(texts, known)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_text(batch.column(0))
        starts, ends, first = words(data, offsets, _IS_BREAK)
        keys = np.stack([_feature(data, starts, ends, size) for size in STEMS])
        own = [np.unique(keys[:, a:b]) for a, b in zip(first, first[1:])]
        found, number = np.unique(np.concatenate(own), return_counts=True)
        if wanted.value is not None:
            keep = np.isin(found, wanted.value)
            found, number = found[keep], number[keep]
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(number, pa.int64())],
                               ["feature", "texts"])

    return (texts.select("text").mapInArrow(per_batch(count, "text"), "feature long, texts long")
            .groupBy("feature").agg(F.sum("texts").alias("texts")))


def fit_model(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS
              ) -> tuple[Evidence, Chain]:
    """Learns toxic words and the chain over them from document labels (``toxic`` 0 or 1).

    Uses at most ``labelled_rows`` labelled documents, which also bound the words it knows. A word counts as labelled toxic if its
    document is toxic and the word, or a beginning of it, occurs mostly in other toxic ones.
    """
    texts = _training_texts(docs, labels, labelled_rows)
    sizes = dict(map(tuple, texts.groupBy("toxic").count().collect()))
    toxic = (_documents_per_feature(texts.where("toxic = 1"), None)
             .where(F.col("texts") >= MIN_DOCUMENTS).toPandas())
    keys = toxic["feature"].to_numpy(np.int64).view(np.uint64)
    clean = dict(map(tuple, _documents_per_feature(texts.where("toxic = 0"), keys).collect()))
    clean = np.array([clean.get(k, 0) for k in toxic["feature"]], float)
    count = toxic["texts"].to_numpy(float)
    order = np.argsort(keys)
    order = order[count[order] / (count + clean)[order] >= MIN_SHARE]
    prior = sizes.get(1, 0) / max(1, sum(sizes.values()))
    evidence = Evidence(np.append(keys[order], np.uint64(2**64 - 1)), np.append(count[order], 0.0),
                        np.append(clean[order], 0.0), prior)

    shared = shipped(docs, evidence)

    def labelled_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        label = batch.column(0).to_numpy(zero_copy_only=False)
        levels, gaps, counts, tails, _, _ = _evident(batch.column(1), shared.value, label)
        owner = np.repeat(np.arange(len(counts)), counts)
        marked = (levels >= TOXIC_LEVEL) & (label[owner] == 1)
        joined = (gaps[1:] == 0) & (owner[1:] == owner[:-1])
        beside = np.zeros(len(levels), np.int64)
        beside[1:] += joined & marked[:-1]
        beside[:-1] += joined & marked[1:]
        # Words without evidence are clean; two at most stand beside each toxic word.
        near = int(2 * marked.sum() - beside[marked].sum() - beside[~marked].sum())
        quiet = int(gaps.sum() + tails.sum())
        columns = [np.append(levels, [0, 0]), np.append(beside, [0, 1]), np.append(marked, [0, 0]),
                   np.append(np.ones(len(levels), np.int64), [max(0, quiet - near), near])]
        return pa.record_batch([pa.array(x.astype(np.int64)) for x in columns],
                               ["level", "beside", "toxic", "words"])

    table = (texts.select("toxic", "text")
             .mapInArrow(per_batch(labelled_words, "text"),
                         "level long, beside long, toxic long, words long")
             .groupBy("level", "beside", "toxic").agg(F.sum("words").alias("words"))
             .orderBy("level", "beside", "toxic").toPandas())
    chain = Chain()
    if table["toxic"].any():
        chain = chain.fitted(*(table[c].to_numpy() for c in ("level", "beside", "toxic", "words")))
    fitted = shipped(docs, chain)

    def summaries(batch: pa.RecordBatch) -> pa.RecordBatch:
        label = batch.column(0).to_numpy(zero_copy_only=False)
        levels, gaps, counts, tails, _, _ = _evident(batch.column(1), shared.value, label)
        found = _per_text(fitted.value.marginals(levels, gaps, counts, tails), counts)
        return pa.record_batch([batch.column(0), *map(pa.array, found)],
                               ["toxic", "strongest", "expected"])

    found = (texts.select("toxic", "text")
             .mapInArrow(per_batch(summaries, "text"), "toxic int, strongest double, expected double")
             .orderBy("toxic", "strongest", "expected").toPandas())
    if found["toxic"].nunique() == 2:
        chain = chain.calibrated(*(found[c].to_numpy() for c in ("strongest", "expected", "toxic")))
    return evidence, chain


def score_documents(docs: DataFrame, model: tuple[Evidence, Chain],
                    carried: Column | None = None) -> DataFrame:
    """Each document's toxicity from 0 to 1, and the toxic words in it.

    Returns ``doc_id`` (or what is ``carried``), ``score`` and ``spans`` for each row. ``spans`` holds the start and
    end (in characters) of each word that is more likely toxic than not. A null or empty text
    has the score of a text without any evidence.
    """
    shared = shipped(docs, model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        evidence, chain = shared.value
        levels, gaps, counts, tails, starts, ends = _evident(batch.column(1), evidence)
        marginal = chain.marginals(levels, gaps, counts, tails)
        data, offsets = flat_text(batch.column(1))
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        owner = np.repeat(np.arange(len(counts)), counts)
        toxic = marginal >= 0.5
        spans = np.stack([characters[x[toxic]] - characters[offsets[owner[toxic]]]
                          for x in (starts, ends)], axis=1)
        per_text = np.append(0, np.cumsum(np.bincount(owner[toxic], minlength=len(counts))))
        pairs = pa.ListArray.from_arrays(pa.array(np.arange(len(spans) + 1) * 2, pa.int32()),
                                         pa.array(spans.ravel(), pa.int32()))
        return pa.record_batch(
            [batch.column(0), pa.array(chain.scores(*_per_text(marginal, counts))),
             pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), pairs)],
            [batch.schema.names[0], "score", "spans"])

    return map_texts(docs, score, "score double, spans array<array<int>>", carried)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by id, whose labels are kept for tests of the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document by a model that has not seen the held-out labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~is_held_out())
    return score_documents(docs, fit_model(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
