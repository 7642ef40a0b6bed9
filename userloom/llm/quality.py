"""Quality scores of documents by pairwise ranking (Bradley-Terry).

A labelled good document should score above a labelled bad one. The weights
come from such preference pairs: logistic loss on the difference of their
features. Features describe how a text is written, never where it comes from.
Documents are then kept or rejected at a quantile of the scores of known good
ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.llm.batches import documents_text, map_batches
from userloom.session import written

# Labelled documents of a block, among which pairs are formed.
BLOCK_ROWS = 5_000
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset((
    "a an and are as at be by for from he in is it of on or that the this to was were with "
    "als auf aus das dem den der des die ein eine im ist mit nicht sich sie und von zu "
    "au aux avec ce dans de des du en est et il la le les par pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su una y").split())
FEATURES = ("log_words", "letters", "upper", "digits", "stops", "marks", "white", "lines",
            "word_length", "long_words", "distinct_words", "repeats", "distinct_lines",
            "function_words", "marked_words", "capital_words", "joined_words", "empty")

_CLASS = np.zeros(256, "u1")  # letters, capitals, digits, sentence marks, other marks, white space
for _n, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                             ".,;:?'", "!\"#$%&()*+-/<=>@[\\]^_`{|}~", " \t\n\r")):
    _CLASS[list(_chars.encode())] = _n + 1


def features(text: str) -> list[float]:
    """Values of ``FEATURES`` for one whole text."""
    words = text.split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    kinds = np.bincount(_CLASS[np.frombuffer(text.encode("utf-8", "replace"), "u1")], minlength=7)
    size, n = kinds.sum(), len(words)
    lower = [w.lower() for w in words]
    lines = [x for x in text.split("\n") if x.strip()]
    length = sum(map(len, words)) / n
    marked = sum(not w[-1].isalnum() and w[-1] not in ".,;:?" for w in words)
    return [np.log1p(n), (kinds[0] + kinds[1] + kinds[2]) / size, kinds[2] / size, kinds[3] / size,
            kinds[4] / size, kinds[5] / size, kinds[6] / size, len(lines) / n, min(length, 50) / 10,
            sum(len(w) > 20 for w in words) / n, len(set(lower)) / n ** 0.8,
            sum(map(str.__eq__, lower[1:], lower)) / n, len(set(lines)) / max(1, len(lines)),
            sum(w.strip(".,") in FUNCTION_WORDS for w in lower) / n, marked / n,
            sum(w.isupper() and len(w) > 1 for w in words) / n, words.count("|") / n, 0.0]


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``features`` of each whole text; null counts as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        values = [features(t) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "features": pa.array(values, pa.list_(pa.float64()))}

    return map_batches(documents_text(docs), run, f"doc_id {id_type}, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Ranking weights, their calibration to a probability and the scores of known documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float
    good_scores: np.ndarray
    bad_scores: np.ndarray
    known: KnownScores | None = None

    def score(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; higher means a good document is likelier."""
        ranks = np.clip((values - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * ranks + self.offset, -30, 30)))

    def threshold(self, lost: float) -> float:
        """A score under which a share ``lost`` of the known good documents lies.

        Any score between that quantile and the known document next below it would do;
        the middle leaves room for good documents that weren't labelled.
        """
        if self.known:
            return self.known.threshold(lost)
        if not len(self.good_scores):
            return 0.0
        quantile = float(np.quantile(self.good_scores, lost))
        known = np.concatenate([self.good_scores, self.bad_scores])
        return (quantile + float(known[known < quantile].max(initial=0.0))) / 2


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Weights of least logistic loss by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_ranking(values: np.ndarray, good: np.ndarray, pairs_each: int = 20,
                penalty: float = 1.0, seed: int = 7) -> QualityModel:
    """Learn from feature rows and their labels (true: good).

    Each document of the rarer label meets ``pairs_each`` of the other. With
    one label only there is no pair to learn from, and all scores are equal.
    """
    mean = values.mean(axis=0) if len(values) else np.zeros(len(FEATURES))
    scale = values.std(axis=0) + 1e-6 if len(values) else np.ones(len(FEATURES))
    x = np.clip((values - mean) / scale, -8, 8)
    yes, no = x[good], x[~good]
    share = (good.sum() + 1) / (len(good) + 2)
    if not len(yes) or not len(no):
        model = QualityModel(mean, scale, np.zeros(len(mean)), 0.0, np.log(share / (1 - share)), *[np.array([])] * 2)
    else:
        rng, n = np.random.default_rng(seed), pairs_each * min(len(yes), len(no))
        better, worse = (np.resize(rng.permutation(len(side)), n) for side in (yes, no))
        weights = _logistic(yes[better] - no[worse], np.ones(n), penalty * pairs_each)
        ranks = np.stack([x @ weights, np.ones(len(x))], axis=1)
        slope, offset = _logistic(ranks, good.astype(float), 1e-3)
        model = QualityModel(mean, scale, weights, max(slope, 0.0), offset, *[np.array([])] * 2)
    return QualityModel(mean, scale, model.weights, model.slope, model.offset,
                        *(np.sort(model.score(values[side])) if side.any() else np.array([]) for side in (good, ~good)))


def _summed(blocks: DataFrame, terms: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """The sum of ``terms(values, good, block)`` over all blocks of labelled documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n in range(batch.num_rows):
                good = batch.column("good")[n].values.to_numpy(zero_copy_only=False)
                values = batch.column("values")[n].values.to_numpy().reshape(len(good), -1)
                found = terms(values, good, batch.column("block")[n].as_py())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = blocks.mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def _newton(blocks: DataFrame, rows: Callable, size: int, penalty: float, steps: int = 25) -> np.ndarray:
    """As ``_logistic``, for the ``(x, y)`` that ``rows`` makes of each block."""
    w = np.zeros(size)
    for _ in range(steps):
        def terms(values: np.ndarray, good: np.ndarray, block: int, w: np.ndarray = w) -> np.ndarray:
            x, y = rows(values, good, block)
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            return np.append(x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x)

        sums = _summed(blocks, terms)
        step = np.linalg.solve(sums[size:].reshape(size, size) + penalty * np.eye(size), sums[:size] + penalty * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``features`` and ``good`` of each labelled document.

    Features are taken where the texts are read, so that a join with many labels
    shuffles a few numbers for each document and not its text.
    """
    return with_features(docs).join(labels, "doc_id").select("doc_id", "features", (F.col("quality") == 1).alias("good"))


def fit_quality(docs: DataFrame, labels: DataFrame, pairs_each: int = 20, penalty: float = 1.0) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; nulls are left out).
    The documents are dealt out to blocks by a hash. In each block, every document
    of the rarer label meets ``pairs_each`` of the other; all blocks add to one loss.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    count = max(1, labels.count() // BLOCK_ROWS)
    blocks = written(
        labelled_features(docs, labels)
        .select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"), F.struct("features", "good").alias("row"))
        .groupBy("block").agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .select("block", F.flatten("rows.features").alias("values"), F.col("rows.good").alias("good")), "labelled-blocks")
    size = len(FEATURES)
    sums = _summed(blocks, lambda values, good, _: np.concatenate(
        [[len(good), good.sum()], values.sum(axis=0), (values ** 2).sum(axis=0)]))
    if not len(sums):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0, 0.0, *[np.array([])] * 2)
    n, n_good, mean = sums[0], sums[1], sums[2:2 + size] / sums[0]
    scale = np.sqrt(np.maximum(sums[2 + size:] / n - mean ** 2, 0)) + 1e-6
    share = (n_good + 1) / (n + 2)
    if n_good in (0, n):
        return QualityModel(mean, scale, np.zeros(size), 0.0, np.log(share / (1 - share)), *[np.array([])] * 2)

    def pairs(values: np.ndarray, good: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        x = np.clip((values - mean) / scale, -8, 8)
        yes, no = x[good], x[~good]
        rng, met = np.random.default_rng(block), pairs_each * min(len(yes), len(no))
        better, worse = (np.resize(rng.permutation(len(side)), met) for side in (yes, no))
        return yes[better] - no[worse], np.ones(met)

    weights = _newton(blocks, pairs, size, penalty * pairs_each)

    def ranks(values: np.ndarray, good: np.ndarray, _: int) -> tuple[np.ndarray, np.ndarray]:
        x = np.clip((values - mean) / scale, -8, 8) @ weights
        return np.stack([x, np.ones(len(x))], axis=1), good.astype(float)

    slope, offset = _newton(blocks, ranks, 2, 1e-3)
    model = QualityModel(mean, scale, weights, max(slope, 0.0), offset, *[np.array([])] * 2)
    return replace(model, known=_known_scores(blocks, model))


def _known_scores(blocks: DataFrame, model: QualityModel) -> KnownScores:
    """The scores of all labelled documents, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, good in zip(batch.column("values"), batch.column("good")):
                scores = model.score(values.values.to_numpy().reshape(len(good), -1))
                yield pa.RecordBatch.from_arrays([pa.array(scores), good.values], ["score", "good"])

    return KnownScores(written(blocks.select("values", "good").mapInArrow(run, "score double, good boolean"), "known-scores"))


class KnownScores:
    """Scores of labelled documents in a table; tasks that get a model leave it behind."""

    def __init__(self, table: DataFrame | None = None):
        self.table = table

    def __reduce__(self):
        return KnownScores, ()

    def threshold(self, lost: float) -> float:
        """As ``QualityModel.threshold``, from exact counts of ever narrower ranges of scores."""
        good = self.table.where("good").select("score")
        n, low, high = good.agg(F.count("*"), F.min("score"), F.max("score")).first()
        rank = int(lost * (n - 1))  # good documents below the quantile
        while low < high:
            part = F.least(F.floor((F.col("score") - low) / (high - low) * 1000), F.lit(999))
            for _, count, low, high in sorted(good.where(F.col("score").between(low, high)).groupBy(part.alias("part"))
                                              .agg(F.count("*"), F.min("score"), F.max("score")).collect()):
                if rank < count:
                    break
                rank -= count
        return (low + (self.table.where(F.col("score") < low).agg(F.max("score")).first()[0] or 0.0)) / 2


def _score_column(docs: DataFrame, model: QualityModel) -> F.Column:
    @F.pandas_udf("double")
    def score(texts):
        out = np.empty(len(texts))
        for at in range(0, len(texts), 500):
            out[at:at + 500] = model.score(np.array([features(t) for t in texts[at:at + 500]]))
        return texts.__class__(out)

    return score(F.coalesce(docs["text"], F.lit("")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null and empty texts have a score too."""
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def keep_quality(docs: DataFrame, model: QualityModel, lost: float) -> DataFrame:
    """The documents, all columns unchanged, whose score reaches the quantile
    under which a share ``lost`` of the known good documents lies."""
    return docs.where(_score_column(docs, model) >= model.threshold(lost))
