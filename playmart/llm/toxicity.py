"""Toxicity scores from the nearest labelled examples, found in a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import text_bytes, text_slices
from playmart.llm.hashing import SIGNS, word_hashes

#: Documents scoring this much or more count as toxic.
THRESHOLD = 0.7
#: Texts whose nearest examples are searched at a time.
SEARCHED = 256
SCORES = "doc_id bigint, score double, nearest array<bigint>, similarities array<double>"


def _term_counts(texts: pa.Array, kept: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct word hashes and their counts; of ``kept`` (sorted), their places."""
    hashes, bounds = word_hashes(*text_bytes(texts), separators=SIGNS)
    if kept is not None:
        at = np.searchsorted(kept, hashes)
        at[at == len(kept)] = 0
        known = kept[at] == hashes if len(kept) else np.zeros(len(hashes), bool)
        hashes, bounds = at[known], np.concatenate([[0], np.cumsum(known)])[bounds]
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(hashes[start:end], return_counts=True)


def _vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of length one."""
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt((weights * weights).sum()) if len(terms) else weights


class BlockMaxIndex:
    """Inverted lists over unit vectors, with each term's largest weight per block of vectors.

    The largest weights bound the cosine of every vector in a block, so blocks
    that cannot hold one of the k nearest are skipped and results stay exact.
    Terms that a share ``common`` of the vectors or more hold keep a weight for
    every vector instead of a list, which is quicker to add up. Vectors are
    laid out by their most frequent term, so that those of one language or
    subject share blocks and the others are skipped.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int, block: int = 128,
                 common: float = 1 / 32):
        self.size, self.block, blocks = len(vectors), block, -(-len(vectors) // block)
        held = np.bincount(np.concatenate([t for t, _ in vectors]), minlength=terms)
        self.places = np.argsort([t[np.argmax(held[t])] if len(t) else terms for t, _ in vectors], kind="stable")
        vectors = [vectors[place] for place in self.places]
        owners = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        ids = np.concatenate([t for t, _ in vectors])
        weights = np.concatenate([w for _, w in vectors])
        self.largest = np.zeros((terms, blocks))
        np.maximum.at(self.largest, (ids, owners // block), weights)
        frequent = held >= common * len(vectors)
        self.frequent = np.flatnonzero(frequent)
        self.whole = np.zeros((blocks, len(self.frequent), block))
        dense = frequent[ids]
        row = np.searchsorted(self.frequent, ids[dense])
        self.whole[owners[dense] // block, row, owners[dense] % block] = weights[dense]
        ids, owners, weights = ids[~dense], owners[~dense], weights[~dense]
        order = np.argsort(ids, kind="stable")
        self.owners, self.weights = owners[order], weights[order]
        self.starts = np.searchsorted(ids[order], np.arange(terms + 1))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``vectors`` the k of greatest cosine above zero, best first, ties to the smaller place."""
        count, blocks = len(vectors), len(self.whole)
        owners = np.repeat(np.arange(count), [len(t) for t, _ in vectors])
        terms = np.concatenate([t for t, _ in vectors])
        weights = np.concatenate([w for _, w in vectors])
        spread = np.zeros((count, len(self.largest)))
        spread[owners, terms] = weights
        bounds = spread @ self.largest
        common = spread[:, self.frequent]

        lengths = self.starts[terms + 1] - self.starts[terms]
        at = np.arange(lengths.sum()) + np.repeat(self.starts[terms] - np.cumsum(lengths) + lengths, lengths)
        scores = np.bincount(np.repeat(owners * (blocks * self.block), lengths) + self.owners[at],
                             np.repeat(weights, lengths) * self.weights[at],
                             count * blocks * self.block).astype(float, copy=False).reshape(count, blocks, self.block)

        def scan(wanted: np.ndarray) -> None:
            for n in np.flatnonzero(wanted.any(axis=0)):
                rows = np.flatnonzero(wanted[:, n])
                scores[rows, n] += common[rows] @ self.whole[n]

        # The most promising blocks give a k-th best cosine that most others cannot reach.
        best = np.argpartition(bounds, -min(8, blocks), axis=1)[:, -min(8, blocks):]
        first = np.zeros(bounds.shape, bool)
        np.put_along_axis(first, best, True, axis=1)
        scan(first)
        seen = np.take_along_axis(scores, best[:, :, None], axis=1).reshape(count, -1)
        reached = np.partition(seen, -k, axis=1)[:, -k] - 1e-12 if seen.shape[1] > k else np.zeros(count)
        others = ~first & (bounds >= reached[:, None])
        scan(others)
        # Equal vectors tie whatever the order of the sums.
        rows, n, m = np.nonzero((scores >= np.maximum(reached, 1e-12)[:, None, None]) & (first | others)[:, :, None])
        found, cosines = self.places[n * self.block + m], np.round(scores[rows, n, m], 12)
        order = np.lexsort((found, -cosines, rows))
        ends = np.searchsorted(rows, np.arange(count + 1))
        return [(found[part], cosines[part]) for part in
                (order[start:min(start + k, end)] for start, end in zip(ends[:-1], ends[1:]))]


class NeighbourModel:
    """Votes of the labelled examples nearest to a text, calibrated to probabilities."""

    def __init__(self, examples: list, shares: dict[int, float], neighbours: int, min_association: float):
        self.neighbours = neighbours
        self.ids = np.array([row.doc_id for row in examples], np.int64)
        self.labels = np.array([row.toxic for row in examples], float)
        # Classes are sampled at different rates; votes count for their share of all labels.
        self.votes = np.array([shares[row.toxic] for row in examples])
        counted = [(np.frombuffer(row.terms, np.uint64), np.frombuffer(row.counts, np.int64)) for row in examples]
        self.kept = self._associated(counted, min_association)
        self.counted = []
        for terms, counts in counted:
            known = np.isin(terms, self.kept)
            self.counted.append((np.searchsorted(self.kept, terms[known]), counts[known]))

    def _associated(self, counted: list, min_association: float) -> np.ndarray:
        """Words whose presence depends on the label, by a chi-squared test."""
        terms, places = np.unique(np.concatenate([t for t, _ in counted]), return_inverse=True)
        labels = np.repeat(self.labels, [len(t) for t, _ in counted])
        toxic = np.bincount(places, labels, len(terms))
        other = np.bincount(places, 1 - labels, len(terms))
        all_toxic, everything = self.labels.sum(), len(self.labels)
        with np.errstate(divide="ignore", invalid="ignore"):
            cross = toxic * (everything - all_toxic - other) - other * (all_toxic - toxic)
            chi = everything * cross ** 2 / ((toxic + other) * (everything - toxic - other)
                                             * all_toxic * (everything - all_toxic))
        return terms[np.nan_to_num(chi, posinf=0) >= min_association]

    def fit(self, frequencies: np.ndarray, documents: int) -> None:
        """Weigh terms by their document frequency in the corpus, index the examples and calibrate."""
        self.idf = np.log1p(documents / np.maximum(frequencies, 1))
        vectors = [(terms, _vector(terms, counts, self.idf)) for terms, counts in self.counted]
        self.index = BlockMaxIndex(vectors, len(self.kept))
        without = np.array([not len(terms) for terms, _ in vectors])
        weights = self.votes if not without.any() else self.votes * without
        self.plain = float((weights * self.labels).sum() / weights.sum())
        del self.counted
        found = np.array([vote for vote, _, _ in self._votes(vectors, leave_out=True)])
        self.slope, self.shift = _logistic_fit(_logit(found), self.labels, self.votes)

    def _votes(self, vectors: list, leave_out: bool = False) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Each vector's share of toxic votes, its nearest examples and their cosines.

        With ``leave_out``, the vectors are the examples, and none votes for itself.
        """
        for start in range(0, len(vectors), SEARCHED):
            part = vectors[start:start + SEARCHED]
            for place, (found, cosines) in enumerate(self.index.nearest(part, self.neighbours + leave_out), start):
                if leave_out:
                    others = found != place
                    found, cosines = found[others][:self.neighbours], cosines[others][:self.neighbours]
                power = cosines ** 2 * self.votes[found]
                vote = float((power * self.labels[found]).sum() / power.sum()) if len(found) else self.plain
                yield vote, found, cosines

    def score(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Each text's probability of being toxic, with the ids of its nearest examples and their cosines."""
        vectors = [(terms, _vector(terms, counts, self.idf)) for terms, counts in counted]
        for vote, found, cosines in self._votes(vectors):
            yield float(1 / (1 + np.exp(-self.slope * _logit(vote) - self.shift))), self.ids[found], cosines


def _logit(share):
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def _logistic_fit(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a weighted one-feature logistic regression, lightly held towards (1, 0)."""
    design, beta, prior = np.stack([x, np.ones_like(x)]), np.array([1.0, 0.0]), np.array([1.0, 0.0])
    weights = weights / weights.mean()
    for _ in range(25):
        p = 1 / (1 + np.exp(-beta @ design))
        slope = design @ (weights * (y - p)) - (beta - prior)
        beta = beta + np.linalg.solve((design * (weights * p * (1 - p))) @ design.T + np.eye(2), slope)
    return float(max(beta[0], 0.05)), float(beta[1])


def _examples(documents: DataFrame, labelled: DataFrame, per_class: int) -> list:
    """Term counts of at most ``per_class`` labelled documents of each class, chosen by a hash of the id."""
    chosen = None
    for label in (0, 1):
        part = labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                terms = list(_term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"),
                     pa.array([t.tobytes() for t, _ in terms], pa.binary()),
                     pa.array([n.astype(np.int64).tobytes() for _, n in terms], pa.binary())],
                    ["doc_id", "toxic", "terms", "counts"])

    # At most 2 * per_class pairs of numbers: small enough to send everywhere.
    return (documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
            .mapInArrow(count, "doc_id bigint, toxic int, terms binary, counts binary").collect())


def _document_frequencies(documents: DataFrame, kept: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each kept term stands, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(kept), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in text_slices(batch):
                for terms, _ in _term_counts(part.column("text"), kept):
                    seen[terms] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(kept)), pa.int64()),
                                          pa.array([rows, *seen.tolist()], pa.int64())], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    found = dict(counted.collect())
    return np.array([found.get(term, 0) for term in range(len(kept))], float), found.get(-1, 0)


def toxicity_scores(documents: DataFrame, labelled: DataFrame, examples_per_class: int = 4096,
                    neighbours: int = 31, min_association: float = 15.0) -> DataFrame:
    """Score every document by its nearest labelled examples.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1). At most
    ``examples_per_class`` documents of each class become examples; that bound
    keeps the index small enough to send to every task. Documents and examples
    are TF-IDF vectors over the words whose presence depends on the label
    (chi-squared of at least ``min_association``), with document frequencies
    counted over the whole corpus. A block-max inverted index finds the exact
    ``neighbours`` of greatest cosine; their votes, weighted by squared
    cosine, are calibrated on the examples themselves, each left out in turn.

    Returns ``doc_id``, ``score`` (0 to 1), and as evidence the ids in
    ``nearest`` with their ``similarities``. Null, empty and telltale-free
    texts get the calibrated share of toxic examples among such texts, without
    evidence. Labels that are null or of unknown documents are ignored; with
    labels of one class only, every score is that class.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    labelled = (labelled.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
                .where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    examples = _examples(documents, labelled, examples_per_class)
    classes = {row.toxic for row in examples}
    if len(classes) < 2:
        return documents.select("doc_id", F.lit(float(max(classes, default=0))).alias("score"),
                                F.array().cast("array<bigint>").alias("nearest"),
                                F.array().cast("array<double>").alias("similarities"))
    examples.sort(key=lambda row: (row.toxic, row.doc_id))
    population = dict(labelled.groupBy("toxic").count().collect())
    sampled = {label: sum(row.toxic == label for row in examples) for label in classes}
    model = NeighbourModel(examples, {label: population[label] / sampled[label] for label in classes},
                           neighbours, min_association)
    model.fit(*_document_frequencies(documents, model.kept))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sent.value
        for batch in batches:
            for part in text_slices(batch):
                rows = list(found.score(list(_term_counts(part.column("text"), found.kept))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([r[0] for r in rows], pa.float64()),
                     pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                     pa.array([r[2] for r in rows], pa.list_(pa.float64()))],
                    ["doc_id", "score", "nearest", "similarities"])

    return documents.mapInArrow(score, SCORES)
