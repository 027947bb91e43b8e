"""Toxicity classifier: a bidirectional gated recurrent network over windows of words.

A word enters as the sum of learnt vectors for its whole form and for the
characters at its start and end, so unseen forms of known words are recognised.  The network
reads a window in both directions, and attention pools its states into one
logit.  Every text is scored whole, in overlapping windows; a small logistic
model joins a document's window scores.

Labels name documents, not passages.  Training therefore takes, from all
windows of a document, those whose words are most typical of toxic documents,
and among them learns from those that the network itself scores highest.  The
weights that join window scores are fitted on all windows of other documents,
also strung together to texts many times as long, as every further window is
one more chance of a false alarm.

Defined results: a null or blank text has one empty window; repeated rows
score alike; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.labelled import held_out, training_rows
from trailmark.llm.scratch import written

SAMPLE = 4_000
WINDOW, STRIDE = 48, 36
FEATURES, INPUTS, STATES = 1 << 16, 8, 8
EPOCHS, BATCH, RATE = 4, 256, 0.01
TYPICAL_WINDOWS, TAUGHT_WINDOWS = 12, 2  # of every document
STRUNG = (4, 16, 64, 256)  # documents in a long text
REMEMBERED_WORDS = 500_000
THRESHOLD = 0.5
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "“”‘’«»…–—"


def word_features(word: str) -> list[int]:
    """Hashed ids of a word, of its ending, and of every beginning that a longer word shares."""
    data = word.strip(EDGES).encode()
    found = [zlib.crc32(data, 1) % FEATURES, zlib.crc32(data[-4:], 2) % FEATURES]
    return found + [zlib.crc32(data[:n]) % FEATURES for n in range(3, min(len(data), 13))]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def windows_of(words: list[str]) -> list[list[str]]:
    """Overlapping windows that cover every word; one empty window if there is none."""
    return [words[i:i + WINDOW] for i in range(0, max(1, len(words) - (WINDOW - STRIDE)), STRIDE)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Parameters of the network, its forward pass and its gradients.

    The gates of one direction lie side by side: update, reset, candidate.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"win": draw(INPUTS, 6 * STATES), "bin": np.zeros(6 * STATES, np.float32),
                  "rec0": draw(STATES, 3 * STATES), "rec1": draw(STATES, 3 * STATES),
                  "att": draw(2 * STATES), "out": draw(2 * STATES), "bias": np.full(1, -1, np.float32)}

    def forward(self, gates: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple | None]:
        """Logits of windows; ``gates`` (window, word, 6 x states) holds each word's share of all gates."""
        n, steps, _ = gates.shape
        states = np.zeros((n, steps, 2 * STATES), np.float32)
        trail: list[list[tuple]] = [[], []]
        for way in (0, 1):
            own, recurrent = slice(way * STATES, (way + 1) * STATES), self.p[f"rec{way}"]
            h = np.zeros((n, STATES), np.float32)
            for t in range(steps) if not way else range(steps - 1, -1, -1):
                x = gates[:, t, way * 3 * STATES:(way + 1) * 3 * STATES]
                r = h @ recurrent
                zr = sigmoid(x[:, :2 * STATES] + r[:, :2 * STATES])
                z, reset = zr[:, :STATES], zr[:, STATES:]
                new = np.tanh(x[:, 2 * STATES:] + reset * r[:, 2 * STATES:])
                live = z * mask[:, t, None]  # past the end of a text the state stays
                if keep:
                    trail[way].append((t, h, z, reset, new, r[:, 2 * STATES:], live))
                h = h + live * (new - h)
                states[:, t, own] = h
        weight = np.where(mask > 0, states @ self.p["att"], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True)) * mask
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nts->ns", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], (states, trail, weight, pooled) if keep else None

    def gradients(self, gates: np.ndarray, mask: np.ndarray, target: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean logistic loss by parameter, and by ``gates``."""
        logit, (states, trail, weight, pooled) = self.forward(gates, mask, keep=True)
        error = ((sigmoid(logit) - target) / len(target)).astype(np.float32)
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("ns,nts->nt", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        grad["att"] = np.einsum("nt,nts->s", to_score, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + to_score[:, :, None] * self.p["att"]
        to_gates = np.zeros_like(gates)
        for way in (0, 1):
            recurrent = self.p[f"rec{way}"]
            to_recurrent, to_h = np.zeros_like(recurrent), np.zeros((len(target), STATES), np.float32)
            for t, h, z, reset, new, r_new, live in reversed(trail[way]):
                to_h = to_h + to_states[:, t, way * STATES:(way + 1) * STATES]
                to_new = to_h * live * (1 - new**2)
                to_z = to_h * (new - h) * mask[:, t, None] * z * (1 - z)
                to_reset = to_new * r_new * reset * (1 - reset)
                x = np.concatenate([to_z, to_reset, to_new], axis=1)
                to_gates[:, t, way * 3 * STATES:(way + 1) * 3 * STATES] = x
                x[:, 2 * STATES:] *= reset
                to_recurrent += h.T @ x
                to_h = to_h * (1 - live) + x @ recurrent.T
            grad[f"rec{way}"] = to_recurrent
        return grad, to_gates


class Gates(dict):
    """Maps a word to its row in a growing table of gate inputs; row 0 stands for no word."""

    def __init__(self, network: Network):
        super().__init__()
        self.network = network
        self.rows = np.zeros((REMEMBERED_WORDS + 1, 6 * STATES), np.float32)

    def learn(self, words: list[str]) -> None:
        """Add the words that are new."""
        new = [w for w in dict.fromkeys(words) if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(dict.fromkeys(words))
        if new:
            features = [word_features(w) for w in new]
            starts = np.cumsum([0] + [len(f) for f in features[:-1]])
            inputs = np.add.reduceat(self.network.vectors[[f for own in features for f in own]], starts)
            first = len(self) + 1
            self.rows[first:first + len(new)] = inputs @ self.network.p["win"] + self.network.p["bin"]
            self.update(zip(new, range(first, first + len(new))))

    def logits(self, windows: list[list[str]]) -> np.ndarray:
        found = []
        for i in range(0, len(windows), 1024):
            part = windows[i:i + 1024]
            words = [w for window in part for w in window]
            self.learn(words)
            lengths = np.array([len(w) for w in part])
            rows = np.zeros((len(part), WINDOW), np.int32)
            rows[np.arange(WINDOW) < lengths[:, None]] = list(map(self.__getitem__, words))
            found.append(self.network.forward(self.rows[rows], (rows > 0).astype(np.float32))[0])
        return np.concatenate(found)


def summary(logits: np.ndarray) -> list[float]:
    """A text's highest window, how many windows stand out, and how many there are."""
    return [float(logits.max()), float(sigmoid(logits).sum()), float(len(logits))]


def inputs_of(summaries: np.ndarray) -> np.ndarray:
    """What a text's score is made of, from its summary."""
    highest, sums, windows = np.asarray(summaries).T
    return np.stack([np.ones(len(highest)), highest, np.log(0.05 + sums), np.log(windows), np.log(windows)**2 / 8], axis=1)


class Model:
    """The trained network and the weights that join a document's windows."""

    def __init__(self, network: Network | None, joined: np.ndarray | None):
        self.network, self.joined, self.gates = network, joined, None

    def __getstate__(self) -> dict:
        return {"network": self.network, "joined": self.joined, "gates": None}

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(texts))
        self.gates = self.gates or Gates(self.network)
        windows = [windows_of(words_of(text)) for text in texts]
        ends = np.cumsum([len(own) for own in windows])
        logits = np.split(self.gates.logits([w for own in windows for w in own]), ends[:-1])
        return sigmoid(inputs_of([summary(own) for own in logits]) @ self.joined)


class Corpus:
    """Windows of labelled documents as word numbers, and the hashed features of every word; word 0 stands for none."""

    def __init__(self, documents: list[list[list[str]]]):
        words = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for d in documents for window in d for w in window))}
        features = [[0]] + [word_features(w) for w in words]
        self.lengths = np.array([len(f) for f in features])
        self.flat = np.array([f for own in features for f in own])
        self.starts = np.concatenate([[0], self.lengths.cumsum()[:-1]])
        self.owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        self.windows = np.zeros((len(self.owner), WINDOW), np.int32)
        for row, window in zip(self.windows, (w for d in documents for w in d)):
            row[:len(window)] = [words[w] for w in window]

    def features_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature ids of some words, and the position of the word that each belongs to."""
        counts = self.lengths[words]
        shift = self.starts[words] - np.concatenate([[0], counts.cumsum()[:-1]])
        return self.flat[np.repeat(shift, counts) + np.arange(counts.sum())], np.repeat(np.arange(len(words)), counts)

    def logits(self, network: Network) -> np.ndarray:
        """The network's logit of every window."""
        table = np.add.reduceat(network.vectors[self.flat], self.starts) @ network.p["win"] + network.p["bin"]
        return np.concatenate([network.forward(table[rows], (rows > 0).astype(np.float32))[0]
                               for rows in np.array_split(self.windows, len(self.windows) // 2048 + 1)])


def teach(network: Network, corpus: Corpus, batches: Iterator[np.ndarray], target: np.ndarray) -> None:
    """One pass over batches of windows: Adam for the network, AdaGrad for the word vectors."""
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    squares = np.full(FEATURES, 1e-8, np.float32)
    for step, batch in enumerate(batches, 1):
        rows = corpus.windows[batch]
        used, place = np.unique(rows, return_inverse=True)
        ids, of = corpus.features_of(used)
        bounds = np.searchsorted(of, np.arange(len(used)))
        inputs = np.add.reduceat(network.vectors[ids], bounds)
        gates = (inputs @ network.p["win"] + network.p["bin"])[place.reshape(rows.shape)]
        grad, to_gates = network.gradients(gates, (rows > 0).astype(np.float32), target[corpus.owner[batch]])
        order = np.argsort(place.ravel(), kind="stable")
        firsts = np.searchsorted(place.ravel()[order], np.arange(len(used)))
        by_word = np.add.reduceat(to_gates.reshape(-1, 6 * STATES)[order], firsts)
        grad |= {"win": inputs.T @ by_word, "bin": by_word.sum(axis=0)}
        to_word = by_word @ network.p["win"].T
        to_vectors = np.stack([np.bincount(ids, to_word[of, i], FEATURES) for i in range(INPUTS)], axis=1)
        squares += (to_vectors**2).sum(axis=1)
        network.vectors -= (RATE * to_vectors / np.sqrt(squares)[:, None]).astype(np.float32)
        for name, g in grad.items():
            mean, square = moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g**2 - square)
            change = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
            network.p[name] -= (RATE * change).astype(np.float32)


def train(documents: list[list[list[str]]], target: np.ndarray, odds: np.ndarray) -> Network:
    """Train the network on the windows of labelled documents, starting from the log-odds of their features."""
    rng = np.random.default_rng(5)
    corpus = Corpus(documents)
    vectors = (rng.standard_normal((FEATURES, INPUTS)) * 0.02).astype(np.float32)
    vectors[:, 0] = odds / 4
    network = Network(vectors)
    by_word = np.maximum.reduceat(odds[corpus.flat], corpus.starts)
    rank = by_word[corpus.windows].max(axis=1)
    for _ in range(EPOCHS):
        # The windows that look most toxic stand for their document.
        order = np.lexsort((-rank, corpus.owner))
        place = np.arange(len(order)) - np.searchsorted(corpus.owner[order], corpus.owner[order])
        chosen = order[place < TAUGHT_WINDOWS]
        toxic = chosen[target[corpus.owner[chosen]] == 1]
        repeats = min(8, len(chosen) // max(1, 3 * len(toxic)))
        chosen = rng.permutation(np.concatenate([chosen] + [toxic] * repeats))
        teach(network, corpus, iter(np.array_split(chosen, len(chosen) // BATCH + 1)), target)
        rank = corpus.logits(network)
    return network


def strung_together(summaries: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summaries, labels and weights of the documents and of long texts made of them, at most one part of which is toxic."""
    rng = np.random.default_rng(9)
    clean, toxic = summaries[target == 0], summaries[target == 1]
    rows, truth, weights = [summaries], [target], [np.ones(len(target))]
    for size in STRUNG:
        parts = clean[rng.integers(0, len(clean), (len(target), size))]
        bad = np.arange(len(target)) % 4 == 0
        parts[bad, 0] = toxic[rng.integers(0, len(toxic), bad.sum())]
        rows.append(np.concatenate([parts[:, :, :1].max(axis=1), parts[:, :, 1:].sum(axis=1)], axis=1))
        truth.append(bad.astype(float))
        weights.append(np.full(len(target), 0.25))
    return np.concatenate(rows), np.concatenate(truth), np.concatenate(weights)


def join_weights(summaries: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic weights that turn a text's summary into its score."""
    rows, truth, weights = strung_together(summaries, target)
    rows = inputs_of(rows)
    joined = np.zeros(rows.shape[1])
    for _ in range(25):  # Newton steps
        p = sigmoid(rows @ joined)
        curvature = (rows * (weights * p * (1 - p))[:, None]).T @ rows + 0.05 * np.eye(len(joined))
        joined += np.linalg.solve(curvature, rows.T @ (weights * (truth - p)) - 0.05 * joined)
    return joined


def feature_odds(sample: DataFrame) -> np.ndarray:
    """Log-odds of every feature in toxic against other whole texts, drawn to 0 where few hold it."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((2, FEATURES), np.int64)
            for text, target in zip(batch.column("text"), batch.column("target").to_pylist()):
                found = {feature for word in set(words_of(text.as_py())) for feature in word_features(word)}
                counts[int(target), list(found)] += 1
            kind, feature = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"kind": kind, "feature": feature, "n": counts[kind, feature]})

    sums = (sample.mapInArrow(held, "kind bigint, feature bigint, n bigint")
            .groupBy("kind", "feature").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((2, FEATURES))
    counts[sums["kind"].to_numpy(), sums["feature"].to_numpy()] = sums["n"].to_numpy()
    toxic, n = sample.agg(F.sum("target"), F.count("*")).first()
    share = (counts + 0.5) / (np.array([[n - toxic], [toxic]]) + 1)
    held_by = counts.sum(axis=0)
    return np.log(share[1] / share[0]) * held_by / (held_by + 5)


def typical_windows(sample: DataFrame, odds: np.ndarray) -> DataFrame:
    """``(doc_id, target, windows)``: of all windows of a text, those whose words are most typical of toxic ones."""
    shared = sample.sparkSession.sparkContext.broadcast(odds)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                words = words_of(text.as_py())
                typical = {word: shared.value[word_features(word)].max() for word in set(words)}
                windows = sorted(windows_of(words), key=lambda own: -max(map(typical.get, own), default=0.0))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[i:i + 1].cast(pa.int64()), "target": batch.column("target")[i:i + 1],
                    "windows": pa.array([[" ".join(own) for own in windows[:TYPICAL_WINDOWS]]], pa.list_(pa.string()))})

    return sample.mapInArrow(chosen, "doc_id bigint, target double, windows array<string>")


def window_summaries(sample: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, target, summary)`` over all windows of every text."""
    shared = sample.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gates = Gates(shared.value)
        for batch in batches:
            found = [summary(gates.logits(windows_of(words_of(text.as_py())))) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "target": batch.column("target"),
                "summary": pa.array(found, pa.list_(pa.float64()))})

    return sample.mapInArrow(scored, "doc_id bigint, target double, summary array<double>")


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn ``toxic`` from the whole texts of at most ``sample`` labelled documents.

    Three quarters of them teach the network, the others weigh its window
    scores.  Texts are read in tasks; a few windows and numbers of each reach the driver.
    """
    rows = written(training_rows(documents, labels, "toxic", sample), "labelled")
    teaching = F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0
    parts = [rows.where(teaching), rows.where(~teaching)]
    if any(part.select("target").distinct().count() < 2 for part in parts):
        return Model(None, None)
    odds = feature_odds(parts[0])
    # Sorted, so that the model is the same whatever the order of arrival.
    taught = sorted(typical_windows(parts[0], odds).collect(), key=lambda row: row.doc_id)
    network = train([[own.split(" ") if own else [] for own in row.windows] for row in taught],
                    np.array([row.target for row in taught]), odds)
    weighed = sorted(window_summaries(parts[1], network).collect(), key=lambda row: row.doc_id)
    return Model(network, join_weights(np.array([row.summary for row in weighed]), np.array([row.target for row in weighed])))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = shared.value.score(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").cast(pa.int64()), "held_out": part.column("held_out"),
                    "score": pa.array(scores), "predicted": pa.array((scores >= THRESHOLD).astype(np.int32))})

    return documents.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        scored, "doc_id bigint, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score(documents, fit(documents, labels))
