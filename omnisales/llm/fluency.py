"""Score texts by masked pseudo-likelihood: how well each token follows from its neighbours on both sides.

A small network sees the two byte-pair tokens before a place and the two after
it, and predicts the token between them. All tokens of the vocabulary are leaves
of a binary tree, frequent ones near its root, and the network decides at every
node on the way down by what it sees around the place. So the probabilities of
all tokens add up to 1, and a word that no text had before still has one, from
its tokens. A document's score is the sum of the log-probabilities of its tokens.

Every token of every document is predicted once in training. Documents are dealt
to shards of some thousand each by a hash of their id, so the scores don't depend
on how many tasks or machines there are. Each shard improves the network on its own
documents, and the networks are averaged, each row of weights by the number of
examples that changed it. That is repeated for a few rounds, each with its share
of the places.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnisales.llm.byte_pairs import default_vocabulary, library_encoder, parse_ranks
from omnisales.llm.corpus import map_texts, read_table, small_batches
from omnisales.session import checkpoint

DIMENSIONS = 16
NEIGHBOURS = (-2, -1, 1, 2)
REACH = 2
MIXING = len(NEIGHBOURS) * DIMENSIONS
UPPER = 63  # most tokens pass most of these nodes, so they are computed for all at once
ROUNDS = 2
SHARD_DOCUMENTS = 8192
RATE = 0.1
BATCH = 1024
LARGEST_SCORE = 80.0


class TokenTree(NamedTuple):
    """The way from the root to every token; nodes are numbered from the root on, by falling frequency.

    Going right at a node counts as 1, going left as -1. Token 0 is the edge of a text and has no way.
    """

    upper: np.ndarray  # per token, the turn at each of the upper nodes, 0 if it isn't passed
    first: np.ndarray  # per token, where its lower nodes begin in the next two, and how many they are
    count: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    biases: np.ndarray  # per node, the log-odds of going right over all texts

    @property
    def mixing(self) -> int:
        """The network's first row of mixing weights, after one row for each token."""
        return len(self.count)

    @property
    def deciding(self) -> int:
        """The network's first row of a node."""
        return self.mixing + MIXING


def encode_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and the ``tokens`` of every text, as 32-bit numbers one above their ids."""

    def make() -> Callable[[Any, str | None], Iterator[tuple]]:
        encode = library_encoder(vocabulary)

        def row(doc_id: Any, text: str | None) -> Iterator[tuple]:
            yield doc_id, (np.array(encode(text or ""), np.int32) + 1).astype(np.int32).tobytes()

        return row

    schema = pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary())])
    return map_texts(docs, ["doc_id", "text"], "doc_id long, tokens binary", schema, make)


def deal_to_shards(encoded: DataFrame, n_documents: int) -> DataFrame:
    """The encoded texts with their ``shard``, one partition for each, in a fixed order."""
    shards = max(1, round(n_documents / SHARD_DOCUMENTS))
    dealt = encoded.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    return dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id", F.xxhash64("tokens"))


def count_tokens(encoded: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often every token of the vocabulary occurs in all texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"token": tokens.astype(np.int64), "n": n.astype(np.int64)})

    found = encoded.select("tokens").mapInArrow(tally, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(max(parse_ranks(vocabulary).values()) + 2, np.int64)
    counts[found["token"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts[1:]


def token_tree(counts: np.ndarray) -> TokenTree:
    """The Huffman tree of the tokens; those not met before are possible too, so each counts once more."""
    size = len(counts)
    weight = np.append(counts + 1, np.zeros(size - 1, np.int64))
    parent, turn = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.int8)
    heap = [(n, i) for i, n in enumerate(weight[:size].tolist())]
    heapq.heapify(heap)
    biases = np.zeros(size - 1)
    for new in range(size, 2 * size - 1):
        (n, left), (m, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = new
        turn[left], turn[right] = -1, 1
        biases[2 * size - 2 - new] = np.log(m / n)
        heapq.heappush(heap, (n + m, new))
    upper = np.zeros((size + 1, UPPER), np.int8)
    tokens, at, lower = np.arange(size), np.arange(size), []
    while len(tokens := tokens[at < 2 * size - 2]):
        at = at[at < 2 * size - 2]
        node, way = 2 * size - 2 - parent[at], turn[at]
        high = node < UPPER
        upper[tokens[high] + 1, node[high]] = way[high]
        lower.append(np.stack([tokens[~high] + 1, node[~high], way[~high]]))
        at = parent[at]
    token, nodes, turns = np.concatenate([np.zeros((3, 0), np.int64), *lower], axis=1)
    order = np.argsort(token, kind="stable")
    count = np.bincount(token, minlength=size + 1)
    return TokenTree(upper, np.cumsum(count) - count, count, nodes[order].astype(np.int32), turns[order].astype(np.float32), biases)


def new_network(tree: TokenTree) -> np.ndarray:
    """Rows of weights for every token as a neighbour, for mixing the neighbours, and for every node.

    The last weight of a node is its bias, so at first the network knows how frequent tokens are, and nothing else.
    """
    random = np.random.default_rng(7)
    network = np.zeros((tree.deciding + len(tree.biases), DIMENSIONS), np.float32)
    network[: tree.mixing] = random.normal(0, 0.3, (tree.mixing, DIMENSIONS))
    network[tree.mixing : tree.deciding] = random.normal(0, 0.15, (MIXING, DIMENSIONS))
    network[tree.deciding :, -1] = tree.biases
    return network


def windows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of several texts with edges around each, a stretch at a time, and the places to predict there.

    Every token is a place of one stretch. Stretches overlap, so that all places have their neighbours.
    """
    edge = bytes(4 * REACH)
    line = np.frombuffer(edge + edge.join(texts) + edge, np.int32)
    for start in range(0, len(line) - 2 * REACH, BATCH):
        part = line[start : start + BATCH + 2 * REACH]
        places = np.flatnonzero(part[REACH:-REACH]) + REACH
        if len(places):
            yield part, places


def equal_parts(texts: Iterator[bytes], size: int = 500) -> Iterator[list[bytes]]:
    """The texts in lists of ``size``."""
    while part := list(islice(texts, size)):
        yield part


class Decisions:
    """What the network decides on the ways to the tokens at some places; scores are positive where it goes the right way."""

    def __init__(self, tree: TokenTree, network: np.ndarray, line: np.ndarray, places: np.ndarray):
        own, known = line[places], network[line]
        self.inputs = np.concatenate([known[places + step] for step in NEIGHBOURS], axis=1)
        self.hidden = np.tanh(self.inputs @ network[tree.mixing : tree.deciding])
        self.hidden[:, -1] = 1
        self.turns = tree.upper[own].astype(np.float32)
        self.scores = self.hidden @ network[tree.deciding : tree.deciding + UPPER].T
        self.turns = self.turns[:, : self.scores.shape[1]]
        self.scores *= self.turns
        np.clip(self.scores, -LARGEST_SCORE, LARGEST_SCORE, out=self.scores)
        count = tree.count[own]
        self.place = np.repeat(np.arange(len(own)), count)
        at = np.arange(len(self.place)) + np.repeat(tree.first[own] - np.cumsum(count) + count, count)
        self.lower, self.lower_turns = tree.nodes[at] + tree.deciding, tree.turns[at]
        self.lower_hidden, self.lower_weights = self.hidden[self.place], network[self.lower]
        lower_scores = np.einsum("ij,ij->i", self.lower_hidden, self.lower_weights) * self.lower_turns
        self.lower_scores = np.clip(lower_scores, -LARGEST_SCORE, LARGEST_SCORE)


def log_probabilities(tree: TokenTree, network: np.ndarray, line: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The log-probability of the token at every place, given its neighbours."""
    made = Decisions(tree, network, line, places)
    against = np.exp(-made.scores)
    against *= np.abs(made.turns)
    return -np.log1p(against).sum(axis=1) - np.bincount(made.place, np.log1p(np.exp(-made.lower_scores)), len(places))


class Training:
    """A network that learns, and how many examples have changed each of its rows."""

    def __init__(self, tree: TokenTree, network: np.ndarray):
        self.tree, self.network = tree, network.copy()
        self.squares, self.examples = np.zeros_like(network), np.zeros(len(network), np.int64)

    def _change(self, rows: np.ndarray | slice, slopes: np.ndarray, examples: np.ndarray | int) -> None:
        self.examples[rows] += examples
        squares = self.squares[rows] + slopes**2
        self.squares[rows] = squares
        self.network[rows] -= RATE * slopes / (np.sqrt(squares) + 1e-6)

    def _change_each(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Change rows that may repeat by the sum of their slopes."""
        if len(rows):
            order = np.argsort(rows)
            rows = rows[order]
            first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            self._change(rows[first], np.add.reduceat(slopes[order], first, axis=0), np.diff(np.append(first, len(rows))))

    def step(self, line: np.ndarray, places: np.ndarray) -> None:
        """Learn to predict the tokens at some places."""
        tree, made = self.tree, Decisions(self.tree, self.network, line, places)
        upper, mixing = slice(tree.deciding, tree.deciding + UPPER), slice(tree.mixing, tree.deciding)
        errors = -made.turns / (1 + np.exp(made.scores))
        lower_errors = (-made.lower_turns / (1 + np.exp(made.lower_scores)))[:, None]
        back = errors @ self.network[upper]
        if len(made.place):
            first = np.flatnonzero(np.append(True, made.place[1:] != made.place[:-1]))
            back[made.place[first]] += np.add.reduceat(lower_errors * made.lower_weights, first, axis=0)
        back *= 1 - made.hidden**2
        by_neighbour = np.split(back @ self.network[mixing].T, len(NEIGHBOURS), axis=1)
        by_token = np.zeros((len(line), DIMENSIONS), np.float32)
        for step, slopes in zip(NEIGHBOURS, by_neighbour):
            by_token[places + step] += slopes
        self._change(upper, errors.T @ made.hidden, len(places))
        self._change(mixing, made.inputs.T @ back, len(places))
        self._change_each(made.lower, lower_errors * made.lower_hidden)
        self._change_each(line, by_token)


def train_round(encoded: DataFrame, tree: TokenTree, network: np.ndarray, turn: int) -> np.ndarray:
    """The average of the networks that the shards arrive at, each with this round's share of its places."""
    names = [f"w{i}" for i in range(DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = Training(tree, network), 0
        # A partition is one shard, whatever the size of its batches, so texts are cut into windows as one line.
        for texts in equal_parts(text for batch in batches for text in batch.column(0).to_pylist()):
            for line, places in windows(texts):
                if n % ROUNDS == turn:
                    own.step(line, places)
                n += 1
        rows = np.flatnonzero(own.examples)
        examples = own.examples[rows]
        totals = own.network[rows].astype(np.float64) * examples[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, examples, *totals.T)], names=["row", "n", *names])

    found = encoded.select("tokens").mapInArrow(learn, "row long, n long, " + ", ".join(f"{w} double" for w in names))
    means = found.groupBy("row").agg(*((F.sum(w) / F.sum("n")).alias(w) for w in names)).toPandas()
    trained = network.copy()
    trained[means["row"].to_numpy(np.int64)] = means[names].to_numpy(np.float32)
    return trained


def train_network(encoded: DataFrame, tree: TokenTree) -> np.ndarray:
    """The network that all encoded texts teach."""
    network = new_network(tree)
    for turn in range(ROUNDS):
        network = train_round(encoded, tree, network, turn)
    return network


def score_fluency(encoded: DataFrame, tree: TokenTree, network: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_tokens``, the summed ``log_probability`` and its ``mean`` per token.

    Null and empty texts have the sum 0 and no mean.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            found = [log_probabilities(tree, network, *window) for window in windows(texts)]
            totals = np.cumsum(np.concatenate([[0.0], *found]))
            ends = np.cumsum(lengths)
            sums = totals[ends] - totals[ends - lengths]
            means = pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(sums), means], names=["doc_id", "n_tokens", "log_probability", "mean"]
            )

    return encoded.select("doc_id", "tokens").mapInArrow(score, "doc_id long, n_tokens long, log_probability double, mean double")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from all documents, and score all documents."""
    vocabulary = default_vocabulary()
    docs = read_table(spark, data_dir, "documents")
    encoded = checkpoint(deal_to_shards(encode_tokens(docs, vocabulary), docs.count()))
    tree = token_tree(count_tokens(encoded, vocabulary))
    return score_fluency(encoded, tree, train_network(encoded, tree))
