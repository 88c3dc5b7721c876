"""A language model with hidden states: exact likelihoods of whole texts.

A hidden state (such as a language or a kind of text) is drawn for each token from the one before,
and the token from the state. States choose among word classes: each of the 4,096 most frequent
words is a class of its own, all others share 4,096 classes by their hash. Within a class, words
keep their smoothed corpus frequency. So a state has a table of fixed size, while the words
themselves, counted over all training texts, may be as many as the corpus holds.

Training is Baum-Welch: each task sums the expected counts of its documents, Spark adds them up by
class, and the next pass reads the new tables. Scores come from the scaled forward recursion over
the whole text. Frequent words are counted from a table of at most 2**18 words that every task
holds; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import materialise
from tillroll.llm.words import blocks, word_hashes

FREQUENT, OWN_CLASS, SHARED_BITS = 1 << 18, 1 << 12, 12
CLASSES = OWN_CLASS + (1 << SHARED_BITS)
HELD_TOKENS = 1 << 21
#: The token that closes every text.
END = np.uint64(0x5E0F7E57_5E0F7E57)
SMOOTHING = 0.1


@dataclass
class Words:
    """What tasks know of the training corpus: frequent words by rising hash, and the classes."""

    hashes: np.ndarray
    log_share: np.ndarray
    own_class: np.ndarray
    log_class: np.ndarray  # share of each class among all tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    held, size = [], 0
    for batch in batches:
        for first, end, data, offsets in blocks(batch.column("text")):
            words = word_hashes(data, offsets)[0]
            held += [words, np.full(end - first, END)]
            size += len(words)
            if size >= HELD_TOKENS:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def _learn_words(counts: DataFrame, total: int, distinct: int) -> Words:
    size = total + SMOOTHING * (distinct + 1)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    share = (top["n"].to_numpy(np.float64) + SMOOTHING) / size
    own = np.where(np.arange(len(top)) < OWN_CLASS, np.arange(len(top)), OWN_CLASS + (hashes >> np.uint64(64 - SHARED_BITS)).astype(np.int64))
    classes = np.zeros(CLASSES)
    # A word that training texts lack counts as one more word of its class.
    classes[OWN_CLASS:] = SMOOTHING / size
    shared = counts.groupBy(F.shiftrightunsigned("word", 64 - SHARED_BITS).alias("c")).agg(
        F.sum((F.col("n") + SMOOTHING) / size).alias("share")).toPandas()
    classes[OWN_CLASS + shared["c"].to_numpy(np.int64)] += shared["share"].to_numpy()
    first = min(OWN_CLASS, len(top))
    np.subtract.at(classes, OWN_CLASS + (hashes[:first] >> np.uint64(64 - SHARED_BITS)).astype(np.int64), share[:first])
    classes[:first] = share[:first]
    order = np.argsort(hashes)
    return Words(hashes[order], np.log10(share)[order], own[order].astype(np.uint16), np.log10(np.maximum(classes, 1e-300)))


def _describe(known: Words):
    """For each text: its classes, what frequent words add to its scores, and its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column("text")):
                words, bounds = word_hashes(data, offsets)
                words = np.insert(words, bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                at = np.minimum(np.searchsorted(known.hashes, words), max(len(known.hashes) - 1, 0))
                frequent = known.hashes[at] == words if len(known.hashes) else np.zeros(len(words), dtype=bool)
                classes = (OWN_CLASS + (words >> np.uint64(64 - SHARED_BITS))).astype("<u2")
                classes[frequent] = known.own_class[at[frequent]]
                total = np.concatenate(([0.0], np.cumsum(np.where(frequent, known.log_share[at] if len(known.hashes) else 0.0, 0.0))))
                within = np.concatenate(([0.0], np.cumsum(known.log_class[classes])))
                seen = np.concatenate(([0], np.cumsum(frequent)))
                rest = words[~frequent].view(np.int64)
                raw, cuts = classes.tobytes(), (2 * bounds).tolist()
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(first, end - first) for c in ("tag", "id")), pa.array(np.diff(bounds)),
                    pa.array(np.diff(seen[bounds])), pa.array(np.diff(total[bounds])), pa.array(np.diff(within[bounds])),
                    pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                    pa.ListArray.from_arrays((bounds - seen[bounds]).astype(np.int32), rest)],
                    names=["tag", "id", "n_tokens", "n_frequent", "log_frequent", "log_classes", "classes", "others"])
    return run


@dataclass
class Model:
    start: np.ndarray      # states
    move: np.ndarray       # states x states
    emit: np.ndarray       # classes x states

    def _groups(self, sequences: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Texts of similar length together: numbers, tokens, beginnings, and texts alive at each step."""
        lengths = np.array([len(s) // 2 for s in sequences], dtype=np.int64)
        order, begin = np.argsort(-lengths, kind="stable"), 0
        while begin < len(order):
            size = np.cumsum(lengths[order[begin:]])
            end = begin + max(1, int(np.searchsorted(size, HELD_TOKENS, side="right")))
            some = order[begin:end]
            tokens = np.frombuffer(b"".join([sequences[i] for i in some]), dtype="<u2")
            alive = np.searchsorted(-lengths[some], -np.arange(lengths[some[0]]), side="left")
            yield some, tokens, np.cumsum(lengths[some]) - lengths[some], alive
            begin = end

    def log_likelihood(self, sequences: list[bytes]) -> np.ndarray:
        """Natural logarithm of each class sequence's probability, summed over all state paths."""
        out = np.zeros(len(sequences))
        for some, tokens, begins, alive in self._groups(sequences):
            total, state = np.zeros(len(some)), None
            for t, n in enumerate(alive.tolist()):
                state = (self.start if t == 0 else state[:n] @ self.move) * self.emit[tokens[begins[:n] + t]]
                scale = state.sum(axis=1)
                state /= scale[:, None]
                total[:n] += np.log(scale)
            out[some] = total
        return out

    def expected_counts(self, sequences: list[bytes]) -> np.ndarray:
        """Expected uses: a row for each class, then one for each state left, then the first states."""
        states = len(self.start)
        out = np.zeros((CLASSES + states + 1, states))
        for _, tokens, begins, alive in self._groups(sequences):
            ahead = np.empty((len(tokens), states), dtype=np.float32)
            scales, emitted, state = [], self.emit.astype(np.float32), None
            start, move = self.start.astype(np.float32), self.move.astype(np.float32)
            for t, n in enumerate(alive.tolist()):
                at = begins[:n] + t
                state = (start if t == 0 else state[:n] @ move) * emitted[tokens[at]]
                scale = state.sum(axis=1, keepdims=True)
                state /= scale
                scales.append(scale)
                ahead[at] = state
            back, pairs = np.ones((0, states), dtype=np.float32), np.zeros((states, states))
            for t in range(len(alive) - 1, -1, -1):
                n = int(alive[t])
                at = begins[:n] + t
                own = ahead[at]
                if len(back):
                    pairs += own[:len(back)].T @ back
                    behind = np.ones((n, states), dtype=np.float32)
                    behind[:len(back)] = back @ move.T
                    own = own * behind
                    ahead[at] = own
                    back = behind * emitted[tokens[at]] / scales[t]
                else:
                    back = emitted[tokens[at]] / scales[t]
            out[CLASSES:-1] += pairs * self.move
            out[-1] += ahead[begins].sum(axis=0)
            for k in range(states):
                out[:CLASSES, k] += np.bincount(tokens, weights=ahead[:, k], minlength=CLASSES)
        return out


def _train(texts: DataFrame, share: np.ndarray, states: int, passes: int) -> Model:
    """Baum-Welch over all class sequences, from tables that chance sets apart."""
    rng = np.random.default_rng(5)

    def normal(x: np.ndarray, axis: int) -> np.ndarray:
        return x / x.sum(axis=axis, keepdims=True)

    model = Model(np.full(states, 1 / states), normal(np.eye(states) * 20 * states + 1, 1),
                  normal(share[:, None] * np.exp(rng.normal(size=(CLASSES, states))), 0))
    columns = [f"s{k}" for k in range(states)]
    for _ in range(passes):
        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + states + 1, states))
            for batch in batches:
                total += model.expected_counts(batch.column("classes").to_pylist())
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(states))],
                                             names=["row", *columns])

        rows = (texts.select("classes").mapInArrow(run, "row bigint, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())  # one row for each class and state
        counts = np.zeros((CLASSES + states + 1, states))
        counts[rows["row"].to_numpy(np.int64)] = rows[columns].to_numpy()
        model = Model(normal(counts[-1] + 1, 0), normal(counts[CLASSES:-1] + 1, 1),
                      normal(counts[:CLASSES] + 100 * share[:, None], 0))
    return model


def score_texts(documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                states: int = 6, passes: int = 6) -> DataFrame:
    """Scores every row of ``documents`` with a model learnt from all rows of ``training``.

    Words are runs of other characters than white space, with A-Z as a-z; each text ends with one
    more token. Returns the identifier, n_tokens, n_known (tokens that training texts hold),
    train_tokens, base_score (log10 of the product of smoothed word frequencies) and score (log10 of
    the model's probability). Null texts count as empty. Without training texts every word is
    unknown and the model is the base.
    """
    counts = materialise(training.select(F.col(text_column).alias("text")).mapInArrow(_count_words, "word bigint, n bigint")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = _learn_words(counts, total, distinct)
    size = total + SMOOTHING * (distinct + 1)
    fields = ("tag bigint, id bigint, n_tokens bigint, n_frequent bigint, log_frequent double, log_classes double, "
              "classes binary, others array<bigint>")

    def described(table: DataFrame, id_value) -> DataFrame:
        return table.select(F.monotonically_increasing_id().alias("tag"), id_value.cast("bigint").alias("id"),
                            F.col(text_column).alias("text")).mapInArrow(_describe(known), fields)

    learnt = materialise(described(training, F.lit(None)).select("classes"), "training-classes")
    share = np.power(10.0, known.log_class)
    model = _train(learnt, share / share.sum(), states, passes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = model.log_likelihood(batch.column("classes").to_pylist()) / np.log(10)
            place = batch.schema.get_field_index("classes")
            yield batch.set_column(place, "log_states", pa.array(value))

    texts = materialise(described(documents, F.col(id_column)).mapInArrow(
        score, fields.replace("classes binary", "log_states double")), "scored-texts")
    rare = (texts.select("tag", F.explode("others").alias("word")).join(counts, "word")
            .groupBy("tag").agg(F.count("*").alias("n_rare"), F.sum(F.log10((F.col("n") + SMOOTHING) / size)).alias("log_rare")))
    n_rare = F.coalesce("n_rare", F.lit(0))
    base = (F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0))
            + (F.size("others") - n_rare) * float(np.log10(SMOOTHING / size)))
    return texts.join(rare, "tag", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_frequent") + n_rare).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (base - F.col("log_classes") + F.col("log_states")).alias("score"))
