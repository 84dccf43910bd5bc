"""Toxicity scores from a small bidirectional recurrent network, written and trained in numpy.

A text is read in overlapping windows of words.  Each word enters as its own
(hashed) embedding beside the mean embedding of its character trigrams; a gated
recurrent network reads the window in both directions, attention pools its
states, and a logistic unit gives the window's score.  A text's score is the
highest of its windows, so one toxic passage in a very long text counts.

Training follows the same rule: of each labelled text, the window that now
scores highest learns the text's label.

Rules: words are runs of a-z and non-ASCII characters in lower case; in scripts
without spaces every two neighbouring characters are a word, and other runs of
more than 24 characters are read in short overlapping pieces; a null text, or one
without a word, has score 0; rows that repeat are scored alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.samples import held_out, per_class

#: Windows overlap by half, so every passage of up to 24 words lies whole in one of them.
WINDOW, STRIDE = 48, 24
WORDS, GRAMS, WIDTH, STATES = 1 << 15, 1 << 12, 8, 8
LONGEST_WORD, PIECE = 24, 4
WINDOWS_AT_ONCE = 1024
#: Distinct words a task remembers; when full, it starts afresh.
CACHE_ENTRIES = 300_000
_runs = re.compile(rb"[a-z\x80-\xff]+").findall
_long_runs = re.compile(r"[a-z\x80-\U0010ffff]{%d,}" % (LONGEST_WORD + 1))
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_unspaced = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")

Model = dict[str, np.ndarray]


def _pieces(run: str, size: int) -> str:
    """Pieces of ``size`` characters, one from every half piece on, with spaces around them."""
    return f" {' '.join(run[at:at + size] for at in range(0, max(len(run) - size, 0) + size // 2, size // 2))} "


def words_of(text: str | None) -> list[bytes]:
    if not text:
        return []
    text = text.lower()
    if not text.isascii():
        text = _unspaced.sub(lambda run: _pieces(run[0], 2), text)
    words = _runs(text.encode())
    if len(max(words, key=len, default=b"")) > LONGEST_WORD:
        words = _runs(_long_runs.sub(lambda run: _pieces(run[0], PIECE), text).encode())
    return words


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each word its embedding row and the rows of all its trigrams (padded with ``GRAMS``)."""
    own = np.array([zlib.crc32(word) % WORDS for word in words], np.int64)
    grams = np.full((len(words), max(map(len, words), default=0)), GRAMS, np.int64)
    for row, word in zip(grams, words, strict=True):
        codes = b"^%b$" % word
        mixed = [((a * 31 + b) * 31 + c) * 2654435761 >> 8 & GRAMS - 1 for a, b, c in zip(codes, codes[1:], codes[2:], strict=False)]
        row[:len(mixed)] = mixed
    return own, grams


def new_model(random: np.random.Generator) -> Model:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    model = {"words": normal(WORDS, WIDTH, scale=0.1), "grams": normal(GRAMS + 1, WIDTH, scale=0.1)}
    model["grams"][GRAMS] = 0
    for way in ("ahead", "back"):
        model |= {f"{way}_in": normal(2 * WIDTH, 3 * STATES, scale=0.3), f"{way}_state": normal(STATES, 3 * STATES, scale=0.3),
                  f"{way}_bias": np.zeros(3 * STATES, np.float32)}
    return model | {"attend": normal(2 * STATES, scale=0.3), "out": normal(2 * STATES, scale=0.3), "bias": np.full(1, -1, np.float32)}


def _inputs(model: Model, own: np.ndarray, grams: np.ndarray) -> np.ndarray:
    real = np.maximum((grams < GRAMS).sum(axis=-1, keepdims=True), 1)
    return np.concatenate((model["words"][own], model["grams"][grams].sum(axis=-2) / real), axis=-1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # a sigmoid of a very low number is zero
        return 1 / (1 + np.exp(-x))


def _recur(gates: np.ndarray, weights: np.ndarray, real: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States after each step; ``gates`` is (step, window, 3 * STATES), ``real`` marks steps that hold a word."""
    state, states, h = np.zeros((gates.shape[1], STATES), np.float32), [], STATES
    for gate, here in zip(gates, real, strict=True):
        turn = state @ weights
        both = _sigmoid(gate[:, :2 * h] + turn[:, :2 * h])
        keep, reset = both[:, :h], both[:, h:]
        fresh = 2 * _sigmoid(2 * (gate[:, 2 * h:] + reset * turn[:, 2 * h:])) - 1
        if tape is not None:
            tape.append((state, keep, reset, fresh, turn[:, 2 * h:]))
        after = fresh + keep * (state - fresh)
        state = after if here.all() else np.where(here[:, None], after, state)
        states.append(state)
    return np.stack(states)


def _unroll(d_states: np.ndarray, weights: np.ndarray, real: np.ndarray, tape: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``gates`` and ``weights`` for :func:`_recur`."""
    d_gates, d_weights, carry = [], np.zeros_like(weights), np.zeros_like(d_states[0])
    for d_state, here, (state, keep, reset, fresh, turn) in zip(d_states[::-1], real[::-1], tape[::-1], strict=True):
        carry = carry + d_state
        d = carry * here[:, None]
        d_fresh = d * (1 - keep) * (1 - fresh**2)
        d_keep, d_reset = d * (state - fresh) * keep * (1 - keep), d_fresh * turn * reset * (1 - reset)
        d_gates.append(np.concatenate((d_keep, d_reset, d_fresh), axis=1))
        d_turn = np.concatenate((d_keep, d_reset, d_fresh * reset), axis=1)
        d_weights += state.T @ d_turn
        carry = carry * ~here[:, None] + d * keep + d_turn @ weights.T
    return np.stack(d_gates[::-1]), d_weights


def _pool(model: Model, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and score of each window."""
    heed = np.where(real, states @ model["attend"], -1e9)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", heed, states)
    return heed, pooled, _sigmoid(pooled @ model["out"] + model["bias"])


def score_windows(model: Model, ahead: np.ndarray, back: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Scores of ``windows`` (window, step) of word numbers, -1 past the end, given each word's gate inputs."""
    scores = np.empty(len(windows), np.float32)
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        steps = windows[at:at + WINDOWS_AT_ONCE].T
        real = steps >= 0
        states = np.concatenate((_recur(ahead[steps], model["ahead_state"], real),
                                 _recur(back[steps[::-1]], model["back_state"], real[::-1])[::-1]), axis=2)
        scores[at:at + WINDOWS_AT_ONCE] = _pool(model, states, real)[2]
    return scores


def gate_inputs(model: Model, own: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = _inputs(model, own, grams)
    return x @ model["ahead_in"] + model["ahead_bias"], x @ model["back_in"] + model["back_bias"]


def _scatter(rows: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A table of ``shape`` with each of ``values`` added to its row."""
    cells = rows[:, None] * shape[1] + np.arange(shape[1])
    return np.bincount(cells.ravel(), values.ravel(), shape[0] * shape[1]).reshape(shape).astype(np.float32)


def _gradients(model: Model, own: np.ndarray, grams: np.ndarray, steps: np.ndarray, labels: np.ndarray) -> Model:
    """Gradients of the mean logistic loss over windows; ``steps`` (step, window) holds word numbers, -1 for none."""
    used, number = np.unique(steps, return_inverse=True)
    own, grams, number, real = own[used], grams[used], number.reshape(steps.shape), steps >= 0
    x, tapes = _inputs(model, own, grams)[number], ([], [])
    gates = [x @ model[f"{way}_in"] + model[f"{way}_bias"] for way in ("ahead", "back")]
    states = np.concatenate((_recur(gates[0], model["ahead_state"], real, tapes[0]),
                             _recur(gates[1][::-1], model["back_state"], real[::-1], tapes[1])[::-1]), axis=2)
    heed, pooled, score = _pool(model, states, real)
    error = ((score - labels) / len(labels)).astype(np.float32)
    d_pooled = error[:, None] * model["out"]
    d_heed = np.einsum("bh,tbh->tb", d_pooled, states)
    d_heed = heed * (d_heed - (heed * d_heed).sum(axis=0))
    d_states = heed[:, :, None] * d_pooled + d_heed[:, :, None] * model["attend"]
    found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_heed, states)}
    ahead, found["ahead_state"] = _unroll(d_states[:, :, :STATES], model["ahead_state"], real, tapes[0])
    back, found["back_state"] = _unroll(d_states[::-1, :, STATES:], model["back_state"], real[::-1], tapes[1])
    d_x = np.zeros_like(x)
    for way, d_gates in (("ahead", ahead), ("back", back[::-1])):
        found[f"{way}_in"] = np.einsum("tbe,tbg->eg", x, d_gates, optimize=True)
        found[f"{way}_bias"] = d_gates.sum(axis=(0, 1))
        d_x += d_gates @ model[f"{way}_in"].T
    d_word = _scatter(number[real], d_x[real], (len(used), 2 * WIDTH))
    share = d_word[:, WIDTH:] / np.maximum((grams < GRAMS).sum(axis=1, keepdims=True), 1)
    found["words"] = _scatter(own, d_word[:, :WIDTH], model["words"].shape)
    found["grams"] = _scatter(grams.ravel(), np.repeat(share, grams.shape[1], axis=0), model["grams"].shape)
    found["grams"][GRAMS] = 0
    return found


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows over the word numbers of one text, the last padded with -1."""
    count = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
    padded = np.full((count - 1) * STRIDE + WINDOW, -1, np.int64)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def fit(texts: list[str | None], labels: list[int], steps: int = 420, batch: int = 128, rate: float = 0.01, seed: int = 7) -> Model:
    """Train on whole texts with labels 0 or 1; texts without a word teach nothing.

    However few texts there are, about ``steps`` batches are learned from.  In the
    first quarter windows are picked at random, then by their score.
    """
    random = np.random.default_rng(seed)
    model, numbers = new_model(random), {}
    bags, targets = [], []
    for text, label in zip(texts, labels, strict=True):
        if found := words_of(text):
            bags.append(windows_of(np.array([numbers.setdefault(word, len(numbers)) for word in found])))
            targets.append(label)
    if not bags:
        return model
    own, grams = word_features(list(numbers))
    starts, sizes = np.cumsum([0, *map(len, bags)])[:-1], np.array([len(bag) for bag in bags])
    windows, targets = np.concatenate(bags), np.array(targets, np.float32)
    first, second = ({name: np.zeros_like(value) for name, value in model.items()} for _ in range(2))
    epochs, step = max(4, round(steps * batch / (2 * len(sizes)))), 0
    for epoch in range(epochs):
        some = starts + random.integers(0, sizes)
        if epoch < epochs // 4:
            chosen = np.concatenate((some, starts + random.integers(0, sizes)))
        else:
            scores = score_windows(model, *gate_inputs(model, own, grams), windows)
            top = np.array([at + np.argmax(scores[at:at + size]) for at, size in zip(starts, sizes, strict=True)])
            chosen = np.concatenate((top, np.where(targets == 1, top, some)))
        marks = np.concatenate((targets, targets))
        order = random.permutation(len(chosen))
        for at in range(0, len(order), batch):
            picked = windows[chosen[order[at:at + batch]]].T
            slopes = _gradients(model, own, grams, picked, marks[order[at:at + batch]])
            step += 1
            for name, slope in slopes.items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope**2 - second[name])
                model[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = 1500) -> Model:
    """Fit on about ``sample_per_label`` toxic and as many clean texts; held-out documents are left out."""
    marked = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("mark"))
    chosen = F.broadcast(per_class(marked, "mark", sample_per_label))  # a sample of bounded size
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "mark").orderBy("mark", "text").collect()
    return fit([row["text"] for row in rows], [row["mark"] for row in rows])


class _Numbers(dict):
    """Numbers words in order of first use and keeps their gate inputs."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model, self.fresh = model, []
        self.gates = tuple(np.zeros((1 << 12, 3 * STATES), np.float32) for _ in range(2))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def inputs(self) -> tuple[np.ndarray, np.ndarray]:
        if self.fresh:
            while len(self) > len(self.gates[0]):
                self.gates = tuple(np.concatenate((kept, np.zeros_like(kept))) for kept in self.gates)
            added = gate_inputs(self.model, *word_features(self.fresh))
            for kept, new in zip(self.gates, added, strict=True):
                kept[len(self) - len(self.fresh):len(self)] = new
            self.fresh = []
        return self.gates


def scorer(model: Model):
    """A function from a list of texts to their scores (0 to 1)."""
    numbers = _Numbers(model)

    def score(texts: list[str | None]) -> np.ndarray:
        if len(numbers) > CACHE_ENTRIES:
            numbers.clear()
        bags = [windows_of(np.array(list(map(numbers.__getitem__, found)))) if (found := words_of(text))
                else np.empty((0, WINDOW), np.int64) for text in texts]
        scores = np.zeros(len(texts))
        owners = np.repeat(np.arange(len(texts)), [len(bag) for bag in bags])
        if len(owners):
            np.maximum.at(scores, owners, score_windows(model, *numbers.inputs(), np.concatenate(bags)))
        return scores

    return score


def score_texts(docs: DataFrame, model: Model, column: str = "toxicity", rows_at_once: int = 256) -> DataFrame:
    """``docs`` with ``column``, the toxicity score of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size, about a megabyte
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(batch.column(position).to_pylist()))],
                                                 names=[*batch.schema.names, column])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(column)).schema)
