"""A small causal self-attention language model in numpy.

The chance of a token is that of its class after the tokens before it, times its share of the class.
One attention layer predicts the class; shares are smoothed corpus counts, so rare tokens need no weights.
Frequent tokens are classes of their own.  Every other token joins the class of those that follow the same
frequent token more than expected.

Texts are read in windows that overlap by half: the tokens of the second half are scored, those of the
first are context only.  So each token is scored once, with ``STRIDE`` to ``2 * STRIDE`` tokens of context where the
text has them.  Blocks of ``STRIDE`` tokens are read once and used in two windows, and all windows of many texts
are one batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STRIDE = 8
WIDTH = 16
SINGLES = 24
CLASSES = 2 * SINGLES
#: Tokens with fewer occurrences in the training texts are read as their class.
OWN_INPUT = 30
#: Windows that are scored at once.
BATCH = 256

#: What each token of a block may look at: everything in the block before, itself and what precedes it in its own.
_CAUSAL = (np.arange(2 * STRIDE)[None] <= np.arange(STRIDE)[:, None] + STRIDE).astype(np.float32)


def _blocks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of all texts if each text starts a new block, and which blocks start a text."""
    parts = -(-lengths // STRIDE)
    start = np.cumsum(parts) - parts
    places = np.repeat(start * STRIDE - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    first = np.zeros(parts.sum(), bool)
    first[start[lengths > 0]] = True
    return places, first


_ONES = np.ones(CLASSES, np.float32)


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


@dataclass
class AttentionModel:
    """Weights, and of every token its class, its input row and the logarithm of its share of the class."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    inputs: np.ndarray
    shares: np.ndarray

    def _read(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, keys and values of blocks of tokens."""
        x = self.weights["embed"][rows] + self.weights["place"]
        return x, _times(x, self.weights["key"]), _times(x, self.weights["value"])

    def _attend(self, x: np.ndarray, query: np.ndarray, key: np.ndarray, value: np.ndarray, first: np.ndarray,
                into: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Attention, what it returns beside the inputs, and logits without their bias (in ``into`` if given).

        ``key`` and ``value`` start with the block before.
        """
        seen = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.minimum(seen, np.float32(60), out=seen)  # exp stays finite in 32 bits
        np.exp(seen, out=seen)
        seen *= _CAUSAL
        seen[first, :, :STRIDE] = 0
        seen /= (seen @ _ONES[:2 * STRIDE])[..., None]
        both = np.concatenate([x, seen @ value], axis=2)
        return seen, both, np.matmul(both.reshape(-1, 2 * WIDTH), self.weights["out"], out=into)

    def log_probabilities(self, before: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chances of ``tokens``, each after the one in ``before`` and those before it."""
        places, first = _blocks(lengths)
        rows, wanted = np.zeros((len(first) + 1, STRIDE), np.int32), np.zeros(len(first) * STRIDE, np.int32)
        rows.reshape(-1)[places + STRIDE] = self.inputs[before]
        wanted[places] = self.classes[tokens]
        chances = np.empty(len(wanted), np.float32)
        # Projections are linear, so those of each input row and of each place are made once and added up.
        w = self.weights
        parts = [(w["embed"] @ p, w["place"] @ p) for p in (np.eye(WIDTH, dtype=np.float32), w["query"], w["key"], w["value"])]
        space = np.empty((BATCH * STRIDE, CLASSES), np.float32)
        bias = np.exp(w["bias"])
        # No logit is higher than this: what attention returns lies between the values it has seen.
        widest = np.concatenate([np.abs(embed).max(axis=0) + np.abs(place).max(axis=0) for embed, place in (parts[0], parts[3])])
        overflows = (widest @ np.abs(w["out"])).max() > 80
        for i in range(0, len(first), BATCH):
            x, query, key, value = (embed.take(rows[i:i + BATCH + 1], axis=0) + place for embed, place in parts)
            key = np.concatenate([key[:-1] + w["older"], key[1:]], axis=1)
            value = np.concatenate([value[:-1], value[1:]], axis=1)
            tokens_here = STRIDE * len(key)
            logits = self._attend(x[1:], query[1:], key, value, first[i:i + BATCH], space[:tokens_here])[-1]
            at = slice(i * STRIDE, i * STRIDE + tokens_here)
            right = logits[np.arange(tokens_here), wanted[at]]
            if overflows:
                np.minimum(logits, np.float32(80), out=logits)
            chances[at] = right - np.log(np.exp(logits, out=logits) @ bias)
        return chances[places].astype(np.float64) + (self.shares + w["bias"][self.classes])[tokens]


def _singles(counts: np.ndarray) -> np.ndarray:
    """The class of each of the most frequent tokens, -1 for all others."""
    single = np.full(len(counts), -1)
    single[np.argsort(-counts, kind="stable")[:SINGLES]] = np.arange(min(SINGLES, len(counts)))
    return single


def count_followers(before: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each token (row) comes after each of the most frequent tokens (column)."""
    single = _singles(counts)[before]
    known = single >= 0
    return np.bincount(tokens[known] * SINGLES + single[known], minlength=len(counts) * SINGLES).reshape(-1, SINGLES)


def new_model(followers: np.ndarray, counts: np.ndarray, seed: int = 0) -> AttentionModel:
    """An untrained model; ``followers`` and ``counts`` are those of all tokens in the corpus."""
    single, expected = _singles(counts), followers.sum(axis=0) + 1
    classes = SINGLES + ((followers + expected / expected.sum()) / expected).argmax(axis=1)
    classes = np.where(single >= 0, single, classes)
    members = np.bincount(classes, minlength=CLASSES)
    totals = np.bincount(classes, counts, CLASSES)
    shares = np.log((counts + 1) / (totals + members)[classes]).astype(np.float32)
    own = np.flatnonzero(counts >= OWN_INPUT)
    inputs = classes.copy()
    inputs[own] = CLASSES + np.arange(len(own))
    random = np.random.default_rng(seed)

    def start(*shape: int, scale: float = 0.1) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    share = (totals + 1) / (totals + 1).sum()
    weights = {"embed": start(CLASSES + len(own), WIDTH, scale=0.3), "place": start(STRIDE, WIDTH), "older": start(WIDTH), "query": start(WIDTH, WIDTH, scale=0.25),
               "key": start(WIDTH, WIDTH, scale=0.25), "value": start(WIDTH, WIDTH, scale=0.25),
               "out": start(2 * WIDTH, CLASSES), "bias": np.log(share).astype(np.float32)}
    return AttentionModel(weights, classes, inputs, shares)


class Trainer:
    """Changes the weights of a model step by step, so that it predicts the texts it is shown."""

    def __init__(self, model: AttentionModel, rate: float = 0.01, batch: int = 256):
        self.model, self.rate, self.batch, self.steps = model, rate, batch, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def show(self, before: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, part: int = 0, parts: int = 1) -> None:
        """Learn from texts that lie one after another: from all their blocks in random order, or one of ``parts`` equal parts of them."""
        places, first = _blocks(lengths)
        rows, wanted = np.zeros((len(first) + 1, STRIDE), np.int32), np.full((len(first), STRIDE), -1, np.int32)
        rows.reshape(-1)[places + STRIDE] = self.model.inputs[before]
        wanted.reshape(-1)[places] = self.model.classes[tokens]
        order = np.random.default_rng(len(first)).permutation(len(first))[part::parts]
        for i in range(0, len(order), self.batch):
            pick = order[i:i + self.batch]
            self._step(_gradients(self.model, rows[pick], rows[pick + 1], first[pick], wanted[pick]))

    def _step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            mean, square = self.mean[k], self.square[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.model.weights[k] -= (self.rate / (1 - 0.9 ** self.steps) * mean
                                      / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)


def train(before: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, counts: np.ndarray, *, steps: int = 800) -> AttentionModel:
    """A model of texts that lie one after another, shown to it until it has made ``steps`` steps."""
    trainer = Trainer(new_model(count_followers(before, tokens, counts), counts))
    while len(tokens) and trainer.steps < steps:
        trainer.show(before, tokens, lengths)
    return trainer.model


def _gradients(model: AttentionModel, previous: np.ndarray, rows: np.ndarray, first: np.ndarray,
               wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy of the tokens' classes, by backpropagation; ``wanted`` is -1 after a text's end."""
    w = model.weights
    both_rows = np.concatenate([previous, rows])
    x, key, value = model._read(both_rows)
    n = len(rows)
    key = np.concatenate([key[:n] + w["older"], key[n:]], axis=1)
    value = np.concatenate([value[:n], value[n:]], axis=1)
    query = _times(x[n:], w["query"])
    seen, both, logits = model._attend(x[n:], query, key, value, first)
    logits += w["bias"]
    off = np.exp(logits - logits.max(axis=1, keepdims=True))
    off /= off.sum(axis=1, keepdims=True)
    wanted = wanted.reshape(-1)
    off[np.arange(len(off)), wanted] -= 1
    off *= ((wanted >= 0) / max(1, (wanted >= 0).sum())).astype(np.float32)[:, None]
    into = (off @ w["out"].T).reshape(both.shape)
    context = into[..., WIDTH:]
    d_value = seen.transpose(0, 2, 1) @ context
    d_seen = context @ value.transpose(0, 2, 1)
    d_seen = seen * (d_seen - (d_seen * seen).sum(axis=2, keepdims=True))
    d_query, d_key = d_seen @ key, d_seen.transpose(0, 2, 1) @ query
    older = d_key[:, :STRIDE].sum(axis=(0, 1))
    d_key = np.concatenate([d_key[:, :STRIDE], d_key[:, STRIDE:]])
    d_value = np.concatenate([d_value[:, :STRIDE], d_value[:, STRIDE:]])
    d_x = _times(d_key, w["key"].T) + _times(d_value, w["value"].T)
    d_x[n:] += into[..., :WIDTH] + _times(d_query, w["query"].T)
    # The gradients of equal inputs lie side by side once they are sorted, and are added up there.
    order = np.argsort(both_rows, axis=None, kind="stable")
    sorted_rows = both_rows.reshape(-1)[order]
    starts = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
    embed = np.zeros_like(w["embed"])
    embed[sorted_rows[starts]] = np.add.reduceat(d_x.reshape(-1, WIDTH)[order], starts)

    def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    return {"embed": embed, "place": d_x.sum(axis=0), "older": older, "query": outer(x[n:], d_query), "key": outer(x, d_key),
            "value": outer(x, d_value), "out": outer(both, off), "bias": off.sum(axis=0)}
