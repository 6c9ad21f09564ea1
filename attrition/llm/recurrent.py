"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Each word enters as two vectors: one for the word itself and one for all runs of three bytes in it, both
looked up by hash. A very long word, such as a passage in a script without spaces, enters as several parts. Two recurrent layers read a window of words in either direction. Attention
weighs their states into one vector, and a linear layer turns it into the window's log-odds.
"""

from __future__ import annotations

import numpy as np

from attrition.llm.bytehash import TextHasher, word_bounds

WORD_BITS, CHARACTER_BITS, VECTOR = 14, 12, 10
STATE = 8
# Words of more than LONGEST bytes are read in parts of about PART bytes.
LONGEST, PART = 24, 12

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_inputs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per word of a text, or part of a very long word: its hash, and its bytes in lower case, padded with zeros."""
    data = LOWER[np.frombuffer(text, dtype=np.uint8)]
    starts, ends = word_parts(data, *word_bounds(data, IS_WORD))
    at = starts[:, None] + np.arange(LONGEST)
    spelled = np.append(data, np.zeros(LONGEST, dtype=np.uint8))[at] * (at < ends[:, None])
    return TextHasher(data).ranges(starts, ends), spelled


def word_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the words, with those above LONGEST bytes in parts.

    A part begins two bytes or more before the end of the last one, at a whole character, so that every
    run of three bytes lies in a part.
    """
    sizes = ends - starts
    if not (sizes > LONGEST).any():
        return starts, ends
    counts = np.where(sizes > LONGEST, -(-sizes // PART), 1)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(starts, counts) + PART * number
    ends = np.where(number + 1 < np.repeat(counts, counts), begin + PART, np.repeat(ends, counts))
    later = number > 0
    begin = begin - 2 * later
    for _ in range(3):
        begin -= later & (data[begin] & 0xC0 == 0x80)
    return begin, ends


def slots(hashes: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the word table, and of the character table for each run of three characters."""
    padded = np.pad(spelled, ((0, 0), (1, 0)), constant_values=1).astype(np.uint32)
    grams = (padded[:, :-2] * np.uint32(65599) + padded[:, 1:-1]) * np.uint32(65599) + padded[:, 2:]
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - CHARACTER_BITS)
    grams[padded[:, 2:] == 0] = 0
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), grams.astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {
            "words": 0.1 * draw.normal(size=(1 << WORD_BITS, VECTOR)).astype(np.float32),
            "characters": 0.1 * draw.normal(size=(1 << CHARACTER_BITS, VECTOR)).astype(np.float32),
            "attention": normal(2 * STATE), "out": normal(2 * STATE), "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            self.p |= {f"input_{way}": normal(2 * VECTOR, 3 * STATE), f"state_{way}": normal(STATE, 3 * STATE),
                       f"shift_{way}": np.zeros(3 * STATE, np.float32)}

    def vectors(self, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
        used = (grams > 0)[..., None]
        return np.concatenate([self.p["words"][words], (self.p["characters"][grams] * used).sum(axis=-2)], axis=-1)

    def read(self, projected: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction; projected has time, window and the three gates' inputs."""
        weights = self.p[f"state_{way}"]
        state = np.zeros((projected.shape[1], STATE), dtype=projected.dtype)
        states = np.empty((*projected.shape[:2], STATE), dtype=projected.dtype)
        for t in range(len(projected)) if way == "f" else range(len(projected) - 1, -1, -1):
            recurrent = state @ weights
            gates = sigmoid(projected[t, :, : 2 * STATE] + recurrent[:, : 2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(projected[t, :, 2 * STATE :] + reset * recurrent[:, 2 * STATE :])
            if keep is not None:
                keep.append((t, state, update, reset, new, recurrent[:, 2 * STATE :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def pool(self, states: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds, attention and pooled state of each window; `valid` marks true words, by time."""
        scores = np.where(valid, states @ self.p["attention"], -1e9)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        return pooled @ self.p["out"] + self.p["bias"][0], attention, pooled

    def projections(self, words: np.ndarray, grams: np.ndarray) -> dict[str, np.ndarray]:
        """Gate inputs of distinct words, so that each is computed once however often it occurs."""
        vectors = self.vectors(words, grams)
        return {way: vectors @ self.p[f"input_{way}"] + self.p[f"shift_{way}"] for way in "fb"}

    def scores(self, projections: dict[str, np.ndarray], windows: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Log-odds of windows given as indices of distinct words, time first."""
        states = np.concatenate([self.read(projections[way][windows], way) for way in "fb"], axis=-1)
        return self.pool(states, valid)[0]

    def gradients(self, words: np.ndarray, grams: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over windows (time first), and its gradient for every parameter."""
        p, vectors, kept = self.p, self.vectors(words, grams), {"f": [], "b": []}
        states = np.concatenate([self.read(vectors @ p[f"input_{w}"] + p[f"shift_{w}"], w, kept[w]) for w in "fb"], axis=-1)
        logit, attention, pooled = self.pool(states, valid)
        loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
        d_logit = ((sigmoid(logit) - labels) / len(labels)).astype(vectors.dtype)
        d_pooled = d_logit[:, None] * p["out"]
        d_attention = np.einsum("bh,tbh->tb", d_pooled, states)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = attention[..., None] * d_pooled + d_scores[..., None] * p["attention"]
        grads = {"out": d_logit @ pooled, "bias": d_logit.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", d_scores, states)}
        d_vectors = np.zeros_like(vectors)
        for number, way in enumerate("fb"):
            weights, d_weights = p[f"state_{way}"], np.zeros_like(p[f"state_{way}"])
            d_projected, carried = np.zeros((*words.shape, 3 * STATE), vectors.dtype), 0
            for t, before, update, reset, new, recurrent in reversed(kept[way]):
                d_state = d_states[t, :, number * STATE : (number + 1) * STATE] + carried
                d_new = d_state * (1 - update) * (1 - new * new)
                d_gates = np.concatenate([d_state * (before - new) * update * (1 - update), d_new * recurrent * reset * (1 - reset)], axis=1)
                d_recurrent = np.concatenate([d_gates, d_new * reset], axis=1)
                d_projected[t] = np.concatenate([d_gates, d_new], axis=1)
                d_weights += before.T @ d_recurrent
                carried = d_state * update + d_recurrent @ weights.T
            flat = d_projected.reshape(-1, 3 * STATE)
            grads |= {f"state_{way}": d_weights, f"shift_{way}": flat.sum(axis=0), f"input_{way}": vectors.reshape(len(flat), -1).T @ flat}
            d_vectors += d_projected @ p[f"input_{way}"].T
        grads["words"], grads["characters"] = np.zeros_like(p["words"]), np.zeros_like(p["characters"])
        np.add.at(grads["words"], words, d_vectors[..., :VECTOR])
        used = grams > 0
        np.add.at(grads["characters"], grams[used], np.broadcast_to(d_vectors[..., None, VECTOR:], (*grams.shape, VECTOR))[used])
        return loss, grads

    def train(self, words: np.ndarray, grams: np.ndarray, valid: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 256,
              rate: float = 0.01, seed: int = 2) -> None:
        """Adam over shuffled batches; windows are the second axis."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for part in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                _, grads = self.gradients(words[:, part], grams[:, part], valid[:, part], labels[part])
                for name, grad in grads.items():
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.01 * (grad * grad - square[name])
                    scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
                    self.p[name] -= (rate / (1 - 0.9**step) * mean[name] / scale).astype(np.float32)
