"""A small gated recurrent language model in numpy, with a class-factored softmax.

The model predicts a text's next token in two steps: its class, and, where the class has
several members, which of them. Texts run side by side in lanes; a lane's state is carried
from window to window until its text ends, so a text's log-likelihood takes in all of it.
Gradients are cut at the windows' ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

MEMBERS = 32
HIDDEN = 16
LANES = 512
WINDOW = 16
#: Tokens of a section of a long text, for training.
SECTION = 1 << 10
#: Tokens predicted at once, and learned from between two changes of the weights.
TOKENS = 1 << 13


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


def choose(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column of each row, and all probabilities."""
    rows = np.arange(len(logits))
    np.minimum(logits, 60, out=logits)  # far from where single precision overflows
    picked = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits.sum(1)
    logits /= total[:, None]
    return picked - np.log(total), logits


def new_model(counts: np.ndarray, full: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that predict each token as often as counts has it, whatever came before.

    Tokens below full are in classes of MEMBERS each, the others in one each.
    """
    rng = np.random.default_rng(seed)
    classes = full // MEMBERS + len(counts) - full
    draw = lambda *size: rng.normal(0, 0.1, size).astype(np.float32)
    inner = np.log(counts[:full] + 0.5).reshape(-1, MEMBERS)
    outer = np.log(np.concatenate([(counts[:full] + 0.5).reshape(-1, MEMBERS).sum(1), counts[full:] + 0.5]))
    return {
        "input": draw(len(counts), 3 * HIDDEN), "state": draw(HIDDEN, 3 * HIDDEN),
        "outer": np.zeros((HIDDEN, classes), np.float32), "outer_bias": log_softmax(outer).astype(np.float32),
        "inner": np.zeros((full // MEMBERS, HIDDEN, MEMBERS), np.float32), "inner_bias": log_softmax(inner).astype(np.float32),
    }


class Lanes:
    """Texts side by side: what goes in, what should come out, where texts start."""

    def __init__(self, tokens: np.ndarray, ends: np.ndarray, stop: int, longest: int | None = None):
        """stop is the token that follows each text, and goes in before its first.

        With longest, texts are cut into sections of that many tokens, so that no lane
        runs on alone; that suits training, where gradients are cut much earlier.
        """
        whole = ends[1:]
        if longest:
            ends = np.union1d(np.concatenate([np.arange(a, b, longest) for a, b in zip(ends[:-1], whole, strict=True) if b - a > longest] or [whole]), ends)
        sizes = np.diff(ends) + 1
        # More lanes than the longest text can fill would only take up memory.
        count = max(1, min(LANES, len(sizes), -(-int(sizes.sum()) // int(sizes.max(initial=1)))))
        free, lane, at = [(0, i) for i in range(count)], np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for text in np.argsort(-sizes, kind="stable").tolist():
            at[text], lane[text] = heapq.heappop(free)
            heapq.heappush(free, (int(at[text] + sizes[text]), int(lane[text])))
        # Lanes that end last come first, so the rest can be left out as they end.
        free.sort(reverse=True)
        self.fill = np.array([x for x, _ in free])
        place = np.empty(count, np.int64)
        place[[i for _, i in free]] = np.arange(count)
        lane, steps = place[lane], int(self.fill[0])
        steps += -steps % WINDOW
        self.target = np.full((steps, count), -1, np.int32)
        self.source = np.full((steps, count), stop, np.int32)
        self.text = np.zeros((steps, count), np.int32)
        of = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + at[of]
        all_ = np.insert(tokens, ends[1:], stop)
        self.target[step, lane[of]], self.text[step, lane[of]] = all_, of
        cut = np.flatnonzero(~np.isin(ends[1:], whole))
        self.target[at[cut] + sizes[cut] - 1, lane[cut]] = -1
        first = np.zeros(len(of), bool)
        first[np.cumsum(sizes) - sizes] = True
        self.source[step, lane[of]] = np.where(first, stop, np.roll(all_, 1))
        self.fresh = np.zeros((steps, count), bool)
        self.fresh[step[first], lane[of[first]]] = True

    def windows(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Source, fresh, target and text of each window, of the lanes that still run."""
        for low in range(0, len(self.target), WINDOW):
            some = slice(low, low + WINDOW), slice(0, int((self.fill > low).sum()))
            yield self.source[some], self.fresh[some], self.target[some], self.text[some]


def grouped(lanes: Lanes) -> Iterator[list]:
    """Windows in groups of TOKENS tokens or more; few lanes run for the longest texts."""
    held, size = [], 0
    for window in lanes.windows():
        held.append(window)
        size += int((window[2] >= 0).sum())
        if size >= TOKENS:
            yield held
            held, size = [], 0
    if size:
        yield held


def run_window(model: dict, source: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """The states after each step, and what the way back needs."""
    out, kept, size = np.empty((*source.shape, HIDDEN), np.float32), [], HIDDEN
    for step, start in enumerate(fresh):
        if start.any():
            state = np.where(start[:, None], 0, state)
        given, carried = model["input"][source[step]], state @ model["state"]
        gates = sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
        hold, reset, memory = gates[:, :size], gates[:, size:], carried[:, 2 * size :]
        fill = np.tanh(given[:, 2 * size :] + reset * memory)
        kept.append((state, hold, reset, memory, fill))
        state = fill + hold * (state - fill)
        out[step] = state
    return out, kept


def predict(model: dict, states: np.ndarray, target: np.ndarray, learn: bool = False) -> tuple[np.ndarray, dict, np.ndarray | None]:
    """Log-probability of each target, and with learn the gradients of their negative sum."""
    full = model["inner"].shape[0] * MEMBERS
    group = np.where(target < full, target // MEMBERS, target - full + full // MEMBERS)
    order = np.argsort(group.astype(np.int16), kind="stable")
    group, states, member = group[order], states[order], target[order] % MEMBERS
    scores, wrong = choose(states @ model["outer"] + model["outer_bias"], group)
    grads, back = {}, None
    if learn:
        wrong[np.arange(len(target)), group] -= 1
        grads = {"outer": states.T @ wrong, "outer_bias": wrong.sum(0), "inner": np.zeros_like(model["inner"]), "inner_bias": np.zeros_like(model["inner_bias"])}
        back = wrong @ model["outer"].T
    cuts = np.searchsorted(group, np.arange(full // MEMBERS + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        some = slice(cuts[k], cuts[k + 1])
        inner, wrong = choose(states[some] @ model["inner"][k] + model["inner_bias"][k], member[some])
        scores[some] += inner
        if learn:
            wrong[np.arange(len(wrong)), member[some]] -= 1
            grads["inner"][k], grads["inner_bias"][k] = states[some].T @ wrong, wrong.sum(0)
            back[some] += wrong @ model["inner"][k].T
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return scores[place].astype(np.float64), grads, back[place] if learn else None


def go_back(model: dict, source: np.ndarray, fresh: np.ndarray, kept: list, back: np.ndarray) -> dict:
    """Gradients of the recurrent weights, from those of the states."""
    later, given = np.zeros_like(back[0]), np.empty((*source.shape, 3 * HIDDEN), np.float32)
    turned = np.ascontiguousarray(model["state"].T)
    carried = np.empty_like(given)
    for step in reversed(range(len(kept))):
        state, hold, reset, memory, fill = kept[step]
        own = back[step] + later
        filled = own * (1 - hold) * (1 - fill * fill)
        gates = np.concatenate([own * (state - fill) * hold * (1 - hold), filled * memory * reset * (1 - reset)], 1)
        given[step, :, : 2 * HIDDEN] = carried[step, :, : 2 * HIDDEN] = gates
        given[step, :, 2 * HIDDEN :], carried[step, :, 2 * HIDDEN :] = filled, filled * reset
        later = own * hold + carried[step] @ turned
        if fresh[step].any():
            later[fresh[step]] = 0
    weights = np.concatenate([k[0] for k in kept]).T @ carried.reshape(-1, 3 * HIDDEN)
    flat = source.ravel()
    order = np.argsort(flat, kind="stable")
    tokens, first = np.unique(flat[order], return_index=True)
    inputs = np.zeros_like(model["input"])
    inputs[tokens] = np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], first)
    return {"input": inputs, "state": weights}


class Trainer:
    """Adam over windows of all lanes, one pass over the texts it is given."""

    def __init__(self, model: dict, rate: float = 0.01):
        self.model, self.rate, self.steps, self.tokens = {k: v.copy() for k, v in model.items()}, rate, 0, 0
        self.mean = {k: np.zeros_like(v) for k, v in model.items()}
        self.square = {k: np.zeros_like(v) for k, v in model.items()}

    def learn(self, lanes: Lanes) -> None:
        state = np.zeros((lanes.target.shape[1], HIDDEN), np.float32)
        for windows in grouped(lanes):
            runs = []
            for source, fresh, target, _ in windows:
                out, kept = run_window(self.model, source, fresh, state[: source.shape[1]])
                state = out[-1]
                runs.append((source, fresh, kept, out, target >= 0))
            states, targets = np.concatenate([r[3][r[4]] for r in runs]), np.concatenate([w[2][w[2] >= 0] for w in windows])
            _, grads, back = predict(self.model, states, targets, True)
            low = 0
            for source, fresh, kept, out, real in runs:
                spread = np.zeros_like(out)
                spread[real] = back[low : low + int(real.sum())]
                low += int(real.sum())
                for name, grad in go_back(self.model, source, fresh, kept, spread).items():
                    grads[name] = grads.get(name, 0) + grad
            self.step(grads, len(targets))

    def step(self, grads: dict, count: int) -> None:
        self.steps += 1
        self.tokens += count
        for name, grad in grads.items():
            grad = grad / max(count, 1)
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            step = mean / (1 - 0.9**self.steps) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6)
            self.model[name] -= (self.rate * step).astype(np.float32)


def score(model: dict, lanes: Lanes, texts: int) -> np.ndarray:
    """Natural log-likelihood of each text, with the token that ends it."""
    out, state = np.zeros(texts), np.zeros((lanes.target.shape[1], HIDDEN), np.float32)
    for windows in grouped(lanes):
        states, targets, owners = [], [], []
        for source, fresh, target, text in windows:
            after, _ = run_window(model, source, fresh, state[: source.shape[1]])
            state, real = after[-1], target >= 0
            states.append(after[real])
            targets.append(target[real])
            owners.append(text[real])
        scores, _, _ = predict(model, np.concatenate(states), np.concatenate(targets))
        out += np.bincount(np.concatenate(owners), scores, minlength=texts)
    return out
