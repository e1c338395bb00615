"""Toxicity by a subsequence string kernel, Nyström landmarks and a linear SVM.

Two words are alike in the measure in which they share subsequences of four
letters; each occurrence counts less the wider it is spread (``DECAY`` to its
span).  An insult with a letter put in or left out keeps most of its
subsequences, so it stays close to the plain word.  Signs inside a word are
skipped, and letters set apart by blanks are read as one word.

The kernel of two sentences is the sum over their words.  It is approximated
from landmark words (Nyström), and a support vector machine is trained on
labelled sentences in that space.  Labels belong to documents: all sentences of
a clean one are clean, while a toxic one is represented by its most toxic
sentence, chosen anew in each round of training.

The trained function is linear in the subsequences, so it folds into one weight
table that scores every distinct word of a batch at once.  A document scores as
its most toxic sentence does.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhythmwin.session import ensure_importable

#: Letters of a compared subsequence, the widest span that it may have, and the
#: weight of each letter that it spans.
LETTERS, SPAN, DECAY = 4, 7, 0.8
#: Places of a subsequence's letters after its first.
PATTERNS = [(a, b, c) for c in range(3, SPAN) for b in range(2, c) for a in range(1, b)]
#: Labelled documents of each class that the driver trains on at most, the number
#: of landmark words, and the rounds in which toxic sentences are chosen anew.
MOST_TOXIC, MOST_CLEAN, LANDMARKS, ROUNDS = 2000, 4000, 300, 4
#: Words of a sentence at most, and the cost of a sentence on the wrong side.
LONGEST, COST = 32, 1.0
#: Distinct words that a Python worker remembers.
REMEMBERED = 300_000

# Letters in five bits: a-z are 1 to 26, bytes of other letters share 27 to 31;
# signs and digits are 0 and left out.
CODES = np.zeros(256, np.uint8)
CODES[ord("a") : ord("z") + 1] = CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
CODES[128:] = 27 + np.arange(128) % 5


def letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letters, with gaps of zeros between words, and the word of each."""
    raw = np.frombuffer(b"\n".join(words) + b"\n", np.uint8)
    word = np.concatenate([[0], np.cumsum(raw == 10)[:-1]])
    keep = (CODES[raw] > 0) | (raw == 10)
    return CODES[raw[keep]].astype(np.int32), word[keep]


def subsequences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word, subsequence as a number below 2**20, weight) for each pattern of gaps."""
    codes, word = np.concatenate([codes, np.zeros(SPAN, np.int32)]), np.concatenate([word, np.full(SPAN, -1)])
    n = len(codes) - SPAN
    for a, b, c in PATTERNS:
        # The zero between words lies inside any span that crosses it, and words differ.
        at = np.flatnonzero((word[:n] == word[c : n + c]) & (codes[:n] > 0) & (codes[c : n + c] > 0))
        yield word[at], codes[at] << 15 | codes[at + a] << 10 | codes[at + b] << 5 | codes[at + c], DECAY ** (c + 1)


def lengths(words: list[bytes]) -> np.ndarray:
    """Norm of each word in the kernel's space, counting each occurrence by itself."""
    codes, word = letters(words)
    size = np.bincount(word[codes > 0], minlength=len(words))
    squares = sum(np.maximum(size - c, 0) * DECAY ** (2 * c + 2) for _, _, c in PATTERNS)
    return np.sqrt(np.maximum(squares, 1e-12))


def kernel(words: list[bytes], landmarks: list[bytes], sentence: np.ndarray | None = None) -> np.ndarray:
    """Similarities to landmark words: of words, or of sentences as sums over their words.

    sentence: the number of each word's sentence, ascending.
    """
    sentence = np.arange(len(words)) if sentence is None else sentence
    column = np.zeros(1 << 20, np.int32)
    features = list(subsequences(*letters(landmarks)))
    known = np.unique(np.concatenate([f for _, f, _ in features]))
    column[known] = np.arange(len(known)) + 1
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    norms = lengths(landmarks)
    for w, f, d in features:
        np.add.at(table, (column[f], w), d / norms[w])
    scale = 1 / lengths(words)
    out = np.zeros((sentence[-1] + 1 if len(words) else 0, len(landmarks)), np.float32)
    for w, f, d in subsequences(*letters(words)):
        at = np.flatnonzero(column[f])
        for part in np.array_split(at, len(at) // 10_000 + 1):
            if len(part):
                owner = sentence[w[part]]
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                rows = table[column[f[part]]] * (d * scale[w[part]])[:, None].astype(np.float32)
                out[owner[first]] += np.add.reduceat(rows, first, axis=0)
    return out


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each subsequence
    bias: float
    slope: float  # of the logistic curve that turns margins into scores
    shift: float

    def words(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the margin of its sentence."""
        out = np.zeros(len(words))
        for w, f, d in subsequences(*letters(words)):
            out += np.bincount(w, d * self.weights[f], minlength=len(words))
        return out / lengths(words)

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text; three or more single letters in a row are one word."""
    words = (text or "").encode().split()
    if sum(map(len, words)) >= 3 * len(words):
        short = [i for i, w in enumerate(words) if len(w) == 1]
        if len(short) < 3:
            return words
    out: list[bytes] = []
    run: list[bytes] = []
    for w in [*words, b""]:
        if len(w) == 1 and CODES[w[0]]:
            run.append(w)
            continue
        out += [b"".join(run)] if len(run) > 2 else run
        run = []
        out.append(w)
    return out[:-1]


def sentence_starts(words: list[bytes]) -> np.ndarray:
    """Where sentences begin; one without an end is cut every ``LONGEST`` words."""
    ends = np.fromiter((w.endswith((b".", b"!", b"?")) for w in words), bool, len(words))
    ends[LONGEST - 1 :: LONGEST] = True
    return np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1])


def sentence_margins(starts: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Sums over sentences of what their words add; a word said again at once adds nothing."""
    again = np.concatenate([[False], added[1:] == added[:-1]])
    return np.add.reduceat(np.where(again, 0, added), starts)


def training_texts(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> DataFrame:
    """Bounded hash-random samples of both classes, from labelled rows that ``allowed`` admits: text and toxic."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.where(F.lit(True) if allowed is None else allowed).withColumn("draw", F.xxhash64("doc_id"))
    chosen = drawn.where("toxic = 1").orderBy("draw").limit(MOST_TOXIC).union(drawn.where("toxic = 0").orderBy("draw").limit(MOST_CLEAN))
    chosen = chosen.select(F.col("doc_id").alias("_labelled"), "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("text", "toxic")


def telling_words(vocabulary: list[bytes], ids: list[np.ndarray], toxic: np.ndarray, count: int) -> list[int]:
    """Landmarks, as places in the vocabulary: half the words that tell toxic documents apart best, half common ones."""
    seen = np.zeros((2, len(vocabulary)))
    for words, t in zip(ids, toxic, strict=True):
        seen[t, np.unique(words)] += 1
    gain = seen[1] / max(1, toxic.sum()) - 2 * seen[0] / max(1, (1 - toxic).sum())
    long = [i for i, w in enumerate(vocabulary) if (CODES[np.frombuffer(w, np.uint8)] > 0).sum() >= LETTERS]
    first = sorted(long, key=lambda i: (-gain[i], vocabulary[i]))[: count // 2]
    rest = sorted(set(long) - set(first), key=lambda i: (-seen[0, i], vocabulary[i]))[: count - len(first)]
    return first + rest


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss by Newton steps on the rows within the margin."""
    x1 = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x1.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    loss = lambda v: v @ ridge @ v / 2 + (cost * np.maximum(0, 1 - y * (x1 @ v)) ** 2).sum()
    for _ in range(rounds):
        inside = y * (x1 @ w) < 1
        squares, right = ridge.copy(), np.zeros(len(w))
        for rows in np.array_split(np.flatnonzero(inside), inside.sum() // 2000 + 1):
            a, c = x1[rows].astype(np.float64), 2 * cost[rows]
            squares += (a * c[:, None]).T @ a
            right += a.T @ (c * y[rows])
        target = np.linalg.solve(squares, right)
        step, now = 1.0, loss(w)
        while step > 1e-3 and loss(w + step * (target - w)) > now:
            step /= 2
        moved = step * (target - w)
        w = w + moved
        if np.abs(moved).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(texts: pd.DataFrame) -> ToxicityModel:
    """Fit on rows of text and toxic (0 or 1); with one class only, or no word long enough to compare, scores are constant."""
    toxic = texts["toxic"].to_numpy(np.int64)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(1 << 20), 0.0, 0.0, 30.0 if toxic.sum() else -30.0)
    # Documents are kept as numbers of words, which take a tenth of the memory.
    number: dict[bytes, int] = {}
    ids, starts = [], []
    for text in texts["text"]:
        words = words_of(text) or [b""]
        ids.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
        starts.append(sentence_starts(words))
    vocabulary = list(number)
    chosen = telling_words(vocabulary, ids, toxic, LANDMARKS)
    if not chosen:
        return ToxicityModel(np.zeros(1 << 20), 0.0, 0.0, float(np.log(toxic.sum() / (len(toxic) - toxic.sum()))))
    landmarks = [vocabulary[i] for i in chosen]

    # Nyström: the landmarks' own similarities whiten the similarities to them.
    own = kernel(landmarks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    good = values > 1e-4 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    table = list(subsequences(*letters(landmarks)))

    # To begin with, the sentences with the most telling words speak for their documents.
    added = 1e-9 * np.arange(len(vocabulary))
    added[chosen[: LANDMARKS // 2]] += 1
    rows: list[np.ndarray] = []
    owner: list[np.ndarray] = []
    for turn in range(ROUNDS):
        top = [int(np.argmax(sentence_margins(s, added[i]))) for s, i in zip(starts, ids, strict=True)]
        spoken = [i[s[k] : s[k + 1] if k + 1 < len(s) else None] for i, s, k in zip(ids, starts, top, strict=True)]
        spoken = [x[np.diff(x, prepend=-1) != 0] for x in spoken]
        sentence = np.repeat(np.arange(len(ids)), [len(x) for x in spoken])
        now = (kernel([vocabulary[i] for i in np.concatenate(spoken)], landmarks, sentence) @ whiten).astype(np.float32)
        # Clean sentences stay from turn to turn; a toxic document has one.
        rows = [x[toxic[o] == 0] for x, o in zip(rows, owner, strict=True)] + [now]
        owner = [o[toxic[o] == 0] for o in owner] + [np.arange(len(ids))]
        y = 2.0 * toxic[np.concatenate(owner)] - 1
        share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
        w, bias = support_vectors(np.concatenate(rows), y, COST / share)
        # Fold landmarks and whitening into a weight for each subsequence.
        beta = whiten @ w / lengths(landmarks)
        weights = np.zeros(1 << 20)
        for at, f, d in table:
            np.add.at(weights, f, d * beta[at])
        model = ToxicityModel(weights, bias, 1.0, 0.0)
        added = np.concatenate([model.words(vocabulary[i : i + 10_000]) for i in range(0, len(vocabulary), 10_000)])
    margins = np.array([sentence_margins(s, added[i]).max() + bias for s, i in zip(starts, ids, strict=True)])
    return calibrated(model, margins, toxic)


def train_on(texts: DataFrame) -> ToxicityModel:
    """Train in one task on a bounded sample, as ``training_texts`` draws it."""
    ensure_importable(texts.sparkSession)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.fillna({"text": ""}).sort_values(["text", "toxic"], ignore_index=True)
        return pd.DataFrame({"model": [pickle.dumps(train(rows))]})

    fitted = texts.groupBy().applyInPandas(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train(pd.DataFrame({"text": [], "toxic": []}))


def calibrated(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Set the logistic curve so that scores read as probabilities (Platt)."""
    slope, shift = 1.0, 0.0
    target = np.where(toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        matrix = np.array([[(h * margins**2).sum() + 1e-3, (h * margins).sum()], [(h * margins).sum(), h.sum() + 1e-3]])
        step = np.linalg.solve(matrix, [(g * margins).sum(), g.sum()])
        step *= min(1.0, 1.0 / np.abs(step).max()) if np.abs(step).max() > 1 else 1.0
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.shift = float(slope), float(shift)
    return model


_WORKER: dict = {}


def score_texts(model: ToxicityModel, texts: list[str | None], key: str) -> np.ndarray:
    """Scores of whole texts; distinct words are scored once and remembered under ``key``."""
    if _WORKER.get("key") != key:
        _WORKER.clear()
        _WORKER.update(key=key, words={})
    known = _WORKER["words"]
    docs = [words_of(t) for t in texts]
    fresh = list({w for d in docs for w in d}.difference(known))
    if len(known) + len(fresh) > REMEMBERED:
        known.clear()
        fresh = list({w for d in docs for w in d})
    known.update(zip(fresh, model.words(fresh).tolist() if fresh else (), strict=True))
    margins = [
        model.bias
        + (sentence_margins(sentence_starts(d), np.fromiter(map(known.__getitem__, d), np.float64, len(d))).max() if d else 0)
        for d in docs
    ]
    return model.scores(np.array(margins))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``_toxicity``, from 0 to 1; null and empty texts score like a sentence without words."""
    ensure_importable(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # one table of fixed size
    key = str(id(shipped)) + docs.sparkSession.sparkContext.applicationId

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [score_texts(shipped.value, texts.iloc[i : i + 500].tolist(), key) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("_toxicity", score("text"))
