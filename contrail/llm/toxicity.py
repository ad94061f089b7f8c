"""Toxicity of texts whose words may be disguised.

Disguised words (digits and signs for letters, letters drawn out or set apart)
are taken as the noisy form of a plain word.  The lattice of letters each could
stand for is decoded with a character model counted over all documents; the
restored text is then scored by the words that labelled documents show to matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.labelled import held_out, training_texts
from contrail.session import materialize

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Log probability of keeping a sign as it is, of writing a letter twice, and of any further repetition.
KEPT, DOUBLED = -9.0, -2.0
#: Log probability of an exclamation mark that ends a word being just that.
CLOSING = -1.0
#: Log probability of a space within a word, and how much worse than a plain space one beside a
#: fragment of one or two letters may look before it is decoded: its neighbours may be such spaces too.
APART, MARGIN = -6.0, 2.0
#: Codes of the character model: 0 ends a word, 1 to 26 are letters, 27 is any other letter.
CODES = 28
ORDER = 4
HELD_OUT = (5, 0)
ACCEPT = 0.5
VOCABULARY = 400

_SIGN = r"0-9@$!|+"
#: Takes the place of a space that may lie within a word.
_GAP = "\x01"
_DISGUISE = re.compile(rf"[{_SIGN}{_GAP}]|([a-z])\1")
_TOKEN = re.compile(rf"[a-z{_SIGN}{_GAP}]+")
_LETTERS = re.compile(r"[a-z]|@[$]")
_WORD = re.compile(r"[^\W\d_]+")


def _codes(text: str) -> np.ndarray:
    """Character codes of a lower-case text."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = (points >= 97) & (points <= 122)
    return np.where(letters, points - 96, np.where(points >= 192, 27, 0)).astype(np.int64)


#: By character: the code of the letter it is or may stand for, and whether it is a digit or sets letters apart.
_LIKELY = np.zeros(128, np.int64)
_LIKELY[97:123] = np.arange(1, 27)
for _sign, _letters in STANDS_FOR.items():
    _LIKELY[ord(_sign)] = ord(_letters[0]) - 96
_DIGIT, _SETS_APART = (np.isin(np.arange(128), [ord(sign) for sign in signs]) for signs in ("0123456789", " ._*-"))


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often every string of four codes occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CODES**ORDER, dtype=np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                codes = _codes(f"   {text.lower()} ")
                grams = ((codes[:-3] * CODES + codes[1:-2]) * CODES + codes[2:-1]) * CODES + codes[3:]
                total += np.bincount(grams, minlength=len(total)) if len(grams) > 1 << 16 else 0
                if len(grams) <= 1 << 16:
                    np.add.at(total, grams, 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    counts = docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(CODES**ORDER)
    total[counts["gram"].to_numpy(int)] = counts["n"]
    return total.reshape((CODES,) * ORDER)


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a code after the three before it; rare contexts lean on shorter ones."""
    chance = np.full(CODES, 1 / CODES)
    for order in range(1, ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        chance = (seen + 2 * chance) / (seen.sum(axis=-1, keepdims=True) + 2)
    return np.log(chance).astype(np.float32)


class Restorer:
    """Decodes disguised words by the best path through their letter lattice."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model.ravel()
        self.known: dict[str, str] = {}

    def word(self, token: str) -> str:
        """The likeliest plain form of ``token``."""
        if token not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            self.known[token] = self._decode(token)
        return self.known[token]

    def _decode(self, token: str) -> str:
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for run in re.finditer(r"(.)\1*", token, re.S):
            sign, length = run[1], len(run[0])
            options = [(letter * n, DOUBLED * (n != min(length, 2))) for letter in STANDS_FOR.get(sign, sign) for n in range(1, min(length, 2) + 1)]
            if sign == _GAP:
                options = [("", APART), (" ", 0.0)]
            elif sign in STANDS_FOR or not sign.isalpha():
                options.append((run[0], CLOSING if sign == "!" and run.end() == len(token) else KEPT))
            after: dict[int, tuple[float, tuple | None]] = {}
            for context, (score, path) in paths.items():
                for letters, cost in options:
                    state, total = context, score + cost
                    for letter in letters if letters.isalpha() or not letters else " ":
                        state = state * CODES + (ord(letter) - 96 if letter != " " else 0)
                        total += self.model[state]
                        state %= CODES ** (ORDER - 1)
                    if state not in after or total > after[state][0]:
                        after[state] = (total, (path, letters))
            paths = after
        best = max(paths.items(), key=lambda item: item[1][0] + self.model[item[0] * CODES])[1][1]
        parts = []
        while best:
            best, letters = best
            parts.append(letters)
        return "".join(reversed(parts))

    def _with_gaps(self, text: str) -> str:
        """``text`` with a mark for every single space, dot or dash that may lie within a word.

        A space beside longer fragments is marked if the model prefers the text
        without it; only the three characters on each side matter for that.
        """
        points = np.frombuffer(f"   {text}    ".encode("utf-32-le", "replace"), np.uint32).copy()
        known = np.where(points < 128, points, 0)
        codes = _LIKELY[known]
        at = 3 + np.flatnonzero(_SETS_APART[known[3:-4]] & (codes[2:-5] > 0) & (codes[4:-3] > 0))
        digit = _DIGIT[known]
        at = at[~(digit[at - 1] & digit[at - 2] | digit[at + 1] & digit[at + 2])]  # numbers stand alone
        if not len(at):
            return text
        a, b, c, d, e, f = (codes[at + k] for k in (-3, -2, -1, 1, 2, 3))

        def chance(*four: np.ndarray | int) -> np.ndarray:
            w, x, y, z = four
            return self.model[((w * CODES + x) * CODES + y) * CODES + z]

        kept = chance(a, b, c, 0) + chance(b, c, 0, d) + chance(c, 0, d, e) + chance(0, d, e, f)
        joined = chance(a, b, c, d) + chance(b, c, d, e) + chance(c, d, e, f) + APART
        short = (a * b == 0) | (e * f == 0)
        likely = (joined > kept - MARGIN * short) | ((b == 0) & (e == 0))
        points[at[likely]] = ord(_GAP)
        return points[3:-4].tobytes().decode("utf-32-le")

    def text(self, text: str) -> str:
        """``text`` in lower case with its disguised words restored."""
        text = self._with_gaps(text.lower())
        parts, done = [], 0
        for hint in _DISGUISE.finditer(text):
            if hint.start() < done:
                continue
            start = hint.start()
            while start > done and _TOKEN.match(text, start - 1, start):
                start -= 1
            token = _TOKEN.match(text, start)[0]
            # numbers and lone signs aren't words, but "@" may begin one without letters
            plain = self.word(token) if _LETTERS.search(token) else token
            parts += [text[done:start], plain]
            done = start + len(token)
        return "".join([*parts, text[done:]])


@dataclass(frozen=True)
class ToxicityModel:
    """Character model, bias, and the weight of every word that counts."""

    characters: np.ndarray
    bias: float
    weights: dict[str, float]


def _fit(rows: list[list[int]], labels: np.ndarray, width: int, ridge: float = 1.0) -> tuple[float, np.ndarray]:
    """Logistic regression on word occurrence by Newton's method."""
    matrix = np.zeros((len(rows), width + 1))
    matrix[:, -1] = 1
    for row, words in zip(matrix, rows, strict=True):
        row[words] = 1
    weights, penalty = np.zeros(width + 1), np.full(width + 1, ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        chance = 1 / (1 + np.exp(-matrix @ weights))
        slope = matrix.T @ (labels - chance) - penalty * weights
        curve = (matrix * (chance * (1 - chance))[:, None]).T @ matrix + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 3 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights[-1], weights[:-1]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count characters over all documents and fit word weights on labelled ones outside the held-out part.

    Where the labels give nothing to learn from, the model rejects no text.
    """
    characters = character_model(count_characters(docs))

    @F.pandas_udf("array<string>")
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(characters)
        for texts in batches:
            yield texts.map(lambda text: sorted(set(_WORD.findall(restorer.text(text or "")))))

    examples = materialize(
        training_texts(docs, labels, "toxic", held_out(*HELD_OUT)).dropDuplicates().select(words("text").alias("words"), "label"),
        "toxicity-examples",
    )
    size = examples.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if size["n"] == (size["toxic"] or 0):  # nothing to tell toxic texts from
        return ToxicityModel(characters, -np.inf, {})
    rate = (size["toxic"] + 1) / (size["n"] + 2)
    excess = F.sum("label") - F.count("*") * rate
    telling = (
        examples.select(F.explode("words").alias("word"), "label")
        .groupBy("word")
        .agg((excess * F.abs(excess) / F.count("*")).alias("excess"), F.count("*").alias("n"))
        .filter("n >= 3")
        .orderBy(F.desc("excess"), "word")
        .limit(VOCABULARY)
    )
    vocabulary = [row["word"] for row in telling.collect()]
    if not vocabulary:
        return ToxicityModel(characters, -np.inf, {})
    found = examples.select(F.array_intersect("words", F.array(*map(F.lit, vocabulary))).alias("words"), "label").toPandas()
    number = {word: k for k, word in enumerate(vocabulary)}
    rows = [[number[word] for word in words] for words in found["words"]]
    bias, weights = _fit(rows, found["label"].to_numpy(float), len(vocabulary))
    return ToxicityModel(characters, bias, dict(zip(vocabulary, weights.tolist(), strict=True)))


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer, weights = Restorer(model.characters), model.weights
        for texts in batches:
            sums = [sum(weights[w] for w in weights.keys() & _WORD.findall(restorer.text(text or ""))) for text in texts]
            yield pd.Series(1 / (1 + np.exp(-model.bias - np.array(sums, dtype=float))))

    return of_text(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of at least one half) for every document.

    Null and empty texts get the score of a text without telling words; without
    labels to learn from every score is zero.  Other columns are ignored.
    """
    scored = docs.select("doc_id", held_out(*HELD_OUT).alias("held_out"), score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
