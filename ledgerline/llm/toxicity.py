"""Toxicity of documents, seen through disguised spelling.

Insults are often written so that filters miss them: digits for letters,
letters repeated or set apart.  A noisy-channel model undoes that.  Each
character of a suspicious word stands for a few letters, or for none, and the
most likely way through this lattice is found under a model of letter
sequences counted over the whole corpus (Viterbi).

The restored words are then judged by what labelled documents taught about
words and beginnings of words, so inflected forms count like known ones.  How
much they tell in all, and how densely, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ledgerline.llm import tables

#: The model learns from at most this many labelled documents.
TRAINING_ROWS = 20_000
#: Documents are split into so many folds by the CRC-32 of their id; fold 0 is held out.
FOLDS = 5

#: Letters that a character can stand for: Latin ones, then Cyrillic and Greek ones of like shape.
DISGUISES = {
    "0": "oоο", "1": "ilі", "3": "eзεе", "4": "aча", "5": "s", "7": "tτт", "8": "bвβ", "9": "g",
    "@": "aаα", "$": "s", "!": "iі", "|": "ilі", "+": "tτт", "€": "eеε",
}
SEPARATORS = "._*-"
#: Log-probability of reading a disguise, of dropping a repeated letter, of dropping a separator.
DISGUISED, REPEATED, SEPARATED = -1.0, -0.5, -0.1

LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: The letter model tells so many kinds of letters apart; 0 is anything that is no letter.
KINDS = 96
WORD = re.compile(r"[^\W\d_]+")
#: Single characters set apart by blanks, four or more in a row.
SPACED = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\S)")
#: A cheap sign that a text may hold such a row.
MAYBE_SPACED = re.compile(r"\w \w \w \w(?!\S)")
#: A letter next to a disguise, a letter three times, or letters between separators.
SUSPICIOUS = re.compile(
    r"[^\W\d_][0-9@$!|+€]|[0-9@$!|+€][^\W\d_]|([^\W\d_])\1\1|[^\W\d_][._*-][^\W\d_][._*-][^\W\d_]"
)

#: Beginnings of words that count as features, besides whole words.
BEGINNINGS = (4, 5, 6)
#: A feature needs about this many toxic documents before it outweighs a doubt.
DOUBT = 9
#: Features less telling than this are left out.
LEAST_TELLING = 0.3

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Letters are counted in slices of so many characters.
SLICE = 1_000_000


@cache
def kinds() -> np.ndarray:
    """Kind of each character by its code: Latin letters have their own, others share the rest.

    Neighbours in an alphabet differ, so that the model learns the spelling of any script.
    """
    found = np.zeros(2**16, np.uint8)
    others = KINDS - len(LATIN) - 1
    for code in range(len(found)):
        if chr(code).isalpha():
            found[code] = KINDS - others + code % others
    found[[ord(x) for x in LATIN]] = np.arange(1, len(LATIN) + 1)
    return found


def kind(character: str) -> int:
    return int(kinds()[min(ord(character), 2**16 - 1)])


def slices(texts: Iterable[str | None], size: int) -> Iterator[str]:
    """The texts with blanks around each, in slices of ``size`` places to start three letters at."""

    def cut(held: list[str]) -> Iterator[str]:
        joined = "  ".join(["", *held, ""]).lower()
        return (joined[i : i + size + 2] for i in range(0, len(joined) - 2, size))

    held, length = [], 0
    for text in texts:
        held.append(text or "")
        length += len(held[-1])
        if length >= size:
            yield from cut(held)
            held, length = [], 0
    yield from cut(held)


def count_letters(texts: Iterable[str | None], size: int = SLICE) -> np.ndarray:
    """How often each kind of character follows two others."""
    counts = np.zeros(KINDS**3, np.int64)
    for part in slices(texts, size):
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        at = kinds()[np.minimum(codes, 2**16 - 1)].astype(np.int32)
        counts += np.bincount((at[:-2] * KINDS + at[1:-1]) * KINDS + at[2:], minlength=len(counts))
    return counts


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each kind of letter after two others, counted over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_letters(text.as_py() for batch in batches for text in batch.column("text"))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["at", "n"])

    tables.send_few_rows(docs.sparkSession)
    total = np.full(KINDS**3, 0.1)
    summed = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[summed["at"].to_numpy()] += summed["n"].to_numpy()
    total = total.reshape(KINDS, KINDS, KINDS)
    return np.log(total / total.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The most likely letters behind ``word``."""
    # For the kinds of the last two letters: the best score and the letters so far, as a linked list.
    paths = {(0, 0): (0.0, None)}
    previous = ""
    for character in word:
        options = [(kind(x), x, DISGUISED) for x in DISGUISES.get(character, "")]
        if character.isalpha():
            options.append((kind(character), character, 0.0))
        skip = REPEATED if character == previous else SEPARATED if character in SEPARATORS else None
        if not options and skip is None:
            options = [(0, " ", 0.0)]
        further = {}
        for (a, b), (score, letters) in paths.items():
            steps = [((b, c), score + cost + model[a, b, c], (letters, x)) for c, x, cost in options]
            if skip is not None:
                steps.append(((a, b), score + skip, letters))
            for state, total, path in steps:
                if state not in further or total > further[state][0]:
                    further[state] = (total, path)
        paths, previous = further, character
    _, letters = max(((score + model[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda x: x[0])
    found = []
    while letters:
        letters, letter = letters
        found.append(letter)
    return "".join(reversed(found))


class Reader:
    """Finds the restored words of a text."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def words(self, piece: str) -> list[str]:
        """Words in a piece of text between blanks."""
        core = piece.strip("!?.,;:'\"()")
        return WORD.findall(restore(core, self.model) if SUSPICIOUS.search(core) else piece)

    def pieces(self, text: str | None) -> list[str]:
        text = (text or "").lower()
        if MAYBE_SPACED.search(text):
            text = SPACED.sub(lambda x: x[0].replace(" ", ""), text)
        return text.split()


def features(word: str) -> list[str]:
    return [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def learn(labelled: DataFrame, model: np.ndarray) -> dict[str, float]:
    """How surely each feature tells a toxic document, from ``text, toxic``.

    A word counts once for each different word before it, so that copies of one
    document teach no more than the document does.  A beginning counts once for
    each different word that starts so, or else the word itself says it all.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found = Reader(shared.value), defaultdict(lambda: [0, 0, 0])
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen, before = {}, ""
                for piece in reader.pieces(text.as_py()):
                    for word in reader.words(piece):
                        if word not in seen:
                            seen[word] = before
                        before = word
                context = {}
                for word, before in seen.items():
                    for feature in features(word):
                        context.setdefault(feature, before if feature[0] == "=" else word)
                for feature, other in context.items():
                    counts = found[feature]
                    counts[0 if toxic else 1] += 1
                    counts[2] |= 1 << xxhash.xxh32_intdigest(other) % 63 if toxic else 0
        rows = [(feature, *counts) for feature, counts in found.items()]
        names = ["feature", "toxic", "clean", "contexts"]
        columns = zip(*rows) if rows else ([], [], [], [])
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    counted = (
        labelled.select("text", "toxic")
        .mapInArrow(run, "feature string, toxic long, clean long, contexts long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("contexts")).alias("bits"))
    )
    # As many contexts as most likely set this many of the 63 bits.
    contexts = F.when(F.col("bits") < 60, -63 * F.log(1 - F.col("bits") / 63)).otherwise(F.col("toxic"))
    support = F.least(F.col("toxic").cast("double"), contexts)
    telling = counted.select("feature", (support / (support + F.col("clean") + DOUBT)).alias("telling"))
    return {row.feature: row.telling for row in telling.where(F.col("telling") >= LEAST_TELLING).collect()}


class Signals:
    """What the words of a text tell: how much in all, how densely, and the length."""

    def __init__(self, model: np.ndarray, telling: dict[str, float]):
        self.reader, self.telling, self.known = Reader(model), telling, {}

    def of_piece(self, piece: str) -> float:
        if piece not in self.known:
            found = (self.telling.get(f, 0.0) for word in self.reader.words(piece) for f in features(word))
            self.known[piece] = max(found, default=0.0)
        return self.known[piece]

    def of(self, text: str | None) -> list[float]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        pieces = self.reader.pieces(text)
        total = sum(map(self.of_piece, pieces))
        return [1.0, math.log1p(total), math.log1p(1000 * total / (len(pieces) + 20)), math.log1p(len(pieces))]


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a slightly damped logistic regression, by Newton's method.

    Without any rows to learn from, every text counts as clean.
    """
    if not len(y):
        return np.array([-1.0, *np.zeros(x.shape[1] - 1)])
    weights, damping = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - chance) - damping @ weights
        weights += np.linalg.solve((x.T * (chance * (1 - chance))) @ x + damping, slope)
    return weights


def signals(labelled: DataFrame, model: np.ndarray, telling: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Signals and labels of the training documents."""
    shared = labelled.sparkSession.sparkContext.broadcast((model, telling))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Signals(*shared.value)
        for batch in batches:
            rows = pa.array([found.of(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column("toxic")], ["x", "toxic"])

    rows = labelled.select("text", "toxic").mapInArrow(run, "x array<double>, toxic double").toArrow()
    return np.array(rows["x"].to_pylist() or np.zeros((0, 4))), rows["toxic"].to_numpy()


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, dict[str, float], np.ndarray]:
    """The letter model of ``docs``, the telling features, and the weights of their signals.

    Labels are ``doc_id, toxic``.  Held-out documents and null labels are not
    used; of the others, ``TRAINING_ROWS`` at most, chosen by a hash.  Without
    labels every text scores below 0.5.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    model = letter_model(docs)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    labelled = tables.stored(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    telling = learn(labelled, model)
    return model, telling, logistic(*signals(labelled, model, telling))


def score(docs: DataFrame, model: np.ndarray, telling: dict[str, float], weights: np.ndarray) -> DataFrame:
    """``row, score`` for every row of ``docs``; ``row`` holds all its columns.

    The score is the estimated chance that the text is toxic.  Only ``text`` is
    read; a null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, telling, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *model, weights = shared.value
        found = Signals(*model)
        for batch in batches:
            texts = batch.column("row").field("text").cast(pa.string())
            x = np.array([found.of(text.as_py()) for text in texts]).reshape(-1, len(weights))
            scores = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], ["row", "score"])
            # The process outlives its task, beside those of the next stage.
            pa.default_memory_pool().release_unused()

    tables.send_few_rows(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"))
    schema = StructType([rows.schema["row"]]).add("score", DoubleType())
    return rows.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    return score(docs, *fit(docs, labels)).where("score < 0.5").select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every whole text of ``documents``, learning from ``labels``."""
    docs = tables.read(spark, data_dir, "documents")
    scored = score(docs, *fit(docs, tables.read(spark, data_dir, "labels")))
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
