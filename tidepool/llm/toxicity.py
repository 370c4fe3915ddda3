"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts
and digits that stand for letters all become plain a-z.  One Aho-Corasick
automaton then finds the lexicon's terms at word starts and the exception
phrases that excuse them.  The weights found, divided by the text's length,
go through a logistic curve to a score between 0 and 1.

A lexicon can be given or learned from labelled texts.  Learning starts from a
given one, so a few labels are enough to set the curve, and adds the terms that
tell toxic texts from clean ones by more than chance.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidepool.llm.wordhash import map_texts, portions

# Labelled texts that a lexicon is learned from at most.
TRAIN_ROWS = 30_000
# How many terms without meaning may be expected among those learned.
ACCIDENTS = 1.0
SHORTEST, LONGEST = 3, 10

# Common insults in English, German, French and Spanish, as starts of folded words.
INSULTS = """
asshole bastard bitch clown coward disgusting dumbass filthy freak garbage idiot imbecil jerk loser lowlife
moron pathetic pervert scum slut stupid trash vermin whore worthless
abschaum arschloch drecksau dummkopf hurensohn missgeburt schlampe schweinehund versager widerlich
abruti batard connard connasse cretin degueulasse ordure putain salaud salope
asqueroso basura cabron estupid gilipollas mierda pendejo
""".split()
GIVEN_WEIGHT = 4.0  # log odds of a given term
_GIVEN_TEXTS = 5  # how many labelled texts the given weight counts for

# Letters of other scripts that look like Latin ones, and what they look like.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухԁɡһαβεικνορτυχı", "abeijkmhopcstyxdghabeiknoptuxi", strict=True))
# Digits and signs written for letters.
STAND_INS = dict(zip("013457@$", "oieastas", strict=True))


class _Folding(dict):
    """Maps a code point to its plain letter, or to a space; filled on demand."""

    def __missing__(self, code: int) -> str:
        letter = chr(code).lower()[:1]
        letter = STAND_INS.get(letter) or LOOK_ALIKES.get(letter) or unicodedata.normalize("NFKD", letter)[:1]
        if unicodedata.category(chr(code)).startswith("M"):
            folded = ""  # a combining accent
        else:
            folded = letter if letter.isalpha() else " "
        self[code] = folded
        return folded


def folded(text: str | None, folding: dict | None = None) -> str:
    """The folded words, each between single spaces."""
    words = (text or "").translate(_Folding() if folding is None else folding).split()
    return f" {' '.join(words)} "


@dataclass
class Lexicon:
    """Terms (starts of folded words) with weights, exception phrases, and the curve.

    A score is ``1 / (1 + exp(-(bias + slope * strength)))`` where the
    strength is ``log(1 + 1000 * weights / (words + 10))``.
    """
    terms: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    bias: float = -4.0
    slope: float = 1.5

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            machine.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:  # a phrase may end where a term does, so it also takes the blank
            machine.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(machine):
            machine.make_automaton()
        return machine


def strength(line: str, machine: ahocorasick.Automaton) -> float:
    """Weights of the terms outside exception phrases, by length of the folded text."""
    if not len(machine):
        return 0.0
    found = [(end - size + 1, end, weight) for end, (size, weight) in machine.iter(line)]
    excused = [(start, end) for start, end, weight in found if weight is None]
    total = sum(weight for start, end, weight in found if weight is not None
                and not any(low <= start and end <= high for low, high in excused))
    return math.log1p(1000 * total / (line.count(" ") + 9)) if total else 0.0


def _counted(texts: DataFrame, count) -> dict[str, tuple[int, int]]:
    """Documents per term as (clean, toxic), with ``count`` naming a document's terms."""
    def run(batches):
        folding = _Folding()
        for batch in portions(batches, 5000):
            totals = Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                totals.update((term, toxic) for term in count(folded(text.as_py(), folding).split()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([term for term, _ in totals], pa.string()),
                 pa.array([n * (1 - toxic) for (_, toxic), n in totals.items()], pa.int64()),
                 pa.array([n * toxic for (_, toxic), n in totals.items()], pa.int64())],
                names=["term", "clean", "toxic"])
    return (map_texts(texts, run, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _weight(clean: int, toxic: int, of_clean: int, of_toxic: int) -> float:
    """Log odds of a term between toxic and clean documents."""
    return math.log((toxic + 0.5) / (of_toxic + 1)) - math.log((clean + 0.5) / (of_clean + 1))


def _surprise(clean: int, toxic: int, share: float) -> float:
    """How unlikely a term's toxic share is by chance: a bound on the log of one over that probability."""
    own = toxic / (clean + toxic)
    if own <= share:
        return 0.0
    return (clean + toxic) * (own * math.log(own / share) + (1 - own) * math.log(max(1 - own, 1e-300) / (1 - share)))


def learned_lexicon(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "toxic",
                    train_rows: int = TRAIN_ROWS, given: Iterable[str] = INSULTS) -> Lexicon:
    """Learn a lexicon from labelled documents (label 1: toxic, 0: clean).

    At most ``train_rows`` labelled documents are used, chosen by a hash of
    their id.  Three quarters of them give terms and exceptions, the others
    the curve.  Other labels and documents without a label are ignored.
    ``given`` terms are listed from the start, and labels change their
    weights; without documents of both labels they are all there is.

    Exceptions are words that begin like a term, and pairs of words with one
    in them, that clean documents have as often as toxic ones.
    """
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_toxic"))
              .where("_id is not null and _toxic in (0, 1)").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(train_rows))
    # copies of a text would lend weight to its accidental words
    sample = (docs.join(F.broadcast(chosen), F.col(id_column) == F.col("_id"))
              .select(F.col(text_column).alias("text"), F.col("_toxic").alias("toxic"),
                      (F.pmod(F.xxhash64("_id", F.lit("curve")), F.lit(4)) == 0).alias("curve"))
              .withColumn("_content", F.xxhash64("text")).dropDuplicates(["_content"]).drop("_content").persist())
    try:
        return _fit(sample, sorted(set(given)))
    finally:
        sample.unpersist()


def _starts(words: list[str]) -> set[str]:
    return {word[:size] for word in set(words) for size in range(SHORTEST, min(LONGEST, len(word)) + 1)}


def _with_neighbours(words: list[str], heads: tuple[str, ...]) -> set[str]:
    """The words that begin with one of ``heads``, alone and with the word on either side."""
    found = set()
    for place, word in enumerate(words):
        if word.startswith(heads):
            found.update((word, " ".join(words[max(0, place - 1):place + 1]), " ".join(words[place:place + 2])))
    return found


def _fit(sample: DataFrame, given: list[str]) -> Lexicon:
    sizes = {(row.curve, row.toxic): row["count"] for row in sample.groupBy("curve", "toxic").count().collect()}
    clean, toxic = sizes.get((False, 0), 0), sizes.get((False, 1), 0)
    if not clean or not toxic:
        return Lexicon(dict.fromkeys(given, GIVEN_WEIGHT))
    base, share = sample.where("not curve"), toxic / (clean + toxic)

    # A term must be surprising even if no clean document had it.
    in_toxic = _counted(base.where("toxic = 1"), _starts).select("term", "toxic").collect()
    needed = math.log(max(1, len(in_toxic)) / ACCIDENTS)
    common = {row.term for row in in_toxic if _surprise(0, row.toxic, share) >= needed} | set(given)
    listed = base.sparkSession.sparkContext.broadcast(common)
    counts = {row.term: (row.clean, row.toxic)
              for row in _counted(base, lambda words: _starts(words) & listed.value).collect()}
    terms: dict[str, float] = {}
    for term in given:
        often = sum(counts.get(term, (0, 0)))
        own = _weight(*counts[term], clean, toxic) if often else 0.0
        terms[term] = (GIVEN_WEIGHT * _GIVEN_TEXTS + own * often) / (_GIVEN_TEXTS + often)
    weights = {term: _weight(*found, clean, toxic) for term, found in counts.items()}
    for term in sorted(counts, key=lambda t: (-counts[t][1] * weights[t], -len(t), t)):
        if weights[term] >= 1.5 and _surprise(*counts[term], share) >= needed and not any(
                term.startswith(other) or other.startswith(term) for other in terms):
            terms[term] = weights[term]
    terms = {term: weight for term, weight in terms.items() if weight > 0}
    heads = tuple(terms)
    phrases = _counted(base, lambda words: _with_neighbours(words, heads))
    exceptions = sorted(row.term for row in phrases.where("clean >= 3").collect()
                        if _weight(row.clean, row.toxic, clean, toxic) <= 0.5) if heads else []
    lexicon = Lexicon(terms, exceptions)
    rows = [(row.strength, row.carried) for row in
            _strengths(sample.where("curve"), lexicon, F.col("toxic")).collect()]
    lexicon.bias, lexicon.slope = _curve(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))
    return lexicon


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` by Newton steps with a small penalty."""
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.array([-3.0, 1.0])
    prior, strength_ = beta.copy(), 0.1
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (y - p) - strength_ * (beta - prior)
        curvature = (design * (p * (1 - p))[:, None]).T @ design + strength_ * np.eye(2)
        beta = beta + np.linalg.solve(curvature, slope)
    return float(beta[0]), float(beta[1])


def _strengths(docs: DataFrame, lexicon: Lexicon, carried: F.Column, text_column: str = "text") -> DataFrame:
    """The strength of each text, beside a column that is passed on."""
    texts = docs.select(carried.alias("carried"), F.col(text_column).alias("text"))

    def run(batches):
        machine, folding = lexicon.automaton(), _Folding()
        for batch in portions(batches):
            found = [strength(folded(text.as_py(), folding), machine) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["carried"], pa.array(found, pa.float64())],
                                             names=["carried", "strength"])
    return map_texts(texts, run, StructType([texts.schema["carried"], StructField("strength", DoubleType())]))


def _score(lexicon: Lexicon) -> F.Column:
    return 1 / (1 + F.exp(-(F.lit(lexicon.bias) + lexicon.slope * F.col("strength"))))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row.

    ``predicted`` is 1 for scores of 0.5 or more.  A null or empty text has
    no terms and gets the lowest score.
    """
    return (_strengths(docs, lexicon, F.col(id_column), text_column).withColumn("score", _score(lexicon))
            .select(F.col("carried").alias("doc_id"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with scores under 0.5, with their columns as they are."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    return _strengths(docs, lexicon, row, text_column).where(_score(lexicon) < 0.5).select("carried.*")
