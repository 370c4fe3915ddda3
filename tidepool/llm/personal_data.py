"""Find and mask personal data, with weak supervision instead of labelled spans.

Four kinds of spans are certain from their form: e-mail addresses, IPv4
addresses, payment card numbers and international phone numbers.  Further
candidates, such as credentials and phone numbers without a country code,
look alike in harmless text.  Several labelers vote on every candidate: its
format, a list of known beginnings, its mix of characters, and the words and
signs around it.  Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is and how likely each pattern marks
personal data.  With those likelihoods as soft labels, a naive Bayes
classifier is trained on features of the span itself; it decides about the
further candidates.

Everything that touches text is built from Spark's own functions.  The
driver sees only counts per vote pattern and feature value, whose number the
definitions below bound.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.expressions import bound

KINDS = ["email", "ip", "card", "phone", "secret"]

# Forms of the certain kinds.  Possessive repeats and the looks back keep the
# time linear on long runs of digits or letters.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Forms of further candidates, decided by the classifier.
MAYBE = {
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
}
# What a text must contain before its spans of a kind are looked for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]",
         "maybe phone": r"[0-9][\x20.-][0-9]{3}[.-][0-9]{4}|\)[\x20.-][0-9]{3}[.-]", "maybe secret": "[0-9]"}

KNOWN_BEGINNINGS = r"^(?:AKIA|ASIA|ghp_|gho_|glpat-|xox[abp]-|sk_live_|sk_test_|eyJ)"
CUES = r"(?:password|passwd|pwd|token|secret|key|credential|phone|call|tel|mobile|fax|contact)\W{0,4}$"
HARMLESS = r"(?:version|isbn|issn|doi|commit|sha1|sha256|md5|page|article|section)\W{0,4}$"
LABELERS = ["format", "beginning", "mixture", "words", "signs"]
FEATURES = ["kind", "length", "digits", "letters"]
_SPAN = "array<struct<kind:string,start:int,end:int,found:string>>"


def _found(text: Column, kind: str, form: str, hint: str) -> Column:
    """All matches of a form with their code point offsets.

    The gaps between matches and the matches themselves alternate, so their
    lengths add up to the offsets.
    """
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("found"),
                         F.split(text, form, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPAN})").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        pair["found"].alias("found"))
        return F.when(pair["found"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    return (F.when(text.rlike(hint), F.aggregate(pairs, start, step, lambda state: state["spans"]))
            .otherwise(F.expr(f"cast(array() as {_SPAN})")))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    ordered = F.split(F.reverse(digits), "")
    values = F.transform(F.filter(ordered, lambda d: d != ""), lambda d, place: F.when(
        place % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _holds(span: Column) -> Column:
    """Whether a match is valid: address parts, card check digit, number of digits."""
    found = span["found"]
    digits = F.regexp_replace(found, "[^0-9]", "")
    parts = F.transform(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    small = F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    return (F.when(span["kind"] == "ip", small)
            .when(span["kind"] == "card", F.length(digits).between(16, 19) & _luhn(digits))
            .when(span["kind"] == "phone", F.length(digits).between(8, 15)).otherwise(True))


def certain_spans(text: Column) -> Column:
    """Spans that are personal data by their form, ordered by kind and start."""
    return F.concat(*(F.filter(_found(text, kind, form, HINTS[kind]), _holds) for kind, form in FORMS.items()))


def _further(text: Column, certain: Column) -> Column:
    """Candidates that overlap no certain span, with votes and features."""
    spans = F.concat(*(_found(text, kind, form, HINTS[f"maybe {kind}"]) for kind, form in MAYBE.items()))
    free = F.filter(spans, lambda span: ~F.exists(
        certain, lambda sure: (sure["start"] < span["end"]) & (span["start"] < sure["end"])))
    return F.transform(free, lambda span: _judged(text, span))


def _judged(text: Column, span: Column) -> Column:
    """A span with a vote (1 yes, -1 no, 0 none) of every labeler and its features."""
    found = span["found"]
    before = F.lower(F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24))))
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    letters = F.length(F.regexp_replace(found, "[^A-Za-z]", ""))
    size = F.length(found)

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    votes = {
        "format": vote(found.rlike(r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z0-9]{20}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}-[0-9]{4})$")
                       & ((letters > 0) | (span["kind"] == "phone")), found.rlike(r"[+/_=-]{2}|^[0-9]+$")),
        "beginning": vote(found.rlike(KNOWN_BEGINNINGS), F.lit(False)),
        "mixture": vote((digits >= 4) & ((letters >= 4) | (span["kind"] == "phone")), (letters == 0) | (digits < 2)),
        "words": vote(before.rlike(CUES), before.rlike(HARMLESS)),
        "signs": vote(before.rlike("[=:]\\s*[\"']?$"), before.rlike("[/.#-]$")),
    }
    features = {"length": F.least(F.floor(size / 8), F.lit(6)), "digits": F.floor(4 * digits / size),
                "letters": F.floor(4 * letters / size)}
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    *(value.cast("int").alias(name) for name, value in {**votes, **features}.items()))


@dataclass
class SpanModel:
    """Labeler reliabilities and the classifier's log odds by feature value."""
    reliability: dict[str, dict[int, float]]
    prior: float
    odds: dict[tuple[str, str], float]

    def accepts(self, span: Column) -> Column:
        """Whether the classifier takes a candidate for personal data."""
        total = F.lit(self.prior)
        for name in FEATURES:
            value = span[name].cast("string")
            known = F.lit(0.0)
            for (feature, at), weight in sorted(self.odds.items()):
                if feature == name:
                    known = F.when(value == at, weight).otherwise(known)
            total = total + known
        return total > 0


def fitted(patterns: dict[tuple, int], rounds: int = 50) -> SpanModel:
    """Expectation-maximisation over vote patterns, then the classifier.

    ``patterns`` counts candidates by their votes and features, in the order
    of ``LABELERS`` and ``FEATURES``.  Without candidates the model accepts
    nothing.
    """
    votes = {key: key[:len(LABELERS)] for key in patterns}
    # to begin with, a pattern is as likely as its votes are positive
    belief = {key: 1 / (1 + math.exp(-1.5 * sum(vote))) if any(vote) else 0.2 for key, vote in votes.items()}
    rate, tables = 0.5, []
    for _ in range(rounds):
        yes = sum(n * belief[key] for key, n in patterns.items())
        total = sum(patterns.values())
        rate = (yes + 1) / (total + 2)
        tables = []
        for place in range(len(LABELERS)):
            counts = {(vote, side): 1.0 for vote in (-1, 0, 1) for side in (0, 1)}
            counts[1, 1] += 2  # labelers are taken to be right more often than not
            counts[-1, 0] += 2
            for key, n in patterns.items():
                counts[key[place], 1] += n * belief[key]
                counts[key[place], 0] += n * (1 - belief[key])
            sums = [sum(counts[vote, side] for vote in (-1, 0, 1)) for side in (0, 1)]
            tables.append({vote: math.log(counts[vote, 1] / sums[1]) - math.log(counts[vote, 0] / sums[0])
                           for vote in (-1, 0, 1)})
        for key in patterns:
            odds = math.log(rate / (1 - rate)) + sum(table[key[i]] for i, table in enumerate(tables))
            belief[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    sides = defaultdict(lambda: [1.0, 1.0])
    for key, n in patterns.items():
        for name, value in zip(FEATURES, key[len(LABELERS):]):
            sides[name, str(value)][1] += n * belief[key]
            sides[name, str(value)][0] += n * (1 - belief[key])
    yes = sum(n * belief[key] for key, n in patterns.items()) + 1
    no = sum(n * (1 - belief[key]) for key, n in patterns.items()) + 1
    return SpanModel(dict(zip(LABELERS, tables)), math.log(yes / no) if patterns else -1.0,
                     {key: math.log(b / yes) - math.log(a / no) for key, (a, b) in sides.items()})


def learned_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Estimate reliabilities and train the classifier on all candidates of ``docs``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = docs.select(F.explode(bound(certain_spans(text), lambda sure: _further(text, sure))).alias("span"))
    counts = spans.groupBy(*(F.col(f"span.{name}").alias(name) for name in LABELERS + FEATURES)).count()
    return fitted({tuple(row)[:-1]: row["count"] for row in counts.collect()})


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Certain spans and accepted candidates as two arrays, ``certain`` and ``further``."""
    text = F.coalesce(text, F.lit(""))
    plain = "array<struct<kind:string,start:int,end:int>>"
    return bound(certain_spans(text), lambda sure: F.struct(
        F.transform(sure, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                             s["end"].alias("end"))).cast(plain).alias("certain"),
        F.transform(F.filter(_further(text, sure), model.accepts),
                    lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                       s["end"].alias("end"))).cast(plain).alias("further")))


def with_personal_spans(docs: DataFrame, text_column: str = "text", name: str = "personal",
                        model: SpanModel | None = None) -> DataFrame:
    """Add the struct ``name`` of :func:`personal_spans` to every row.

    Offsets count code points and ends are exclusive.  A null or empty text
    has no spans.  Without a ``model`` one is learned from ``docs``.
    """
    model = model or learned_model(docs, text_column)
    return docs.withColumn(name, personal_spans(F.col(text_column), model))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets.

    Where spans overlap, they are replaced as one, named by the first.
    """
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .otherwise(b["end"] - a["end"]))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return (F.when(span["start"] >= state["at"],
                       F.struct(span["end"].alias("at"),
                                F.concat(state["parts"], F.array(gap, mark)).alias("parts")))
                .otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))))

    whole = F.aggregate(ordered, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, ordered by kind and start, joined by commas."""
    order = F.array_sort(spans, lambda a, b: F.when(a["kind"] == b["kind"], a["start"] - b["start"])
                         .otherwise((_rank(a["kind"]) - _rank(b["kind"])).cast("int")))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)
