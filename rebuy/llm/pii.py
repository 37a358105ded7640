"""Personal data in documents, found by labelers that vote and learn how far to trust each other.

Strict patterns find e-mail addresses, IP addresses, payment cards (with a valid check
digit) and international phone numbers; these always count. Looser patterns propose
names, bank accounts and other numbers. Three labelers look at every span: a shape
test, a gazetteer of codes and names, and cue words in front of it. Nobody has labelled
the corpus, so expectation-maximisation estimates from their agreement how often each
labeler is right, and a logistic classifier trained on the resulting probabilities
decides on the proposed spans.

The corpus is summed up as counts per combination of kind and votes; only those counts
(at most ``len(KINDS) * 8`` rows) reach the driver. Texts are read once, whole, and never
shuffled. Null texts are empty; repeated ids keep a row each; a corpus without proposed
spans trains nothing and returns the strict ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.columns import named
from rebuy.llm.spans import listing, matches
from rebuy.operators.relational import materialize

# Possessive runs and the tests of what stands before keep every search linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = ("email", "ip", "card", "phone")
#: Proposed kinds: bank accounts, other grouped numbers, and titled names.
LOOSE = {
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "number": r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,4}(?![0-9.-])",
    "name": r"(?<![\p{L}])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Madame|Monsieur|Señora?|Sra?)\.?\x20\p{Lu}\p{L}+(?:\x20\p{Lu}\p{L}+)?",
}
KINDS = (*BASE, *LOOSE)
LABELERS = ("shape", "gazetteer", "cue")

SHAPES = (r"^(?:[^@]+@[^@]+\.[A-Za-z]{2,}|(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|\+[0-9].*"
          r"|[A-Z]{2}[0-9]{2}.{11,}|\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}|0[0-9]+[ ./-].*|.*\p{Lu}\p{L}+ \p{Lu}\p{L}+)$")
#: Common top-level domains, private address ranges, card issuers, calling codes, account countries and given names.
GAZETTEER = (r"(?:\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$|^(?:10|127|172|192)\.|^(?:4|5[1-5]|3[47]|6011)[0-9 -]+$"
             r"|^\+(?:1|33|34|44|49)|^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PT)[0-9]{2}"
             r"|\b(?:Anna|Carlos|David|Hans|Jean|John|José|Juan|Maria|María|Marie|Mary|Michael|Paul|Peter|Pierre|Thomas)\b)")
CUES = (r"(?i)(?:e-?mail|mail|contact|kontakt|contacto|phone|tel|téléphone|teléfono|telefon|call|fax|mobile|handy|ssn|iban|account"
        r"|konto|compte|cuenta|card|karte|carte|tarjeta|visa|ip|address|adresse|dirección|name|nom|nombre|dear|an)[^\p{L}]{0,6}$")
#: Code points in front of a span that may hold a cue.
CUE_REACH = 24


def digits(value: Column) -> Column:
    """Only the digits of a value."""
    return F.regexp_replace(value, "[^0-9]", "")


def check_digit_holds(value: Column) -> Column:
    """Luhn's test: from the right, every second digit is doubled, and the digit sum ends in 0."""
    reverse = F.reverse(digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substr(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Spans of the four strict kinds."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    size = lambda s: F.length(digits(s["value"]))
    return {
        "email": matches(text, EMAIL, before=CUE_REACH),
        "ip": F.filter(matches(text, IP, before=CUE_REACH), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": F.filter(matches(text, CARD, before=CUE_REACH), lambda s: F.when(size(s).between(12, 19), check_digit_holds(s["value"])).otherwise(False)),
        "phone": F.filter(matches(text, PHONE, before=CUE_REACH), lambda s: size(s).between(9, 15)),
    }


def voted_spans(text: Column) -> Column:
    """All spans of a text as (start, kind, end, shape, gazetteer, cue)."""
    def vote(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            s["value"].rlike(SHAPES).alias("shape"), s["value"].rlike(GAZETTEER).alias("gazetteer"),
            s["before"].rlike(CUES).alias("cue")))

    found = strict_spans(text) | {kind: matches(text, pattern, before=CUE_REACH) for kind, pattern in LOOSE.items()}
    return F.concat(*[vote(spans, kind) for kind, spans in found.items()])


@dataclass(frozen=True)
class SpanModel:
    """Chance that a span is personal data: a logistic function of its kind and votes."""

    kinds: dict[str, float]
    votes: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Strict spans, and others that are more likely than not."""
        total = F.lit(0.0)
        for kind, weight in self.kinds.items():
            total = total + F.when(span["kind"] == kind, weight).otherwise(0.0)
        for name, weight in self.votes.items():
            total = total + F.when(span[name], weight).otherwise(0.0)
        return span["kind"].isin(*BASE) | (total > 0)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations: the chance that each is personal
    data, and each labeler's rate of yes for (other, personal) spans."""
    chance = (votes.sum(axis=1) + 0.5) / (votes.shape[1] + 1)
    for _ in range(rounds):
        both = np.stack([counts * (1 - chance), counts * chance])
        prior = (both.sum(axis=1) + 1) / (counts.sum() + 2)
        yes = (both @ votes + 1) / (both.sum(axis=1, keepdims=True) + 2)
        log = np.log(prior)[:, None] + np.log(yes) @ votes.T + np.log(1 - yes) @ (1 - votes).T
        chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance, yes


def fit_span_model(profile: list[tuple]) -> SpanModel:
    """Train on (kind, shape, gazetteer, cue, count) rows."""
    if not profile:
        return SpanModel({}, {})
    votes = np.array([[float(v) for v in row[1:4]] for row in profile])
    counts = np.array([float(row[4]) for row in profile])
    chance, _ = reliabilities(votes, counts)
    kinds = sorted({row[0] for row in profile})
    x = np.hstack([[[float(row[0] == k) for k in kinds] for row in profile], votes])
    weight, w = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (chance - p)) - 1e-3 * w
        w = w + np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(len(w)), slope)
    return SpanModel(dict(zip(kinds, w[:len(kinds)].tolist(), strict=True)),
                     dict(zip(LABELERS, w[len(kinds):].tolist(), strict=True)))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and the accepted ``spans`` (start, kind, end and votes)."""
    rows = docs.select(named(doc_id).alias("doc_id"), F.coalesce(named(text), F.lit("")).alias("text"))
    found = materialize(rows.select("doc_id", voted_spans(F.col("text")).alias("spans")))
    profile = (found.select(F.explode("spans").alias("s")).groupBy("s.kind", *[f"s.{v}" for v in LABELERS])
                    .agg(F.count(F.lit(1)).alias("n")))
    model = fit_span_model([tuple(r) for r in profile.collect()])
    return found.select("doc_id", F.filter("spans", model.accepts).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the strict spans, and all spans as text."""
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return find_personal_data(docs).select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in BASE], F.sha2(listing(base, KINDS), 256).alias("base_sha256"),
        listing(F.col("spans"), KINDS).alias("spans"), *[of_kind(k).alias(f"n_{k}") for k in LOOSE])
