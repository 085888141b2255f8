"""Personal data in texts: strict patterns, and weakly supervised spans beside them.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.  Wider
patterns propose more spans.  Labelers vote on every proposal: one by its form, one by
a gazetteer, one by the words around it.  Expectation-maximisation over the counted
vote patterns estimates how reliable each labeler is, without any labelled text, and
its posteriors train a logistic span classifier that decides.  Finding, voting and
deciding are DataFrame expressions; the driver sees one row per kind of span, vote
pattern and features, a fixed number however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  The possessive forms and the looks behind only save time on long runs:
#: they match what the plain patterns match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider patterns, for spellings that the strict ones miss.
WIDE = {
    "email": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[\[(]?(?:@|\bat\b)[\])]?\x20?[a-z0-9-]{1,63}+"
              r"(?:(?:\.|\x20?[\[(](?:\.|dot)[\])]\x20?|\x20?\bdot\b\x20?)[a-z0-9-]{2,63}+){1,4}+"),
    "phone": r"(?<![0-9+(.-])(?:00[0-9]{1,3}[\x20.-]?|\([0-9]{2,4}\)\x20?|[0-9]{2,4}[.-])[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9.-])",
}
#: Top-level domains in common use.
DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|ch|at|nl|be|pl|pt|br|mx|ca|au|in|jp|cn|ru"
#: Area and country prefixes in common use: calling codes after 00, or an area code that may exist.
PREFIXES = r"^(?:00(?:1|33|34|39|41|43|44|49)|\(?[2-9][0-9]{2}\)?|\(?0[1-9][0-9]{0,3}\)?)"
#: Words that go with each kind of span.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|t[ée]l[ée]phone|tel[ée]fono|anruf)\b",
}
AROUND = 40
VOTERS = ("form", "gazetteer", "context")
EM_ROUNDS = 50
SPAN = "array<struct<start:int,kind:int,end:int,text:string>>"


def found_spans(text: Column, pattern: str, kind: int, hint: Column) -> Column:
    """The matches of ``pattern`` with their code point positions; only looked for where ``hint`` holds.

    The text between the matches and the matches themselves add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    both = F.arrays_zip(matches.alias("text"), between.alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.length(piece["text"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(both, lambda p: p["text"].isNotNull()), start, add, lambda state: state["spans"])
    return F.when(hint, spans).otherwise(F.array().cast(SPAN))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right is doubled."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Per kind the spans of the strict pattern that also pass its check."""
    digit = text.rlike("[0-9]")
    hints = {"email": text.contains("@"), "ip": digit & text.contains("."), "card": text.rlike(r"[0-9][\x20-]?[0-9]"),
             "phone": text.contains("+") & digit}
    count = F.length
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["text"], r"\."),
                                 lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                                 & (F.lpad(F.regexp_replace(part, "^0+", ""), 3, "0") <= "255")),
        "card": lambda s: count(_digits(s["text"])).between(12, 19) & _luhn(_digits(s["text"])),
        "phone": lambda s: count(_digits(s["text"])).between(9, 15),
    }
    return {kind: F.filter(found_spans(text, STRICT[kind], i, hints[kind]), checks[kind])
            for i, kind in enumerate(KINDS)}


def _votes(text: Column, span: Column) -> Column:
    """The labelers' votes on a proposed span, and the classifier's other features, as 0 or 1."""
    is_email = span["kind"] == KINDS.index("email")
    body, digits = span["text"], F.length(_digits(span["text"]))
    before = F.substring(text, F.greatest(span["start"] - AROUND, F.lit(0)) + 1, F.least(span["start"], F.lit(AROUND)))
    form = F.when(is_email, body.rlike(r"(?i)@|[\[(]at[\])]|[\[(]dot[\])]") & ~body.rlike(r"@.*@")).otherwise(
        digits.between(10, 13))
    known = F.when(is_email, body.rlike(rf"(?i)(?:\.|\bdot\b|[\])])\x20?(?:{DOMAINS})$")).otherwise(body.rlike(PREFIXES))
    cue = F.when(is_email, before.rlike(CUES["email"])).otherwise(before.rlike(CUES["phone"]))
    marked = body.rlike(r"[@()\[\]]|^00")
    return F.array(*[F.coalesce(v, F.lit(False)).cast("int") for v in (form, known, cue, marked)])


def annotated(docs: DataFrame) -> DataFrame:
    """``doc_id``, an array of strict spans per kind, and ``proposed``: other spans with their votes."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("_text")).select("doc_id", "_text", *[
        spans.alias(kind) for kind, spans in strict_spans(F.col("_text")).items()])
    wide = F.concat(*[found_spans(F.col("_text"), WIDE[kind], KINDS.index(kind), hint) for kind, hint in (
        ("email", F.col("_text").rlike(r"(?i)@|\bat\b")),
        ("phone", F.col("_text").rlike(r"[0-9]{3}[\x20.-][0-9]{3}")))])
    found = found.withColumn("_base", F.concat(*KINDS)).withColumn("_wide", wide)
    new = F.filter("_wide", lambda s: ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("proposed", F.transform(
        new, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                _votes(F.col("_text"), s).alias("votes")))).drop("_wide", "_text")


def estimate_reliabilities(tally: Sequence[tuple[Sequence[int], int]],
                           rounds: int = EM_ROUNDS) -> tuple[float, list[tuple[float, float]]]:
    """The share of true spans, and per labeler how often it votes for true and for false ones.

    ``tally`` counts the vote patterns.  The start assumes that labelers are right more
    often than not; a small prior keeps every estimate inside (0, 1).
    """
    voters = len(VOTERS)
    share, rates = 0.3, [(0.7, 0.2)] * voters
    for _ in range(rounds):
        true = false = 1.0
        yes = [[0.7, 0.2] for _ in range(voters)]
        for votes, n in tally:
            p = true_chance(votes, share, rates)
            true, false = true + n * p, false + n * (1 - p)
            for i in range(voters):
                yes[i][0] += n * p * votes[i]
                yes[i][1] += n * (1 - p) * votes[i]
        share, rates = true / (true + false), [(a / true, b / false) for a, b in yes]
        rates = [(min(max(a, 0.01), 0.99), min(max(b, 0.01), 0.99)) for a, b in rates]
    return share, rates


def true_chance(votes: Sequence[int], share: float, rates: Sequence[tuple[float, float]]) -> float:
    """How likely a span with these votes is true."""
    odds = math.log(share / (1 - share))
    for vote, (if_true, if_false) in zip(votes, rates):
        odds += math.log(if_true / if_false) if vote else math.log((1 - if_true) / (1 - if_false))
    return 1 / (1 + math.exp(-odds))


def train_span_classifier(tally: Sequence[tuple[Sequence[int], int]], steps: int = 500) -> list[float]:
    """Logistic weights of the votes and features, and a constant, fitted to the posteriors."""
    total = sum(n for _, n in tally)
    if not total:
        return [0.0] * (len(VOTERS) + 1) + [-1.0]
    share, rates = estimate_reliabilities(tally)
    rows = [([*votes, 1], n / total, true_chance(votes, share, rates)) for votes, n in tally]
    weights = [0.0] * len(rows[0][0])
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, part, chance in rows:
            p = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, features))))
            slope = [s + part * (p - chance) * f for s, f in zip(slope, features)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the numbers of strict spans, their digest, and all spans.

    Spans read ``kind:start:end`` in code points, by start and then by kind.  Strict
    spans always stay; a proposal stays if the trained classifier gives it half a chance or
    more.  A null text is empty; a text without spans has the digest of an empty string.
    """
    found = annotated(docs)
    counts = (found.select(F.explode("proposed").alias("s")).groupBy("s.kind", "s.votes").count().collect())
    weights = {kind: train_span_classifier([(r.votes, r["count"]) for r in counts if r.kind == KINDS.index(kind)])
               for kind in WIDE}

    def stays(span: Column) -> Column:
        def score(kind: str) -> Column:
            *each, constant = weights[kind]
            return sum((span["votes"][i] * w for i, w in enumerate(each)), F.lit(constant))

        return F.when(span["kind"] == KINDS.index("email"), score("email")).otherwise(score("phone")) >= 0

    def joined(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                     s["end"].alias("end")))

    base = bare(F.col("_base"))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.concat(base, bare(F.filter("proposed", stays)))).alias("spans"))
