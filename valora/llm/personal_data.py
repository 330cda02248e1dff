"""Finding personal data and secrets in texts.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Everything else is judged by weak supervision: secrets, identity numbers, names
and places.  For each of these, several labelers (patterns, lists of names and
places, the words before it) vote or abstain, expectation-maximisation estimates
how reliable each one is from how they agree over the whole corpus, and the
resulting probabilities train a classifier of spans, which has the last word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import text_or_empty
from valora.llm.gazetteer import FAMILY_NAMES, GIVEN_NAMES, PLACES
from valora.sources.tables import read_table

FIXED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FIXED_KINDS, "secret", "identity", "name", "place")
Span = tuple[str, int, int]
# Start, end, value and left context in lower case.
Candidate = tuple[int, int, str, str]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# A key or token is a run of letters, digits and a few signs that holds a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+")
# Words that announce a secret, and words that announce a harmless number.
SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key", "private_key", "credential")
NUMBER_WORDS = ("version", "license", "section", "chapter", "page", "figure", "table", "no.", "gpl", "cc")
KEY_FORM = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{20,}|sk[-_][A-Za-z0-9_-]{16,}")
HEX_FORM = re.compile(r"(?:[0-9a-f]{16,}|[0-9A-F]{16,})")

# A value given to a password or the like, with or without digits.
PASSWORD_WORDS = ("password", "passwd", "pwd", "passphrase", "passwort", "mot de passe", "contraseña")
ASSIGNED_WORDS = (*PASSWORD_WORDS, *SECRET_WORDS[3:])
ASSIGNED = re.compile(
    rf"(?:{'|'.join(ASSIGNED_WORDS)})[\"']?[ \t]{{0,4}}(?:[=:]|is\b)[ \t]{{0,4}}"
    r"(?:\"([^\"\n]{4,}+)\"|'([^'\n]{4,}+)'|[\"']?([^\s\"'<>]{4,}+))", re.IGNORECASE)
PLACEHOLDER = re.compile(r"(?:none|null|true|false|string|required|optional|incorrect|wrong|invalid|missing|hidden|x+|\*+|\.+)|[<${%\[].*|your.*|.*[(\[].*", re.IGNORECASE)

# An identity number is a run of digits in groups, perhaps with letters.
IDENTITY = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{0,3}[0-9](?:[A-Za-z0-9]|[ .-][0-9]|-[A-Z])*+")
IDENTITY_WORDS = re.compile(
    r"\b(?:ssn|social security|national insurance|passport|passeport|pasaporte|reisepass|identity|national id|id (?:card|number|no)"
    r"|tax id|steuer-?id|personalausweis|ausweis|sozialversicherung|sécurité sociale|dni|nif|driver'?s licen[cs]e|führerschein)")
SOCIAL_SECURITY = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
DATE = re.compile(r"(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2}")

# Capitalised words in a row; a single letter may have a full stop.
CAPITALISED = r"[A-ZÀ-ÖØ-Þ](?:[^\W\d_]|['’-](?=[^\W\d_]))*+"
PROPER = re.compile(rf"(?<!\w){CAPITALISED}(?:(?:(?<=\b[A-Z])\.)? {CAPITALISED})*+")
NAME_BEFORE = re.compile(
    r"(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|mme|señor|señora)\.?|\bname is|\bname:|\bcall me|\bich heiße|\bje m'appelle|\bme llamo) $")
PLACE_BEFORE = re.compile(r"\b(?:(?:live|lives|lived|living|born|resident|residing) in|wohnt in|wohnhaft in|geboren in|habite à|née? à|vive en|nacid[oa] en) $")
TITLES = frozenset("mr mrs ms dr prof herr frau monsieur madame mme señor señora".split())
# Last words of what NAME_BEFORE and PLACE_BEFORE look for.
CUES = frozenset([*TITLES, *(f"{title}." for title in TITLES), *"is name: me heiße m'appelle llamo in à en".split()])
LISTED = GIVEN_NAMES | FAMILY_NAMES | TITLES | {place.split(" ")[0] for place in PLACES}
# Capitalised words that end what is neither a person nor a place.
OTHER_WORDS = frozenset("""
street avenue road university college institute inc ltd llc gmbh foundation license prize award
january february march april may june july august september october november december
""".split())


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Address by address from each @ sign, so that a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def at_most_255(digits: str) -> bool:
    value = digits.lstrip("0")  # int() refuses very long runs of zeros
    return len(value) < 4 and int(value or "0") < 256


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then place; matches that fail their check are dropped."""
    spans = list(emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(at_most_255(part) for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = "".join(DIGIT.findall(m[0]))
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _mixed(value: str) -> bool:
    return bool(re.search("[A-Za-z]", value)) and len(DIGIT.findall(value)) >= 3


# Votes on keys and tokens.
LABELERS = {
    "key_form": lambda value, before: 1 if KEY_FORM.fullmatch(value) else None,
    "hex_form": lambda value, before: 1 if HEX_FORM.fullmatch(value) and _mixed(value) else None,
    "secret_word": lambda value, before: 1 if any(w in before for w in SECRET_WORDS) else None,
    "number_word": lambda value, before: 0 if any(w in before for w in NUMBER_WORDS) else None,
    "length": lambda value, before: 0 if len(value) < 8 else 1 if len(value) >= 16 and _mixed(value) else None,
    "plain_number": lambda value, before: 0 if not _mixed(value) else None,
}


def features(value: str, before: str) -> list[str]:
    """Few and coarse, so that their counts stay small however large the corpus is."""
    digits = len(DIGIT.findall(value))
    return [
        f"length {min(len(value) // 4, 12)}",
        f"digits {10 * digits // len(value)}",
        f"letters {'A' if re.search('[A-Z]', value) else ''}{'a' if re.search('[a-z]', value) else ''}",
        f"hex {bool(HEX_FORM.fullmatch(value))}",
        f"after {next((c for c in reversed(before) if c != ' '), '')[:1] if before[-1:] in ('=', ':', ' ', chr(34), chr(39)) and before.rstrip(' ')[-1:] in ('=', ':', chr(34), chr(39)) else 'text'}",
    ]


def looks(value: str, before: str) -> list[str]:
    """What a span and its surroundings look like; as coarse as ``features``, for spans of any kind."""
    near = before.rstrip(" ")
    word = re.search(r"([^\W\d_]+)\W*$", before)
    return [
        f"size {min(len(value).bit_length(), 8)} {min(value.count(' '), 4)}",
        f"digits {10 * len(DIGIT.findall(value)) // len(value)}",
        f"case {value[:1].isupper()} {value.islower()} {value.isupper()}",
        f"after {near[-1:] if near[-1:] in ('=', ':', '.', ',', '(', chr(34), chr(39)) else 'text' if near else 'nothing'}",
        f"word {word[1] if word and word[1] in CUES else 'other'}",
    ]


def free(found: Iterator[tuple[int, int]], text: str, taken: list[Span], left: int = 24) -> Iterator[Candidate]:
    """Those of the ``found`` places, in order, that do not touch the ``taken`` spans, with ``left`` characters before them."""
    busy = sorted((start, end) for _, start, end in taken)
    at = 0
    for start, end in found:
        while at < len(busy) and busy[at][1] <= start:
            at += 1
        if all(b[0] >= end or b[1] <= start for b in busy[at : at + 8]):
            yield start, end, text[start:end], text[max(0, start - left) : start].lower()


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    low = text.lower()
    if not any(word in low for word in ASSIGNED_WORDS):
        return
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;:)"))
        if end > start and not PLACEHOLDER.fullmatch(text, start, end):
            yield start, end


def after_password(before: str) -> bool:
    return any(word in before for word in PASSWORD_WORDS)


def plain(word: str) -> str:
    return word.lower().removesuffix("'s").removesuffix("’s")


def proper_names(text: str) -> Iterator[tuple[int, int]]:
    """Names and places of the lists with the capitalised words that belong to them, and other capitalised words after a cue."""

    def after_cue(start: int) -> bool:
        before = text[max(0, start - 12) : start].lower().split()
        return bool(before) and before[-1] in CUES

    for m in PROPER.finditer(text):
        words = m[0].split(" ")
        low = [plain(word) for word in words]
        if LISTED.isdisjoint(low):
            if after_cue(m.start()):
                yield m.span()
            continue
        starts = [m.start()]
        for word in words:
            starts.append(starts[-1] + len(word) + 1)
        at = idle = 0
        while at <= len(words):
            size = 0
            if at < len(words) and low[at] not in TITLES:
                size = next((n for n in (3, 2, 1) if at + n <= len(words) and " ".join(low[at : at + n]) in PLACES), 0)
                if not size and low[at] in GIVEN_NAMES:
                    size = 1
                    while at + size < len(words) and (low[at + size] in GIVEN_NAMES or len(low[at + size].rstrip(".")) == 1):
                        size += 1
                    size += at + size < len(words)
                    while at + size < len(words) and low[at + size] in FAMILY_NAMES:
                        size += 1
                elif not size and low[at] in FAMILY_NAMES:
                    size = 1
            if size or at == len(words) or low[at] in TITLES:
                if idle < at and after_cue(starts[idle]):
                    yield starts[idle], starts[at] - 1
                if size:
                    yield starts[at], starts[at + size] - 1
                idle = at + (size or 1)
            at += size or 1


Labeler = Callable[[str, str], int | None]


@dataclass(frozen=True)
class Judge:
    """Finds candidates of one kind.  Each labeler sees a candidate and what stands before it: 1 private, 0 harmless, None abstains."""

    kind: str
    places: Callable[[str], Iterator[tuple[int, int]]]
    labelers: dict[str, Labeler]
    # What the classifier sees of a span; without features of its own, the votes and how it looks.
    features: Callable[[str, str], list[str]] | None = None
    left: int = 24

    def votes(self, value: str, before: str) -> str:
        return "".join("-" if (v := labeler(value, before)) is None else str(v) for labeler in self.labelers.values())

    def seen(self, value: str, before: str) -> list[str]:
        return self.features(value, before) if self.features else [self.votes(value, before), *looks(value, before)]


JUDGES = {
    "key": Judge("secret", lambda text: (m.span() for m in CANDIDATE.finditer(text)), LABELERS, features),
    "password": Judge("secret", assigned_values, {
        "password_word": lambda value, before: 1 if after_password(before) else None,
        "key_word": lambda value, before: None if after_password(before) else 0 if value.isalnum() and not _mixed(value) else 1,
        "sentence": lambda value, before: 0 if before.endswith("is ") and value.isalpha() and value.islower() else None,
        "spaces": lambda value, before: 0 if value.count(" ") > 5 else None,
    }),
    "identity": Judge("identity", lambda text: (m.span() for m in IDENTITY.finditer(text)), {
        "identity_word": lambda value, before: 1 if len(DIGIT.findall(value)) >= 6 and not DATE.fullmatch(value) and IDENTITY_WORDS.search(before) else None,
        "social_security": lambda value, before: 1 if SOCIAL_SECURITY.fullmatch(value) else None,
        "short": lambda value, before: 0 if len(DIGIT.findall(value)) < 6 else None,
        "date": lambda value, before: 0 if DATE.fullmatch(value) else None,
    }, left=40),
    "name": Judge("name", proper_names, {
        "given_name": lambda value, before: 1 if plain(value.split(" ", 1)[0]) in GIVEN_NAMES else None,
        "family_name": lambda value, before: 1 if plain(value.rsplit(" ", 1)[-1]) in FAMILY_NAMES else None,
        "name_before": lambda value, before: 1 if NAME_BEFORE.search(before) else None,
        "place": lambda value, before: 0 if plain(value) in PLACES else None,
        "other_word": lambda value, before: 0 if plain(value.rsplit(" ", 1)[-1]) in OTHER_WORDS else None,
    }),
    "place": Judge("place", proper_names, {
        "place": lambda value, before: 1 if plain(value) in PLACES else None,
        "place_before": lambda value, before: 1 if PLACE_BEFORE.search(before) and plain(value) not in OTHER_WORDS else None,
        "other_word": lambda value, before: 0 if plain(value.rsplit(" ", 1)[-1]) in OTHER_WORDS else None,
    }),
}
Weights = dict[str, dict[str, float]]


def estimate(patterns: dict[str, float], rounds: int = 200) -> dict[str, float]:
    """Probability of being private for each pattern of votes, by expectation-maximisation.

    Every labeler has, for private and for harmless candidates, a rate of each
    answer (1, 0 or none).  Votes that all agree stand, and no vote at all means
    harmless; they anchor the rates by which disagreements are weighed.
    """
    names = sorted(patterns)
    if not names:
        return {}
    counts = np.array([patterns[p] for p in names], float)
    answers = np.array([["10-".index(v) for v in p] for p in names])
    given = np.stack([answers == a for a in range(3)], axis=2).astype(float)
    ones, zeros = given[:, :, 0].sum(axis=1), given[:, :, 1].sum(axis=1)
    disputed = (ones > 0) & (zeros > 0)
    secret = np.where(disputed, (ones + 0.1) / (ones + zeros + 0.25), ones > 0)
    # Few private candidates lean on the rates of all, so that a labeler that mostly abstains does not count against them.
    overall = np.einsum("p,pla->la", counts, given) / counts.sum() + 1e-6
    for _ in range(rounds):
        rates = [np.einsum("p,pla->la", counts * w, given) + 0.5 * overall for w in (1 - secret, secret)]
        logs = [np.log(r / r.sum(axis=1, keepdims=True)) for r in rates]
        prior = np.clip((counts * secret).sum() / counts.sum(), 1e-6, 1 - 1e-6)
        odds = np.einsum("pla,la->p", given, logs[1] - logs[0]) + math.log(prior / (1 - prior))
        fresh = np.where(disputed, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), secret)
        if np.abs(fresh - secret).max() < 1e-9:
            break
        secret = fresh
    return dict(zip(names, secret.tolist()))


def classifier(counted: dict[tuple[str, str], int]) -> dict[str, float]:
    """Weights of the features of one judge, from the counts of (votes, feature); an empty feature counts candidates."""
    by_pattern = {pattern: n for (pattern, name), n in counted.items() if not name}
    secret = estimate(by_pattern)
    totals = {side: sum(n * (p if side else 1 - p) for n, p in ((by_pattern[k], secret[k]) for k in by_pattern)) for side in (0, 1)}
    sides: dict[str, list[float]] = defaultdict(lambda: [0.5, 0.5])
    for (pattern, name), n in counted.items():
        if name:
            sides[name][1] += n * secret[pattern]
            sides[name][0] += n * (1 - secret[pattern])
    weights = {name: math.log(yes / (totals[1] + 1)) - math.log(no / (totals[0] + 1)) for name, (no, yes) in sides.items()}
    weights[""] = math.log((totals[1] + 0.5) / (totals[0] + 0.5))
    return weights


def train(docs: DataFrame) -> Weights:
    """Weights of the span classifier of each judge, from the candidates of all texts.

    Only counts of vote patterns and coarse features reach the driver.
    """

    @F.arrow_udf("array<struct<mark: string, n: bigint>>")
    def seen(texts: pa.Array) -> pa.Array:
        # The counts of a whole batch stand in its first row.
        marks: Counter[str] = Counter()
        for text in (t.as_py() for t in texts):  # one at a time, as a batch may hold much text
            fixed = fixed_spans(text)
            for key, judge in JUDGES.items():
                for _, _, value, before in free(judge.places(text), text, fixed, judge.left):
                    pattern = judge.votes(value, before)
                    marks.update(f"{key}|{pattern}|{name}" for name in ["", *judge.seen(value, before)])
        rows = [[{"mark": mark, "n": n} for mark, n in marks.items()], *[[]] * (len(texts) - 1)][: len(texts)]
        return pa.array(rows, pa.list_(pa.struct([("mark", pa.string()), ("n", pa.int64())])))

    counted: dict[str, dict[tuple[str, str], int]] = {key: {} for key in JUDGES}
    for row in docs.select(F.explode(seen(text_or_empty())).alias("seen")).groupBy("seen.mark").agg(F.sum("seen.n").alias("n")).collect():
        key, pattern, name = row["mark"].split("|", 2)
        counted[key][pattern, name] = row["n"]
    return {key: classifier(counts) for key, counts in counted.items()}


def all_spans(text: str, weights: Weights) -> list[Span]:
    """Fixed spans, then those that the classifiers take for private; none of these overlap."""
    spans = fixed_spans(text)
    judged: list[Span] = []
    for key, judge in JUDGES.items():
        known = weights[key]
        judged += [(judge.kind, start, end) for start, end, value, before in free(judge.places(text), text, spans + judged, judge.left)
                   if known[""] + sum(known.get(name, 0.0) for name in judge.seen(value, before)) > 0]
    return spans + sorted(judged, key=lambda s: (KINDS.index(s[0]), s[1]))


SPAN_ARRAY = "array<struct<kind: string, start: int, end: int>>"


def find(text: Column, weights: Weights) -> Column:
    """All spans of a text, by kind and then place; places count code points, ends are exclusive."""

    @F.arrow_udf(SPAN_ARRAY)
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(text.as_py() or "", weights)] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(text)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text``; null texts stay null, other columns as they are."""
    weights = train(docs.select(F.col(text).alias("text")))

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array((t and masked(t, all_spans(t, weights)) for t in (text.as_py() for text in texts)), pa.string(), size=len(texts))

    return docs.withColumn(text, clean(F.col(text)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, by kind and in all; a null text has none.

    Repeated rows come back repeated, and an empty table gives no rows.
    """
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", find(text_or_empty(), train(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("found", lambda s: s["kind"].isin(*FIXED_KINDS))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        F.size("found").cast("long").alias("n_spans"), *counts[4:])
