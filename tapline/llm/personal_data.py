"""Personal data by rules, and by patterns learned from what the rules find.

The rules find e-mail and IP addresses, card and phone numbers.  They take
the longest match and drop it if it fails a check, so a number that stands
next to another one can escape them, and so do values written in another
form, such as a phone number without its plus.  Bootstrapping finds those:

1. Runs of neighbouring words with a digit or an @ are instances, as long as
   their digits fit a kind.  Each has two lexical patterns: its shape (digits as 0, letters as a), and
   its shape with the word before it.
2. Instances that the rules found are seeds.  Spark scores patterns and
   instances in turn: a pattern by the mean score of its distinct instances,
   an instance by its best pattern.  Instances that fail their kind's check
   count against a pattern.
3. Patterns with enough distinct seeds and a high score give their unseen
   instances as further personal data.
4. Values of other forms are found by the one or two words before them.  A
   context is strong for a kind if mostly seeds of that kind follow it.  What
   else follows it and could be of that kind (``could_be``) is personal data.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.stages import stored
from tapline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_RULES = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # No match starts within a run of digits, and saying so keeps long runs linear.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

ROUNDS = 3
LEAST_SEEDS = 3
LEAST_SCORE = 0.6
#: The score from which the words before a value decide its kind, whatever its form.
LEAST_CONTEXT_SCORE = 0.8
#: Fewest and most digits of each kind of number.
DIGITS = {"card": (13, 19), "phone": (9, 15)}
MOST_DIGITS = max(most for _, most in DIGITS.values())

_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MAILBOX = ascii_letters + digits + "._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[+(]*[0-9][\x20()./0-9-]*[0-9]")
_EDGES = ".,;:!?\"'()[]{}<>|#*$%&="

_SPANS = "array<struct<kind: int, start: int, end: int>>"
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_INSTANCE = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("shape", pa.string()), ("before", pa.string()), ("score", pa.float64())])
_VALUE = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("shape", pa.string())])
_SLOT = pa.struct([("kind", pa.int32()), ("value", pa.string()), ("contexts", pa.list_(pa.string())), ("others", pa.list_(_VALUE))])


def passes(kind: str, value: str) -> bool:
    """The check that a match of each kind has to pass."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in value.split("."))
    digits = [ord(c) - 48 for c in value if "0" <= c <= "9"]
    least, most = DIGITS[kind]
    return least <= len(digits) <= most and (kind == "phone" or (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0)


def could_be(kind: str, value: str) -> bool:
    """Whether a value of any form can be of this kind: it passes the check, or is an IPv6 address or has one @ between other characters."""
    if kind == "email":
        return value.count("@") == 1 and "@" not in (value[0], value[-1]) and " " not in value
    if kind == "ip":
        try:
            return value.count(":") > 1 and bool(ipaddress.IPv6Interface(value))
        except ValueError:
            return False
    return bool(_NUMBER.fullmatch(value)) and not _RULES["ip"].fullmatch(value) and passes(kind, value)


def _count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def _shape(value: str) -> str:
    return re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "0", value))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the matches of the e-mail rule, found from each @ to both sides: a search from the left takes
    quadratic time on long words."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = done + len(text[done:at].rstrip(_MAILBOX))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = at = host.end() if host else at + 1


def _telling_words(text: str) -> list[tuple[int, int, list[str]]]:
    """Start and end of the words with a digit or an @, and up to two whole words before each."""
    found, before = [], []
    for m in _WORD.finditer(text):
        if _TELLING.search(m[0]):
            found.append((m.start(), m.end(), before))
        before = [*before[-1:], m[0]]
    return found


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (code points, end exclusive) of what the rules find, by kind and start."""
    spans = []
    for number, kind in enumerate(KINDS):
        if kind == "email":
            spans += [(number, *span) for span in _addresses(text)]
        else:
            spans += [(number, m.start(), m.end()) for m in _RULES[kind].finditer(text) if passes(kind, m[0])]
    return spans


def instances(text: str) -> list[tuple]:
    """Every run of telling words that one kind's rule describes as a whole: kind, start, end, value, shape, word before, and
    score: 1 if the rules found it, 0 if they did not, -1 if it fails the kind's check.  Numbers with too few or too many digits for
    their kind are left out: a shape fixes the digits, so they share none with a seed."""
    words = _telling_words(text)
    if not words:
        return []
    seeds, found = set(rule_spans(text)), []
    for first, (start, _, before) in enumerate(words):
        digits = 0
        for last in range(first, len(words)):
            digits += _count_digits(text[words[last][0]:words[last][1]])
            if last > first and (digits > MOST_DIGITS or "@" in value or text[words[last - 1][1]:words[last][0]] != " "):
                break
            value = text[start:words[last][1]]
            lead = len(value) - len(value.lstrip(_EDGES))
            value = value.strip(_EDGES)
            for number, kind in enumerate(KINDS):
                least, most = DIGITS.get(kind, (0, digits))
                if value and least <= digits <= most and _RULES[kind].fullmatch(value):
                    span = (number, start + lead, start + lead + len(value))
                    found.append((*span, value, _shape(value), before[-1].lower() if before else "", 1.0 if span in seeds else 0.0 if passes(kind, value) else -1.0))
    return found


def slots(text: str) -> list[tuple]:
    """Every place where a telling word follows other words: kind (-1 if the rules found nothing there), value, contexts (the last
    word and the last two words before it) and others, the values that start there and could be of a kind."""
    words = _telling_words(text)
    if not words:
        return []
    seeds, found = sorted((s, e, k) for k, s, e in rule_spans(text)), []
    at, owners = 0, []
    for start, end, _ in words:
        while at < len(seeds) and seeds[at][1] <= start:
            at += 1
        owners.append(seeds[at] if at < len(seeds) and seeds[at][0] < end else None)
    for first, (start, end, before) in enumerate(words):
        before = [_shape(w.lower()) if _count_digits(w) else w.lower() for w in before]
        owner = owners[first]
        if not before or owner and owner[0] < start:
            continue
        contexts = [" ".join(before[k:]) for k in range(len(before))]
        if owner:
            found.append((owner[2], text[owner[0]:owner[1]], contexts, []))
            continue
        others, digits = [], 0
        for last in range(first, len(words)):
            joined = last == first or text[words[last - 1][1]:words[last][0]] == " "
            digits += _count_digits(text[words[last][0]:words[last][1]])
            if not joined or owners[last] or last > first and digits > MOST_DIGITS:
                break
            run = text[start:words[last][1]]
            value = run.strip(_EDGES)
            lead = len(run) - len(run.lstrip(_EDGES))
            if value.count(")") > value.count("(") and run[lead - 1:lead] == "(":
                value, lead = "(" + value, lead - 1
            others += [(number, start + lead, start + lead + len(value), value, _shape(value)) for number, kind in enumerate(KINDS) if value and could_be(kind, value)]
            if "@" in run:
                break
        found.append((-1, others[-1][3] if others else text[start:end], contexts, others))
    return found


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _accepted_by_shape(found: DataFrame) -> DataFrame:
    """Those of the instances ``found`` that the rules missed and that a pattern of seeds accepts."""
    patterns = F.explode(F.array(F.col("shape"), F.concat_ws(" ", "before", "shape"))).alias("pattern")
    graph = stored(found.groupBy("kind", "value", "shape", "before").agg(F.max("score").alias("known")).select("kind", "value", patterns, "known")
                   .groupBy("kind", "value", "pattern").agg(F.max("known").alias("known")), "pattern-graph")
    scored = graph.withColumn("score", F.greatest("known", F.lit(0)))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("kind", "pattern").agg(F.avg("score").alias("pattern_score"), F.sum((F.col("known") > 0).cast("int")).alias("seeds"))
        best = graph.join(patterns.where(F.col("seeds") >= LEAST_SEEDS), ["kind", "pattern"]).groupBy("kind", "value").agg(F.max("pattern_score").alias("best"))
        scored = stored(graph.join(best, ["kind", "value"], "left").withColumn(
            "score", F.when(F.col("known") > 0, 1.0).when(F.col("known") < 0, 0.0).otherwise(F.coalesce("best", F.lit(0.0)))).drop("best"), "pattern-scores")
    accepted = scored.where((F.col("known") == 0) & (F.col("score") >= LEAST_SCORE)).select("kind", "value").distinct()
    return found.where("score = 0").join(accepted, ["kind", "value"])


def _accepted_by_context(found: DataFrame) -> DataFrame:
    """Values of other forms in the slots ``found`` that stand in a strong context.

    A context's score is the share of seeds among the distinct values that
    follow it.  Values that could be of the kind take that score themselves in
    ``ROUNDS`` turns, so they weigh less against it than others do.  Of several
    values that start at one place, the longest counts whose shape is more than
    half as common as the most common one's.
    """
    kinds = range(len(KINDS))
    follows = found.select(F.explode("contexts").alias("context"), "value", "kind", F.col("others.kind").alias("maybe"))
    follows = follows.groupBy("context", "value").agg(F.max("kind").alias("kind"), F.max("maybe").alias("maybe"))
    share = lambda condition: F.avg(condition.cast("int"))
    contexts = follows.groupBy("context").agg(F.array(*(F.struct(
        F.lit(k).alias("kind"), F.sum((F.col("kind") == k).cast("int")).alias("seeds"), share(F.col("kind") == k).alias("sure"),
        share((F.col("kind") < 0) & F.array_contains("maybe", k)).alias("open")) for k in kinds)).alias("by_kind"))
    strong = contexts.select("context", F.inline("by_kind")).where(F.col("seeds") >= LEAST_SEEDS)
    strong = strong.where(F.col("sure") * sum((F.col("open") ** k for k in range(1, ROUNDS)), F.lit(1)) >= LEAST_CONTEXT_SCORE).select("context", "kind")

    others = found.where(F.size("others") > 0).select("doc_id", "text_key", "contexts", F.inline("others"))
    others = others.withColumn("context", F.explode("contexts")).join(strong, ["context", "kind"]).drop("context", "contexts").distinct()
    others = stored(others, "in-context")
    common = others.groupBy("kind", "shape").agg(F.count_distinct("value").alias("n"))
    ends = others.join(common, ["kind", "shape"]).groupBy("doc_id", "text_key", "kind", "start").agg(F.collect_list(F.struct("n", "end")).alias("ends"))
    longest = F.array_max(F.transform(F.filter("ends", lambda e: 2 * e["n"] > F.array_max("ends.n")), lambda e: e["end"]))
    return ends.select("doc_id", "text_key", "kind", "start", longest.alias("end"))


def discovered_spans(docs: DataFrame) -> DataFrame:
    """Personal data that the rules miss: doc_id, text_key (hash of the text) and added (spans, the surest first), for the texts that have any."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("struct<instances: array<struct<kind: int, start: int, end: int, value: string, shape: string, before: string, score: double>>, "
               "slots: array<struct<kind: int, value: string, contexts: array<string>, others: array<struct<kind: int, start: int, end: int, value: string, shape: string>>>>>")
    def find(texts: pa.Array) -> pa.Array:
        named = lambda kind, rows: [dict(zip([f.name for f in kind], r)) for r in rows]
        texts = [t or "" for t in texts.to_pylist()]
        placed = [[(*s[:3], named(_VALUE, s[3])) for s in slots(t)] for t in texts]
        return pa.StructArray.from_arrays([pa.array([named(_INSTANCE, instances(t)) for t in texts], pa.list_(_INSTANCE)),
                                           pa.array([named(_SLOT, p) for p in placed], pa.list_(_SLOT))], ["instances", "slots"])

    found = docs.select("doc_id", _text_key(), find.asNondeterministic()("text").alias("f")).select("doc_id", "text_key", "f.*")
    found = stored(found.where("size(instances) + size(slots) > 0"), "telling")
    key = ["doc_id", "text_key"]
    span = lambda rank: F.struct(F.lit(rank).alias("rank"), "kind", "start", (-F.col("end")).alias("back")).alias("span")
    added = _accepted_by_shape(found.select(*key, F.inline("instances"))).select(*key, span(0))
    added = added.union(_accepted_by_context(found.select(*key, F.inline("slots"))).select(*key, span(1)))
    ordered = F.transform(F.array_sort(F.collect_set("span")), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), (-s["back"]).alias("end")))
    return stored(added.groupBy(*key).agg(ordered.alias("added")), "discovered")


def apart(spans: list[tuple[int, int, int]], added: list[dict] | None) -> list[tuple[int, int, int]]:
    """``spans`` and those of ``added`` that overlap none of the same kind before them, by kind and start."""
    every = list(spans)
    for new in [(a["kind"], a["start"], a["end"]) for a in added or []]:
        if all(new[0] != k or new[2] <= s or e <= new[1] for k, s, e in every):
            every.append(new)
    return sorted(every)


def with_discovered(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_added``: what bootstrapping found in each text beyond the rules, or null."""
    added = discovered_spans(docs).toDF("_doc_id", "_text_key", "_added")
    return docs.join(added, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key")), "left").drop("_doc_id", "_text_key")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text): doc_id, found (by the rules) and spans (all).

    Spans are kind (place in ``KINDS``), start and end in code points.  Null
    and empty texts have none.
    """
    from pyspark.sql.functions import arrow_udf

    @arrow_udf(f"struct<found: {_SPANS}, spans: {_SPANS}>")
    def find(texts: pa.Array, added: pa.Array) -> pa.Array:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        found = [rule_spans(t or "") for t in texts.to_pylist()]
        every = [apart(f, a) for f, a in zip(found, added.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(map(named, x), pa.list_(_SPAN)) for x in (found, every)], ["found", "spans"])

    return with_discovered(docs.select("doc_id", "text")).select("doc_id", find.asNondeterministic()("text", "_added").alias("p")).select("doc_id", "p.*")


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; null texts stay null and other columns as they are."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("string")
    def redact(texts: pa.Array, added: pa.Array) -> pa.Array:
        return pa.array([t and redacted(t, apart(rule_spans(t), a)) for t, a in zip(texts.to_pylist(), added.to_pylist())], pa.string())

    return with_discovered(docs).withColumn("text", redact("text", "_added")).select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in all documents."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    counts = [F.size(F.array_remove(F.transform("found", lambda s: s["kind"] == number), False)).cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed("found"), 256).alias("base_sha256"), listed("spans").alias("spans"))
