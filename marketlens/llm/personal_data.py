"""Personal data in texts: exact formats first, then what stands in the same places.

Values with a known format (addresses, card and phone numbers, and long
random-looking credentials) are found by their form.  They are also the seeds
of a bootstrap: the words before a seed form a lexical pattern, every
identifier-like value that follows a pattern is an instance, and the graph of
patterns and instances is scored in rounds.  A pattern is trusted as far as its
instances are of one kind, an unknown value as far as its best pattern.
The texts are then read again for whatever follows a trusted pattern, in any
form.  Those values count in a second scoring, and the ones whose pattern is
still trusted are found that way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import keyed_rows, same_row
from marketlens.llm.workers import free_unused
from marketlens.session import materialize

# Kinds in the order in which spans are listed; the first four have exact formats.
KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
ROUNDS = 3
# Share of one kind among a pattern's instances, counting two more unknown ones,
# from which unknown instances are taken for that kind.
TRUST = 0.8

MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Long runs of hex digits or of capitals and digits, as keys and password hashes are written.
SECRET = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{16,}+|[0-9A-Z]{16,}+)(?![A-Za-z0-9])")
# A word with a digit in it: what may be an identifier.
WITH_DIGIT = re.compile(r"(?<!\S)(?=[^\s0-9]*+[0-9])\S++")
# Name and sign in front of a value that is written without a space, as in key=value.
LABEL = re.compile(r"[^\W\d_][^\s=:]*+[=:][\"'(<]*|[\"'(<\[{]+")
# Digits in groups, as in (555) 010-2030 or 12 34 56.
GROUPS = re.compile(r"[+(]{0,2}[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?!\w)")
WORD = re.compile(r"\S++")
TRAILING = "\"')>]}.,;:!?"
LABEL_ENDS = "=:\"'(<[{"
PATTERN_CHARS = 40
VALUE_CHARS = 6

SCANNED = (
    "struct<spans:array<struct<kind:int,start:long,end:long>>,"
    "values:array<struct<start:long,end:long,kind:int,value:string,patterns:array<string>>>>")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, found from their @ so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and MAIL_NAME.match(text, start - 1):
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every value with a known format, by kind and start."""
    spans = [(0, *span) for span in mail_addresses(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    spans += [(4, *m.span()) for m in SECRET.finditer(text) if sum(map(str.isalpha, m[0])) >= 2 <= len(_digits(m[0])) and not _covered(spans, *m.span())]
    return spans


def _covered(spans: list[tuple[int, int, int]], start: int, end: int) -> bool:
    return any(a < end and start < b for _, a, b in spans)


def patterns_before(text: str, start: int, label: str) -> list[str]:
    """Lexical patterns of a value: its own label, or the one and the two words before it."""
    if label and label[0].isalpha():
        return [label.lower()]
    words = text[max(0, start - len(label) - 2 * PATTERN_CHARS) : start - len(label)].lower().split()
    return [" ".join([*words[-n:], label]) for n in (1, 2) if len(words) >= n]


def scan(text: str | None) -> dict:
    """Known spans of a text, and its identifier-like values with their patterns."""
    text = text or ""
    spans = known_spans(text)
    values = []
    for kind, start, end in spans:
        word = start
        while word > max(0, start - PATTERN_CHARS) and not text[word - 1].isspace():
            word -= 1
        label = LABEL.fullmatch(text, word, start)
        values.append((start, end, kind, text[start:end], patterns_before(text, start, label[0] if label else "")))
    ordered, k = sorted((a, b) for _, a, b in spans), 0
    for m in WITH_DIGIT.finditer(text):
        label = LABEL.match(m[0])
        start = m.start() + (label.end() if label else 0)
        end = m.start() + len(m[0].rstrip(TRAILING))
        while k < len(ordered) and ordered[k][1] <= m.start():
            k += 1
        taken = k < len(ordered) and ordered[k][0] < m.end()
        if end - start >= VALUE_CHARS and not taken:
            values.append((start, end, None, text[start:end], patterns_before(text, start, label[0] if label else "")))
    names = ("start", "end", "kind", "value", "patterns")
    return {"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans], "values": [dict(zip(names, v)) for v in values]}


def followers(text: str | None, patterns: frozenset[str], anchors: list[str]) -> list[dict]:
    """Whatever follows one of ``patterns`` and has no known format; ``anchors`` are the patterns' last words."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    starts = set()
    for anchor in anchors:
        at = lower.find(anchor)
        while at >= 0:
            end = at + len(anchor)
            if at == 0 or text[at - 1].isspace():
                starts.add(at if anchor[-1] in LABEL_ENDS and text[end : end + 1].strip() else end)
            at = lower.find(anchor, end)
    found, known = {}, None
    for at in starts:
        word = WORD.search(text, at)
        if not word or (word.start() == at and at and not text[at - 1].isspace()):
            continue
        label = None if GROUPS.match(text, word.start()) else LABEL.match(text, word.start(), word.end())
        start = label.end() if label else word.start()
        groups = GROUPS.match(text, start)
        end = groups.end() if groups else start + len(text[start : word.end()].rstrip(TRAILING))
        before = [p for p in patterns_before(text, start, label[0] if label else "") if p in patterns]
        if before and end > start:
            known = known_spans(text) if known is None else known
            if not _covered(known, start, end):
                found[start, end] = before
    return [{"start": a, "end": b, "value": _short(text[a:b]), "patterns": p} for (a, b), p in sorted(found.items())]


def following(text: Column, patterns: list[str]) -> Column:
    """:func:`followers` of a text column."""
    wanted, anchors = frozenset(patterns), sorted({p.split()[-1] for p in patterns if p.strip()})

    @F.arrow_udf("array<struct<start:long,end:long,value:string,patterns:array<string>>>")
    def of(texts: pa.Array) -> pa.Array:
        free_unused()
        value = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
        return pa.array([followers(t, wanted, anchors) for t in texts.to_pylist()], pa.list_(value))

    return of(text)


def _short(value: str) -> str:
    return hashlib.blake2b(value.encode(), digest_size=12).hexdigest()


def scanned(text: Column) -> Column:
    """:func:`scan` of a text column; long values are kept as hashes."""

    @F.arrow_udf(SCANNED)
    def of(texts: pa.Array) -> pa.Array:
        free_unused()
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        value = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
        found = [scan(t) for t in texts.to_pylist()]
        for row in found:
            for v in row["values"]:
                v["value"] = _short(v["value"])
        return pa.array(found, pa.struct([("spans", pa.list_(span)), ("values", pa.list_(value))]))

    return of(text)


def trusted_patterns(values: DataFrame, rounds: int = ROUNDS, trust: float = TRUST) -> DataFrame:
    """(pattern, kind) that foretell a kind; ``values`` has kind (null if unknown), value and patterns.

    Different values count, not occurrences, so copies of one text prove
    nothing.
    """
    edges = materialize(values.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct(), "pattern-values")
    total = edges.groupBy("pattern").agg(F.count("*").alias("total"))
    seeds = edges.filter("kind is not null").withColumn("belief", F.lit(1.0))
    unknown = edges.filter("kind is null").select("pattern", "value")
    believed = seeds
    for k in range(rounds):
        weight = believed.groupBy("pattern", "kind").agg(F.sum("belief").alias("weight"))
        patterns = weight.join(total, "pattern").select("pattern", "kind", (F.col("weight") / (F.col("total") + 2)).alias("score"))
        patterns = materialize(patterns.filter(F.col("score") >= trust / 2), "patterns")
        if k < rounds - 1:
            # An unknown value is as likely of a kind as its best pattern says.
            best = unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("score").alias("belief"))
            believed = seeds.unionByName(unknown.join(best, "value").select("pattern", "value", "kind", "belief"))
    return patterns.filter(F.col("score") >= trust).select("pattern", "kind")


def discovered_spans(scans: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans that only their pattern gives away: (id, text_mark, more).

    ``scans`` has id, text_mark and scan, ``texts`` the keyed rows they come from.
    """
    values = scans.select(F.explode("scan.values").alias("v")).select("v.*")
    # Few patterns are trusted: each has several different values of one kind.
    patterns = [r.pattern for r in trusted_patterns(values).select("pattern").distinct().collect()]
    after = texts.select("id", "text_mark", following(F.col("doc.text"), patterns).alias("after")).filter(F.size("after") > 0)
    after = materialize(after.dropDuplicates(["id", "text_mark"]).select("id", "text_mark", F.explode("after").alias("v")).select("id", "text_mark", "v.*"), "followers")
    seeds = values.filter("kind is not null").select("kind", "value", "patterns")
    trusted = trusted_patterns(seeds.unionByName(after.select(F.lit(None).cast("int").alias("kind"), "value", "patterns")))
    found = after.select("id", "text_mark", "start", "end", F.explode("patterns").alias("pattern")).join(trusted, "pattern").groupBy(
        "id", "text_mark", "start", "end").agg(F.min("kind").alias("kind"))
    return found.groupBy("id", "text_mark").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))


def _with_spans(scans: DataFrame, texts: DataFrame) -> DataFrame:
    """``scans`` with all spans of each in ``all``, by kind and start."""
    none = F.array().cast("array<struct<kind:int,start:long,end:long>>")
    more = discovered_spans(scans, texts)
    return scans.join(more, same_row(scans, more), "left").select(
        scans.id, scans.text_mark, "scan", F.array_sort(F.concat("scan.spans", F.coalesce("more", none))).alias("all"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, the number of mail addresses, IP addresses, card and phone
    numbers with an exact format (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``base_sha256`` (of their list) and ``spans``, the list of
    all spans as kind:start:end in code points.  A null text is empty; null
    and repeated doc_ids stay as they are.  Other columns are ignored.
    """
    rows = keyed_rows(docs)
    scans = materialize(rows.select("id", "text_mark", scanned(F.col("doc.text")).alias("scan")), "scanned")
    base = F.filter("scan.spans", lambda s: s["kind"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("scan.spans", lambda s: s["kind"] == kind)).cast("long")
    return _with_spans(scans, rows).select(
        F.col("id").alias("doc_id"), *(count(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"))


def redact(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced by its kind, as in [EMAIL]; overlapping spans become one."""
    parts, end = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= end:
            parts += [text[end : s["start"]], f"[{KINDS[s['kind']].upper()}]"]
        end = max(end, s["end"])
    return "".join([*parts, text[end:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; every row and column stays, a null text too."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        free_unused()
        return pa.array([t if t is None or not s else redact(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    rows = keyed_rows(docs)
    scans = rows.select("id", "text_mark", scanned(F.col("doc.text")).alias("scan")).dropDuplicates(["id", "text_mark"])
    scans = materialize(scans, "scanned")
    spans = _with_spans(scans, rows).filter(F.size("all") > 0).select("id", "text_mark", "all")
    doc = F.col("doc").withField("text", clean("doc.text", "all"))
    return rows.join(spans, same_row(rows, spans), "left").select(doc.alias("doc")).select("doc.*")
