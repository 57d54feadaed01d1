"""Finding credentials in texts, with Spark SQL functions only.

Patterns find secrets that say what they are (an assignment to ``password``, a key
id with a known prefix, a long hexadecimal string).  Secrets without such a mark
give themselves away by looking random: a window slides over every long run of one
character class while counts of its characters are updated, and runs in which
its Shannon entropy gets high are reported unless an allow-list names them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read_table

#: Kind, pattern, and the group that must have a least length.
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

WINDOW = 20
#: Character class, its characters, runs of it, and the entropy in bits from which a window of 20 looks random.
CLASSES = {
    "hex_entropy": ("0123456789abcdefABCDEF", r"[0-9a-fA-F]{20,}", 3.0),
    "base64_entropy": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", r"[A-Za-z0-9+/_-]{20,}", 3.75),
}
#: Strings that look random but are no secrets: placeholders, alphabets, digits in order, and the words of paths and slugs.
WORD = r"(?-i:(?<![A-Za-z0-9])[A-Z]?[a-z]{2,20}[0-9]{0,2}(?![A-Za-z0-9]))"
ALLOWED = rf"(?i)example|placeholder|abcdefghij|0123456789|deadbeef|{WORD}"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Non-overlapping matches of ``pattern`` as structs of start, place of the kind, end and string, in code points.

    The text between the matches gives their positions: each match starts where
    the lengths of everything before it add up to.
    """
    place = [*PATTERNS, *CLASSES].index(kind)
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
        F.slice(F.split(text, pattern, -1), 1, F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))).alias("gap"),
    )
    empty = F.lit(None).cast("array<struct<start:int,kind:int,end:int,string:string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array()).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.char_length(match["gap"])
        end = begin + F.char_length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(place).alias("kind"), end.alias("end"), match["whole"].alias("string"))
        kept = F.when(F.char_length(match["part"]) >= least, F.array(span)).otherwise(F.coalesce(empty, F.array()))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    spans = F.aggregate(found, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.coalesce(empty, F.array()))


def random_stretch(run: Column, alphabet: str, threshold: float, window: int = WINDOW) -> Column:
    """Where in ``run`` windows of ``window`` characters reach ``threshold`` bits of entropy.

    Gives ``first`` and ``last``, the 1-based bounds of the stretch that such windows
    cover, or ``first`` = 0 if there is none.  Entropy is log2(w) - S / w, where S adds
    up c * log2(c) over the counts c.  As the window moves on, one count grows, one
    shrinks, and S changes by their two terms alone.
    """
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("first"), F.lit(0).alias("last")
    )
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new, old = codes[i - 1], F.when(i > window, codes[i - 1 - window]).otherwise(-1)
            grown, shrunk = F.get(state["counts"], new), F.get(state["counts"], old)
            change = F.get(term, grown + 1) - F.get(term, grown) - F.coalesce(F.get(term, shrunk) - F.get(term, shrunk - 1), F.lit(0.0))
            total = state["sum"] + F.when(new == old, 0.0).otherwise(change)
            counts = F.transform(state["counts"], lambda c, k: c + (k == new).cast("int") - (k == old).cast("int"))
            high = (i >= window) & (math.log2(window) - total / window >= threshold)
            return F.struct(
                counts.alias("counts"),
                total.alias("sum"),
                F.when(high & (state["first"] == 0), i - window + 1).otherwise(state["first"]).alias("first"),
                F.when(high, i).otherwise(state["last"]).alias("last"),
            )

        ends = F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step)
        return F.struct(ends["first"].alias("first"), ends["last"].alias("last"))

    return F.transform(F.array(codes), slide)[0]


def _random_spans(runs: Column, kind: str) -> Column:
    """The stretches of high entropy in ``runs``, as spans."""
    alphabet, _, threshold = CLASSES[kind]
    measured = F.transform(runs, lambda s: F.struct(s.alias("run"), random_stretch(s["string"], alphabet, threshold).alias("at")))
    return F.transform(
        F.filter(measured, lambda m: m["at"]["first"] > 0),
        lambda m: _part(m["run"], m["run"]["start"] + m["at"]["first"] - 1, m["run"]["start"] + m["at"]["last"], F.lit([*PATTERNS, *CLASSES].index(kind))),
    )


def _part(run: Column, start: Column, end: Column, kind: Column) -> Column:
    """The span of ``run`` from ``start`` to ``end``, which count from the start of the text."""
    string = F.substring(run["string"], start - run["start"] + 1, end - start)
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"), string.alias("string"))


def _judged(run: Column) -> Column:
    """Random strings in one run: its hexadecimal stretches by their own threshold, and the run as a whole.

    Where both overlap, they make one span.
    """
    found = _matches(run["string"], "hex_entropy", CLASSES["hex_entropy"][1], 0, WINDOW)
    placed = F.transform(found, lambda h: F.struct((h["start"] + run["start"]).alias("start"), h["kind"].alias("kind"), (h["end"] + run["start"]).alias("end"), h["string"].alias("string")))
    mixed = F.filter(F.array(run), lambda r: ~r["string"].rlike("^[0-9a-fA-F]+$"))
    both = F.struct(_random_spans(placed, "hex_entropy").alias("hex"), _random_spans(mixed, "base64_entropy").alias("whole"))

    def merged(both: Column) -> Column:
        overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

        def widened(whole: Column) -> Column:
            touching = F.filter(both["hex"], lambda h: overlap(h, whole))
            start = F.least(whole["start"], F.array_min(F.transform(touching, lambda h: h["start"])))
            end = F.greatest(whole["end"], F.array_max(F.transform(touching, lambda h: h["end"])))
            return _part(run, start, end, whole["kind"])

        alone = F.filter(both["hex"], lambda h: ~F.exists(both["whole"], lambda whole: overlap(h, whole)))
        return F.concat(alone, F.transform(both["whole"], widened))

    return F.transform(F.array(both), merged)[0]


def _outside(run: Column, allowed: str) -> Column:
    """What is left of ``run`` without the parts between separators in which ``allowed`` matches."""
    part = rf"(?<![A-Za-z0-9])[A-Za-z0-9]*?(?:{allowed})[A-Za-z0-9]*"
    pieces = F.arrays_zip(F.split(run["string"], part, -1).alias("rest"), F.regexp_extract_all(run["string"], F.lit(part), F.lit(0)).alias("part"))
    start = F.struct(run["start"].alias("at"), F.filter(F.array(run), lambda _: F.lit(False)).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.char_length(piece["rest"])
        span = F.struct(state["at"].alias("start"), run["kind"].alias("kind"), end.alias("end"), piece["rest"].alias("string"))
        return F.struct((end + F.coalesce(F.char_length(piece["part"]), F.lit(0))).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.filter(F.aggregate(pieces, start, step, lambda state: state["spans"]), lambda span: F.char_length(span["string"]) >= WINDOW)


def _random_strings(text: Column, allowed: str) -> Column:
    """Spans of high entropy outside the parts of runs that ``allowed`` names."""
    runs = _matches(text, "base64_entropy", CLASSES["base64_entropy"][1], 0, WINDOW)
    pieces = F.flatten(F.transform(runs, lambda run: F.when(run["string"].rlike(allowed), _outside(run, allowed)).otherwise(F.array(run))))
    return F.transform(F.array(pieces), lambda found: F.flatten(F.transform(found, _judged)))[0]


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: spans with ``start``, ``kind``, ``end`` and ``string``.

    ``kind`` is the place of the kind in ``KINDS``; starts count code points from 0 and
    ends are exclusive.  Spans come by start, then kind.  Those of patterns may overlap
    others.  The allow-list ``allowed`` only suppresses finds by entropy, in
    the part between separators (``+/_-``) that it matches.  An empty or
    NULL text has no spans; repeated rows each get their row, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = [_matches(text, kind, *rule) for kind, rule in PATTERNS.items()]
    spans.append(_random_strings(text, allowed))
    return docs.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


KINDS = [*PATTERNS, *CLASSES]


def written_spans(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document of the corpus."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return found.select(
        "doc_id", *counts, F.sha2(written_spans(base).cast("binary"), 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans")
    )
