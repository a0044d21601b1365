"""Secret scans that link the parts of a credential.

Some finds are secrets by themselves: assigned passwords, access keys, long hexadecimal strings.
Others are weak: a user name, an endpoint or a random-looking string alone is no leak, but is part of
one next to its counterpart. Weak finds are therefore joined with the parts around them by position,
in intervals of the text, and reported only where complementary parts stand close together.

Everything is a built-in expression. Positions count characters (code points), ends exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import cut_lineage

# Characters within which two parts belong together.
SCOPE_CHARS = 300
MASK = "[secret]"


class Kind(NamedTuple):
    """What to find: ``pattern`` must match, and its group ``group`` hold ``least`` characters."""

    name: str
    part: str
    pattern: str
    group: int = 0
    least: int = 0
    weak: bool = False


_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The first three are strong. Runs that are too short are skipped while matching where that finds
# the same runs, and afterwards otherwise.
KINDS = (
    Kind("assign", "secret", rf"(?i)(?:password|passwd|secret|token|api_?key){_VALUE}", 1, 8),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{12,}+"),
    Kind("hex", "secret", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
    Kind("user", "identifier", rf"(?i)\b(?:user|username|user_?id|login|client_?id|account){_VALUE}",
         1, 3, weak=True),
    Kind("endpoint", "endpoint", r"\b(?:https?|ftp|jdbc:[a-z]{2,12}|postgres|mysql|mongodb|redis|amqp)"
                                 r"://[^\s\"'<>]{4,}+", weak=True),
    Kind("random", "secret", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])"
                             r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", weak=True),
)


def _finds(number: int, kind: Kind) -> Column:
    """All matches of a kind, each with the text's length between it and the match before it."""
    pattern, text = F.lit(kind.pattern), F.col("text")
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.least else matches
    finds = F.transform(matches, lambda match, k: F.struct(
        F.lit(number).alias("kind"), k.alias("number"), F.get(between, k).alias("skipped"),
        F.length(match).alias("length"), (F.length(F.get(checked, k)) >= kind.least).alias("kept")))
    # Most texts have no match; those are read once.
    return F.when(text.rlike(kind.pattern), finds)


def _linked(finds: DataFrame, kinds: tuple[Kind, ...], scope: int) -> DataFrame:
    """Weak finds with a complementary part within ``scope`` characters.

    Parts are summed up by interval, so that many parts in one place never meet in pairs.
    """
    key = ["doc_id", "text_key"]
    parts = F.array(*(F.lit(k.part) for k in kinds))
    placed = finds.withColumn("interval", F.floor(F.col("start") / scope)) \
        .withColumn("part", F.get(parts, F.col("kind")))
    around = placed.groupBy(*key, "interval", "part").agg(
        F.min("start").alias("low"), F.max("start").alias("high")).select(
        *key, F.col("part").alias("other"), "low", "high",
        F.explode(F.sequence(F.col("interval") - 1, F.col("interval") + 1)).alias("interval"))
    # A secret completes an identifier or endpoint, and either of those completes a secret.
    complementary = (F.col("part") == "secret") != (F.col("other") == "secret")
    # The nearest part of an interval beside the find's own is its first or last.
    close = F.least(F.abs(F.col("low") - F.col("start")), F.abs(F.col("high") - F.col("start"))) \
        <= scope
    own = (F.col("low") <= F.col("start")) & (F.col("high") >= F.col("start"))
    return placed.where(F.col("kind").isin([n for n, k in enumerate(kinds) if k.weak])) \
        .join(around, [*key, "interval"]).where(complementary & (close | own)) \
        .select(*key, "kind", "start", "end").distinct()


def find_secrets(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS,
                 scope: int = SCOPE_CHARS) -> DataFrame:
    """(doc_id, text_key, spans) of every document; spans hold start, kind (number) and end.

    Spans are sorted by start, then in the order of ``kinds``. Matches of one kind do not overlap,
    those of different kinds may. ``text_key`` is a hash of the text: rows that agree in doc_id and
    text give one row. A null or empty text has no spans. Other columns are ignored.
    """
    key = ["doc_id", "text_key"]
    finds = F.flatten(F.array_compact(F.array(*(_finds(n, k) for n, k in enumerate(kinds)))))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").select(
        *key, F.inline_outer(finds)).distinct()
    order = Window.partitionBy(*key, "kind").orderBy("number")
    end = F.sum(F.col("skipped") + F.col("length")).over(order)
    # The texts are read once; from here on there are only positions.
    placed = cut_lineage(rows.withColumn("end", end).select(
        *key, F.when(F.col("kept"), F.col("kind")).alias("kind"),
        (F.col("end") - F.col("length")).alias("start"), "end"))
    weak = _linked(placed.where("kind IS NOT NULL"), kinds, scope)
    strong = F.col("kind").isin([n for n, k in enumerate(kinds) if not k.weak])
    spans = placed.withColumn("kind", F.when(strong, F.col("kind"))).unionByName(weak)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    return spans.groupBy(*key).agg(F.array_sort(F.collect_list(span)).alias("spans"))


def mask_secrets(documents: DataFrame, mask: str = MASK) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are.

    All columns are kept.
    """
    found = find_secrets(documents).where(F.size("spans") > 0)
    # Pieces between the spans; overlapping spans are masked once.
    pieces = F.aggregate(
        "spans", F.struct(F.lit(0).cast("bigint").alias("at"),
                           F.array().cast("array<string>").alias("kept")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["kept"]).otherwise(F.array_append(
                a["kept"], F.substring("row.text", (a["at"] + 1).cast("int"),
                                       (s["start"] - a["at"]).cast("int")))).alias("kept")),
        lambda a: F.concat_ws(mask, F.array_append(
            a["kept"], F.substring("row.text", (a["at"] + 1).cast("int"), F.length("row.text")))))
    # Inside a struct, no column's name can clash with those of the finds.
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) \
        & (F.xxhash64("row.text") == F.col("text_key"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(pieces).alias("text")
    return rows.join(found, same, "left").select(
        *(text if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))
