"""Credentials whose parts are linked across the text around them.

Some values give themselves away: an assignment to a word like ``password``, an
access key with its fixed prefix, a long hexadecimal run. Others are weak: a
login name, a mixed token or an endpoint is harmless alone, but part of a
credential where the others stand beside it. Weak candidates are therefore
interval-joined with the parts around them, and reported only if a part of each
complementary role occurs with at most ``scope_chars`` characters between the two. A
part that covers the same characters says nothing new, so it does not count.

Everything runs as DataFrame functions. Texts are scanned once; what travels
afterwards are positions. The intervals are joined by one scan in each direction over
where parts start and end, so many parts close together do not multiply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.llm.personal_data import span_report
from ballotlens.llm.words import text_or_empty
from ballotlens.runtime import shared_root

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "login", "mixed", "endpoint")
#: What each kind is a part of: who (identifier), what (secret) or where (endpoint).
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "login": "identifier", "mixed": "secret", "endpoint": "endpoint"}

PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "login": r"""(?i:user_?name|user|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    # At least 20 characters with a digit, a capital and a small letter among them.
    "mixed": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
    "endpoint": r"[a-z]{2,10}://[A-Za-z0-9][^\x20\x09-\x0D\"'<>]*",
}
#: An assigned value of fewer characters is no secret.
LEAST_ASSIGNED = 6


def _matches(kind: str) -> Column:
    """Each match of a kind as (kind, number, gap, size, valid): characters since the
    previous match, and its own. No array is built for a text without a match."""
    text, pattern = F.col("text"), F.lit(PATTERNS[kind])
    gaps = F.split(text, PATTERNS[kind], -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else whole
    least = LEAST_ASSIGNED if kind == "assign" else 0
    found = F.transform(
        F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"), F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"), (F.length(m["value"]) >= least).alias("valid"),
        ),
    )
    return F.when(text.rlike(PATTERNS[kind]), found)


def _complementary(kind: Column) -> Column:
    """The number of other roles that a weak candidate needs beside it: an endpoint
    needs both an identifier and a secret, the others one part."""
    return F.when(kind == KINDS.index("endpoint"), 2).otherwise(1)


def _with_roles_near(parts: DataFrame, scope_chars: int) -> DataFrame:
    """(row, kind, start, end, roles): for each part the number of other roles that a part
    within ``scope_chars`` before or after it has. Parts that overlap it do not count."""
    edges = F.explode(F.array(F.struct(F.lit(False).alias("opens"), F.col("end").alias("at")), F.struct(F.lit(True).alias("opens"), F.col("start").alias("at"))))
    edges = parts.select("row", "kind", "start", "end", "role", edges.alias("edge")).select("*", "edge.opens", "edge.at")
    # Where one part ends and the next starts, the end comes first.
    onward = Window.partitionBy("row").orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("at"), F.desc("opens")).rowsBetween(Window.unboundedPreceding, -1)

    def near(role: str) -> Column:
        ended = F.col("at") - F.max(F.when(~F.col("opens") & (F.col("role") == role), F.col("at"))).over(onward)
        begins = F.min(F.when(F.col("opens") & (F.col("role") == role), F.col("at"))).over(back) - F.col("at")
        return (F.col("role") != role) & (F.when(F.col("opens"), ended).otherwise(begins) <= scope_chars)

    roles = sorted(set(ROLES.values()))
    edges = edges.select("row", "kind", "start", "end", *[F.coalesce(near(role), F.lit(False)).alias(role) for role in roles])
    found = edges.groupBy("row", "kind", "start", "end").agg(*[F.max(role).cast("int").alias(role) for role in roles])
    return found.select("row", "kind", "start", "end", reduce(Column.__add__, map(F.col, roles)).alias("roles"))


def linked_secrets(docs: DataFrame, scope_chars: int = 200) -> DataFrame:
    """(doc_id, digest, spans) for every row of ``docs``: spans of (start, end, kind) in code
    points, by start and then in the order of KINDS. ``digest`` is a hash of the text.

    A null or empty text has no spans. Rows that repeat or have a null doc_id are
    searched like others; other columns are left out.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    scanned = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"),
        F.flatten(F.filter(F.array(*map(_matches, KINDS)), lambda m: m.isNotNull())).alias("matches"),
    ).checkpoint()

    in_order = Window.partitionBy("row", "kind").orderBy("number")
    parts = (
        scanned.select("row", F.explode("matches").alias("m")).select("row", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order))
        .where("valid")
        .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
        .withColumn("role", F.element_at(F.array(*[F.lit(ROLES[kind]) for kind in KINDS]), F.col("kind") + 1))
        .checkpoint()
    )
    base = parts.where(F.col("kind") < len(BASE_KINDS))
    linked = _with_roles_near(parts, scope_chars).where((F.col("kind") >= len(BASE_KINDS)) & (F.col("roles") >= _complementary(F.col("kind"))))
    spans = reduce(DataFrame.unionByName, [frame.select("row", "kind", "start", "end") for frame in (base, linked)])
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("spans", lambda s: F.struct(s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"), F.element_at(names, s["kind"] + 1).alias("kind")))
    none = F.array().cast("array<struct<start:long,end:long,kind:string>>")
    return scanned.drop("matches").join(spans, "row", "left").select("doc_id", "digest", F.coalesce(named, none).alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; all rows and columns stay.

    A column ``n_chars`` is set to the new length where the text changed.
    """
    found = linked_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "digest"]).alias("s")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.digest"))

    def cut(done: Column, span: Column) -> Column:
        clear = F.col("d.text").substr(done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)).cast("int"))
        new = F.when(span["start"] >= done["end"], F.concat(done["text"], clear, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["end"], span["end"].cast("int")).alias("end"), new.alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    cleaned = F.aggregate("s.spans", start, cut, lambda done: F.concat(done["text"], F.col("d.text").substr(done["end"] + 1, F.length("d.text"))))
    changed = F.col("s.spans").isNotNull()
    joined = docs.alias("d").join(found, same, "left").select(
        F.struct("d.*").alias("d"), changed.alias("changed"), F.when(changed, cleaned).otherwise(F.col("d.text")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text")).otherwise(F.col("d")["n_chars"]) if "n_chars" in docs.columns else None}
    return joined.select(*[new.get(name, F.col("d")[name]).cast(docs.schema[name].dataType).alias(name) for name in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    return span_report(linked_secrets(docs), BASE_KINDS)
