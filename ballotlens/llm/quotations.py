"""Conversations rebuilt from messages that quote each other.

Messages carry earlier ones as lines led by ``>``, nested once for each reply.
The lines of a message are parsed into passages of one quote level. Each passage
is hashed in a normalised form, whole and in parts (paragraphs, pairs of lines and
lines), so a quotation of any part of a message leads to the latest message before
that said it. Where many said the same, such as "Thanks", what they quoted
themselves tells them apart. The links from reply to original give each message its
conversation and its depth there, and what a message quotes is left out of its text.

Everything runs as DataFrame functions. Originals are found by one scan in order of
time for each part, so a phrase that many messages hold does not multiply; the scan
is cut into chunks of about equal size, however often a phrase occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.runtime import shared_root

MARKS = r"^\x20?(?:>\x20?)+"
#: A line that announces a quotation, such as "On Monday, A wrote:".
ANNOUNCEMENT = r"(?i)^\P{L}*(on|am|le|el)\b.*\b(wrote|schrieb|a écrit|escribió)\x20?:\s*$"


def _normalised(text: Column) -> Column:
    """Lower case, with everything but letters and digits read as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """(row, scope, message_id, level, number, text, units): runs of lines with the same quote
    level, in order. Announcements and blank lines are left out. ``text`` is kept at level 0
    only. ``units`` are hashes of all in a passage that can be quoted, with weights. Each message
    also has a row of level -1, with its ``author``.

    Texts are shuffled once; all that follows works with the hashes.
    """
    lines = F.concat(F.array(F.lit(None).cast("string")), F.split("text", r"\r?\n"))
    lines = messages.select("row", "scope", "message_id", "author", F.posexplode(lines).alias("line", "text"))
    marks = F.regexp_extract("text", MARKS, 0)
    head = F.col("text").isNull()
    lines = lines.select(
        "row", "scope", "message_id", F.when(head, F.col("author")).alias("author"), "line",
        F.when(head, -1).otherwise(F.length(F.replace(marks, F.lit(" "), F.lit("")))).alias("level"), F.regexp_replace("text", MARKS, "").alias("text"),
    ).where(F.col("text").isNull() | (~F.col("text").rlike(ANNOUNCEMENT) & F.col("text").rlike(r"\S")))
    in_order = Window.partitionBy("row").orderBy("line")
    starts = F.coalesce(F.col("level") != F.lag("level").over(in_order), F.lit(True))
    gap = F.when(F.col("line") - F.lag("line").over(in_order) > 1, "\n").otherwise("")
    lines = lines.withColumn("gap", gap).withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(in_order))
    of_message = [F.first(name).alias(name) for name in ("scope", "message_id", "author")]
    runs = lines.groupBy("row", "level", "number").agg(*of_message, F.array_sort(F.collect_list(F.struct("line", "gap", "text"))).alias("lines"))
    plain = F.array_join(F.transform("lines", lambda line: F.concat(line["gap"], _normalised(line["text"]))), "\n")
    runs = runs.withColumn("plain", plain).withColumn("whole", F.trim(F.regexp_replace("plain", r"\n+", " ")))

    # A passage before or after one that is quoted a level deeper is also hashed together with it.
    # That weighs more than all parts of the passage, in which each character counts for five at most.
    in_order = Window.partitionBy("row").orderBy("number")

    def answered(neighbour) -> Column:
        deeper = (neighbour("level").over(in_order) == F.col("level") + 1) & (F.col("whole") != "")
        return F.when(deeper, F.struct(F.concat("whole", F.lit("\n>"), neighbour("whole").over(in_order)).alias("unit"), (6 * F.length("whole")).alias("weight")))

    runs = runs.withColumn("answers", F.array_compact(F.array(answered(F.lead), answered(F.lag))))
    units = F.transform(F.concat(_parts(F.col("plain")), "answers"), lambda part: F.struct(F.unhex(F.md5(part["unit"])).alias("said"), part["weight"].alias("weight")))
    own = F.when(F.col("level") == 0, F.array_join("lines.text", "\n")).alias("text")
    return runs.select("row", "scope", "message_id", "author", "level", "number", own, F.when(F.col("level") >= 0, units).alias("units"))


def _parts(plain: Column) -> Column:
    """(unit, weight) for a passage as a whole, its paragraphs, pairs of lines that follow each
    other, and lines. Parts without letters or digits are left out. What is all of these at
    once is given once, with the weight of all."""
    lines = F.filter(F.split(plain, "\n"), lambda line: line != "")
    pairs = F.zip_with(F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0))), F.slice(lines, 2, F.size(lines)), lambda a, b: F.concat(a, F.lit(" "), b))
    paragraphs = F.transform(F.split(plain, "\n\n+"), lambda part: F.trim(F.replace(part, F.lit("\n"), F.lit(" "))))
    paragraphs = F.filter(paragraphs, lambda part: part != "")
    none = F.array().cast("array<string>")
    alone = 1 + (F.size(lines) == 1).cast("int") + (F.size(paragraphs) == 1).cast("int")
    smaller = F.concat(F.when(F.size(paragraphs) > 1, paragraphs).otherwise(none), pairs, F.when(F.size(lines) > 1, lines).otherwise(none))
    whole = F.array_join(lines, " ")
    weighted = F.transform(smaller, lambda part: F.struct(part.alias("unit"), F.length(part).alias("weight")))
    return F.when(F.size(lines) > 0, F.concat(F.array(F.struct(whole.alias("unit"), (F.length(whole) * alone).alias("weight"))), weighted)).otherwise(F.array().cast("array<struct<unit:string,weight:int>>"))


def _latest_originals(units: DataFrame) -> DataFrame:
    """(row, level, weight, original) for each quoted unit that an earlier message of the
    scope said itself; ``original`` is the latest such message, as (message_id, -row)."""
    order = ["message_id", F.col("level") == 0, -F.col("row")]
    chunks = units.repartitionByRange("scope", "said", *order).select("*", F.spark_partition_id().alias("chunk")).checkpoint()
    chunks = chunks.withColumn("original", F.when(F.col("level") == 0, F.struct("message_id", (-F.col("row")).alias("row"))))
    before = Window.partitionBy("chunk", "scope", "said").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = chunks.withColumn("original", F.last("original", ignorenulls=True).over(before)).where("level > 0")

    # Only the last unit of a chunk goes on in the next: one row for each chunk.
    ends = chunks.groupBy("chunk").agg(F.max(F.struct("scope", "said", "original")).alias("end")).select(F.col("chunk").alias("after"), "end.*")
    by_chunk = Window.partitionBy("scope", "said").orderBy("after")
    ends = ends.select("scope", "said", "after", F.lead("after").over(by_chunk).alias("until"), F.max("original").over(by_chunk).alias("carried"))
    same = (F.col("f.scope") == F.col("e.scope")) & (F.col("f.said") == F.col("e.said"))
    same &= (F.col("chunk") > F.col("after")) & (F.col("until").isNull() | (F.col("chunk") <= F.col("until")))
    joined = found.alias("f").join(F.broadcast(ends).alias("e"), same, "left")
    return joined.select("row", "level", "weight", F.coalesce("f.original", "carried").alias("original")).where("original IS NOT NULL")


def _links(parts: DataFrame) -> DataFrame:
    """(row, best): the original that a message quotes most at the lowest level where any is
    found, the latest of several. Deeper levels are searched for the other messages only."""
    known = parts.where("scope IS NOT NULL AND message_id IS NOT NULL")

    def units(of: DataFrame) -> DataFrame:
        return of.select("row", "scope", "message_id", "level", F.inline("units"))

    def best(found: DataFrame) -> DataFrame:
        shared = found.groupBy("row", "level", "original").agg(F.sum("weight").alias("weight"))
        most = F.min(F.struct("level", -F.col("weight"), (-F.col("original.message_id")).alias("latest"), (-F.col("original.row")).alias("up")))
        return shared.groupBy("row").agg(most.alias("best")).checkpoint()

    links = best(_latest_originals(units(known.where("level IN (0, 1)"))))
    deeper = units(known.where("level > 1").join(links, "row", "left_anti")).checkpoint()
    if deeper.isEmpty():
        return links
    said = units(known.where("level = 0")).join(deeper.select("scope", "said").distinct(), ["scope", "said"], "left_semi")
    return links.unionByName(best(_latest_originals(said.select(deeper.columns).unionByName(deeper))))


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message: scope, message_id, author, thread_id, reply_to, depth, text.

    ``messages`` has scope (such as a mailbox or list), message_id (increasing in
    time within the scope), author and text. A message replies to the earlier message
    whose own words make up most of what it quotes at the lowest level, and to the
    latest of several; ``thread_id`` is
    the first message of its conversation, ``depth`` the number of replies before
    it, so ordering by (scope, thread_id, depth, message_id) puts every message after
    the one it answers. ``text`` is what the message itself says, and empty if it is
    null or says nothing.

    Messages that quote nothing known start a conversation; so do those with a null
    scope or message_id. Rows that repeat keep one row each; quotations are linked
    with the first of them.
    """
    shared_root(messages.sparkSession)
    messages = messages.select(F.monotonically_increasing_id().alias("row"), "scope", "message_id", "author", F.coalesce("text", F.lit("")).alias("text"))
    # Everything below starts from what is stored here, so rows keep their numbers.
    parts = passages(messages).checkpoint()
    heads = parts.where("level = -1").select("row", "scope", "message_id", "author")
    links = _links(parts)
    tree = heads.join(links, "row", "left").select("row", "message_id", F.col("best.up").alias("parent"), -F.col("best.latest"))
    tree = tree.toDF("row", "message_id", "parent", "reply_to")

    # Each round doubles how far up every message looks.
    up = tree.select("row", F.coalesce("parent", "row").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth")).checkpoint()
    while True:
        above = up.select(F.col("row").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = up.join(above, "top").select("row", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")).checkpoint()
        up = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    roots = heads.select(F.col("row").alias("top"), F.col("message_id").alias("thread_id"))
    own = parts.where("level = 0").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("number", "text"))).alias("own"))
    return (
        heads.join(tree.select("row", "reply_to"), "row").join(up, "row").join(roots, "top").join(own, "row", "left")
        .select("scope", "message_id", "author", "thread_id", "reply_to", "depth", F.coalesce(F.array_join("own.text", "\n"), F.lit("")).alias("text"))
    )
