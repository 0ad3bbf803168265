"""Near-duplicate lines by their deletion neighbourhood: two lines are one edit apart if deleting a character
from one or both leaves the same text.

Each line emits the hash of every variant with one character deleted, and equal variants meet in a join.
A variant's hash takes the hashes of its characters with their positions together by XOR, so
running XORs give all variants of a line in one pass, however long it is. Of two lines one edit apart, one half
of the line is the same in both: lines that share no half with another emit nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.tables import keep, read

#: Lines that make up more than one in so many of all lines are looked up in a broadcast table.
COMMON = 1_000


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def halves(line: Column) -> Column:
    """Hashes of the line's first and last half, for both lengths that half a line of this or the next length has."""
    length = F.length(line)
    sizes = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)))
    return F.flatten(F.transform(sizes, lambda n: F.array(
        F.xxhash64(F.lit("start"), n, F.substr(line, F.lit(1), n.cast("int"))),
        F.xxhash64(F.lit("end"), n, F.substr(line, (length - n + 1).cast("int"), n.cast("int"))))))


def variants(lines: DataFrame) -> DataFrame:
    """The hash of each line (``id``, ``line``) and of its variants with one character deleted.

    Adds ``at``, the deleted character's position or 0 for none, and ``variant``; drops ``line``.
    """
    others = [c for c in lines.columns if c != "line"]
    whole = lines.repartition("id")  # deals out lines rather than, for the windows below, characters
    characters = whole.select(*others, F.posexplode(F.split("line", "")).alias("before", "character"))
    at = F.col("before") + 1
    characters = characters.where("character != ''").select(
        *others, at.alias("at"), F.xxhash64("character", at).alias("here"), F.xxhash64("character", "before").alias("moved"))
    until = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = Window.partitionBy("id")
    hashes = characters.withColumns({"start": F.bit_xor("here").over(until), "done": F.bit_xor("moved").over(until)})
    hashes = hashes.withColumns({"whole": F.bit_xor("here").over(line), "all": F.bit_xor("moved").over(line)})
    deleted = F.col("start").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("all").bitwiseXOR(F.col("done")))
    rows = F.array(F.struct("at", deleted.alias("variant")))
    itself = F.array(F.struct(F.lit(0).alias("at"), F.col("whole").alias("variant")))
    made = F.explode(F.when(F.col("at") == 1, F.concat(rows, itself)).otherwise(rows)).alias("made")
    return hashes.select(*others, made).select(*others, "made.*")


def near_lines(lines: DataFrame) -> DataFrame:
    """Ids of distinct lines (``id``, ``place``, ``line``) that are one edit from a line at an earlier ``place``.

    Variants of distinct lines are equal for at most as many lines as there are characters, so no group of them is
    large. Lines that lost a character at the same position, or one of which lost none, are one edit apart.
    """
    variant = Window.partitionBy("variant")
    rows = variants(lines).withColumns({
        "same": F.min_by("id", "place").over(Window.partitionBy("variant", "at")),
        "shorter": F.min_by("id", F.when(F.col("at") == 0, F.col("place"))).over(variant),
        "longer": F.min_by("id", F.when(F.col("at") > 0, F.col("place"))).over(variant)})
    partners = F.when(F.col("at") > 0, F.array("same", "shorter")).otherwise(F.array("longer"))
    pairs = rows.select("id", F.explode(partners).alias("other")).where("other IS NOT NULL AND id != other").distinct()
    other = lines.select(F.col("id").alias("other"), F.col("place").alias("other_place"), F.col("line").alias("other_line"))
    checked = pairs.join(lines, "id").join(other, "other").where("other_place < place")
    return checked.where(F.levenshtein("line", "other_line", 1) >= 0).select("id").distinct()


def dedup_lines(df: DataFrame, least: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each line that an earlier line repeats, exactly or, from ``least`` characters on, with one edit.

    Order is by ``id_col``, then by line. Gives ``doc_id``, ``text`` without the dropped lines, ``n_lines`` (before)
    and ``n_dropped``. Blank lines stay. A null text counts as empty. Rows without an id are left out. Rows with
    equal ids are documents of their own, except where the text is equal too: those are one, and each gets its result.
    A line that goes counts for later ones as well, so a chain of lines one edit apart leaves its first only.
    """
    documents = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    documents = documents.withColumn("version", F.xxhash64("text"))
    lines = documents.select("doc_id", "version", F.posexplode(split_lines(F.col("text"))).alias("at_line", "line"))
    blank = F.concat_ws("\n", F.lit("blank"), "doc_id", "version", "at_line")  # no line holds a line break
    lines = lines.withColumn("id", F.unhex(F.md5(F.when(F.trim("line") == "", blank).otherwise(F.col("line")))))
    place = F.struct("doc_id", "version", "at_line")
    found = keep(lines.select("id", place.alias("place"), F.when(F.length("line") >= least, halves(F.col("line"))).alias("halves")),
                 "lines")
    firsts = keep(found.groupBy("id").agg(F.min("place").alias("place"), F.count("*").alias("times"),
                                          F.any_value("halves").alias("halves")), "distinct-lines")

    half = firsts.select("id", F.explode("halves").alias("half"))
    shared = half.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    candidates = half.join(shared, "half", "left_semi").select("id").distinct()
    candidates = firsts.join(candidates, "id", "left_semi").select("place.*", "place")
    near = near_lines(keep(lines.join(candidates, ["doc_id", "version", "at_line"]).select("id", "place", "line").distinct(), "near-lines"))

    fate = firsts.join(near.withColumn("near", F.lit(True)), "id", "left").where("near OR times > 1")
    fate = keep(fate.select("id", "times", F.when(F.col("near").isNull(), F.col("place")).alias("stays"),
                            F.lit(True).alias("repeated")), "line-fates")
    # Common lines, fewer than COMMON, are looked up first; their rows then go on by place, not all to one task.
    total = firsts.agg(F.sum("times")).first()[0] or 0
    common = fate.where(F.col("times") * COMMON > total).select("id", F.col("stays").alias("first"), F.lit(True).alias("common"))
    found = found.select("id", "place").join(F.broadcast(common), "id", "left")
    found = found.withColumn("id", F.when(F.col("common"), F.unhex(F.md5(F.concat(F.lit("\n"), F.to_json("place"))))).otherwise(F.col("id")))
    known = F.coalesce(F.col("common"), F.col("repeated"), F.lit(False))
    stays = ~known | F.coalesce(F.col("place") == F.coalesce("first", "stays"), F.lit(False))
    marked = found.join(fate, "id", "left").select("place.*", stays.alias("stay"))
    marks = marked.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("at_line", "stay"))).alias("marks"))
    kept = F.filter(split_lines(F.col("text")), lambda _, i: F.get("marks", i)["stay"])
    dropped = F.size(F.filter("marks", lambda mark: ~mark["stay"]))
    return documents.join(marks, ["doc_id", "version"]).select("doc_id", F.array_join(kept, "\n").alias("text"),
                                                  F.size("marks").alias("n_lines"), dropped.alias("n_dropped"))


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that the corpus repeats, with one edit or none, from all documents."""
    return dedup_lines(read(spark, folder, "documents"))
