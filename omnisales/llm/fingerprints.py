"""Document fingerprints by winnowing, in built-in Spark functions alone.

Every run of ``GRAM`` words is hashed. In every window of ``WINDOW`` such hashes
the smallest is picked, the rightmost of equals, and kept with its position. Two
texts that share ``GRAM + WINDOW - 1`` words in a row share a fingerprint of
them, wherever they stand, and shorter overlaps than ``GRAM`` words never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnisales.llm.corpus import read_table

GRAM = 2
WINDOW = 4
# A pick is a hash in the upper bits and, below it, how far its position is from the largest one.
POSITION_BITS = 24
LAST_POSITION = (1 << POSITION_BITS) - 1


def _neighbours(array: str, step: int, combine) -> Column:
    """``combine`` of every item and the one ``step`` places on; an array without such pairs stays as it is."""
    values = F.col(array)
    pairs = F.size(values) - step
    joined = F.zip_with(F.slice(values, 1, F.greatest(pairs, F.lit(0))), F.slice(values, 1 + step, F.greatest(pairs, F.lit(0))), combine)
    return F.when(pairs > 0, joined).otherwise(values)


def add_picks(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Adds the array of winnowed picks of a text column. Null texts and texts without words have none."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    docs = docs.withColumn(out, F.transform(words, lambda w: F.xxhash64(w)))
    reach = 1
    while reach < GRAM:
        docs = docs.withColumn(out, _neighbours(out, reach, lambda a, b: F.xxhash64(a, b)))
        reach *= 2
    placed = lambda h, i: h.bitwiseAND(F.lit(~LAST_POSITION)).bitwiseOR(F.lit(LAST_POSITION) - i.cast("long").bitwiseAND(F.lit(LAST_POSITION)))
    docs = docs.withColumn(out, F.transform(out, placed))
    reach = 1
    while reach < WINDOW:
        docs = docs.withColumn(out, _neighbours(out, reach, lambda a, b: F.least(a, b)))
        reach *= 2
    return docs.withColumn(out, F.array_distinct(out))


def fingerprint(picks: str) -> Column:
    """Picks as text: the hash in ten hexadecimal digits, ``@`` and the position, in the order of the document."""
    one = lambda p: F.concat_ws("@", F.hex(F.shiftrightunsigned(p, POSITION_BITS)), F.lit(LAST_POSITION) - p.bitwiseAND(F.lit(LAST_POSITION)))
    return F.array_join(F.transform(picks, one), " ")


def hash_set(picks: str) -> Column:
    """The distinct hashes of picks, without their positions."""
    return F.array_distinct(F.transform(picks, lambda p: F.shiftright(p, POSITION_BITS)))


def likeness(a: str, b: str) -> Column:
    """Shared part of two sets of hashes, from 0 to 1. Two empty sets are alike."""
    together = F.size(F.array_union(a, b))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / together)


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and its ``hashes`` for every document."""
    picked = add_picks(docs.select("doc_id", "text"), "text", "picks")
    return picked.select("doc_id", fingerprint("picks").alias("fingerprint"), hash_set("picks").alias("hashes"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``stretch``, ``guest`` and the ``next_text`` in ascending order of ids.

    The ids are cut into as many stretches as there are shuffle partitions, and
    the first document of each also visits the stretch before it as its last
    row, a ``guest``. So every document but a guest has its follower at hand,
    and no stretch needs another. The last document is followed by the first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.where("doc_id is not null").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    bounds = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))) if cuts else F.array().cast("array<bigint>")
    # Rows without id come first.
    stretch = F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(0))
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("stretch", F.when(F.col("doc_id").isNull(), 0).otherwise(stretch))
    tie = F.xxhash64("text")
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", tie.alias("tie"))).alias("first")
    # One small row per stretch: its first document, and the stretch that this one visits.
    before = F.coalesce(F.lag("stretch").over(Window.orderBy("stretch")), F.max("stretch").over(Window.partitionBy(F.lit(1))))
    heads = placed.groupBy("stretch").agg(first).select(F.col("stretch").alias("home"), "first", before.alias("visits"))
    is_head = (F.col("stretch") == F.col("home")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (tie == F.col("first.tie"))
    guests = placed.join(F.broadcast(heads), is_head).select("doc_id", "text", F.col("visits").alias("stretch"), F.lit(True).alias("guest"))
    everyone = placed.withColumn("guest", F.lit(False)).unionByName(guests)
    following = Window.partitionBy("stretch").orderBy("guest", F.col("doc_id").asc_nulls_first(), tie)
    return everyone.withColumn("next_text", F.lead("text").over(following))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the copy, the last quarter of the code points gives way to the beginning
    of the next document. ``near_edited`` compares the text with it, and
    ``near_next`` compares the text with the next document.
    """
    pairs = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = pairs.withColumn("edited", F.when(~F.col("guest"), edited)).drop("next_text")
    picked = add_picks(add_picks(pairs, "text", "picks"), "edited", "edited_picks")
    hashed = picked.select(
        "doc_id", "n_chars", "stretch", "guest", F.xxhash64("text").alias("tie"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("picks").alias("fingerprint"), fingerprint("edited_picks").alias("edited_fingerprint"),
        hash_set("picks").alias("own"), hash_set("edited_picks").alias("changed"),
    )
    following = Window.partitionBy("stretch").orderBy("guest", F.col("doc_id").asc_nulls_first(), "tie")
    return hashed.withColumn("next", F.lead("own").over(following)).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and compare each with its edited copy and its successor."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
