"""Find benchmark passages inside documents, exact or slightly changed.

A window that is similar enough to an item shares at least one of the item's rarest
shingles, however they are chosen; those propose the windows to look at, each for its own
item. Windows get a SimHash fingerprint of their words. Fingerprints are cut into one block
more than the Hamming radius, so two within the radius agree in a block at least: joining
on item and block finds them all. Candidates are then verified by the exact similarity of
their shingles, weighted by how often each occurs. Everything is expressed with DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winscore.llm.runtime import read_documents, written

SHINGLE = 5
SIMILARITY = 0.75
#: Fingerprints of 64 bits that differ in at most this many are compared exactly.
RADIUS = 20
BLOCK_BITS = 64 // (RADIUS + 1)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, lower-cased."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def shingles(hashes: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words, in order; of fewer words, the whole sequence as one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - SHINGLE, F.lit(0)))
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)]))
    return F.when(F.size(hashes) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def fingerprint(words: str) -> Column:
    """SimHash of an array column of word hashes: each bit is the majority of the words' bits."""
    ones = f"aggregate({words}, 0, (n, w) -> n + getbit(w, b))"
    bit = f"if(2 * {ones} > size({words}), shiftleft(1L, b), 0L)"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (acc, b) -> acc | {bit})")


def with_blocks(df: DataFrame) -> DataFrame:
    """One row per block of the column ``fingerprint``."""
    mask = (1 << BLOCK_BITS) - 1
    block = F.expr(f"transform(sequence(0, {RADIUS}), k -> shiftright(fingerprint, k * {BLOCK_BITS}) & {mask}L)")
    return df.select("*", F.posexplode(block).alias("block", "block_value"))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over total shingle occurrences of two array columns, at most as often as either has each."""
    shared = f"aggregate(array_intersect({a}, {b}), 0, (n, s) -> n + least(size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"
    return F.expr(f"transform(array({shared}), n -> n / (size({a}) + size({b}) - n))[0]")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with words, each with a key of its own, its fingerprint and its shingles."""
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", word_hashes(F.col("text")).alias("words")).distinct()
    items = items.select("item_id", "words", F.size("words").alias("length"), shingles(F.col("words")).alias("item_shingles"))
    items = items.where("length > 0").withColumn("fingerprint", fingerprint("words"))
    return written(items.select(F.xxhash64("item_id", "words").alias("item"), *items.drop("words").columns), "benchmark-items")


def telling_shingles(items: DataFrame) -> DataFrame:
    """The rarest shingles of every item, one more than a similar window can lack: shingle, item, at.

    A window has no more words than the item, so at ``SIMILARITY`` it shares at least that
    part of the item's shingles. Wording that many items have in common is seldom among them.
    """
    places = items.select("item", F.posexplode("item_shingles").alias("at", "shingle"))
    uses = places.groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("item").orderBy("uses", "shingle", "at")
    total = F.count("*").over(Window.partitionBy("item"))
    ranked = places.join(uses, "shingle").select("shingle", "item", "at", F.row_number().over(rarest).alias("rank"), total.alias("total"))
    return written(ranked.where(F.col("rank") <= F.floor(F.col("total") * (1 - SIMILARITY)) + 1).drop("rank", "total"), "benchmark-shingles")


def propose_windows(hashed: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows around shared telling shingles: doc_id, item, start, length, window (word hashes).

    Where words were added or left out, the parts of a passage stand differently against
    the item; windows begin wherever a shared shingle near the telling one places them, and
    everywhere between. At both ends of a text, windows may reach beyond it and hold fewer words.
    """
    found = hashed.select("doc_id", "content", F.posexplode(shingles(F.col("words"))).alias("position", "shingle"))
    found = found.join(telling_shingles(items), "shingle")
    found = written(found.select("doc_id", "content", "item", (F.col("position") - F.col("at")).alias("near")).distinct(), "benchmark-places")
    places = found.withColumnsRenamed({"doc_id": "_doc", "content": "_content"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("content") == F.col("_content"))
    # The few places are joined first, so that texts without any need not move.
    around = hashed.join(places, same).join(items.select("item", "length", "item_shingles"), "item")
    around = around.withColumn("slack", F.ceil(F.col("length") / 4).cast("int"))
    around = around.withColumn("first", F.greatest(F.col("near") - F.col("slack"), F.lit(0)))
    around = around.withColumn("around", F.expr("slice(words, first + 1, near - first + length + slack)")).withColumn("own", shingles(F.col("around")))
    placed = "transform(own, (s, i) -> if(array_contains(item_shingles, s), first + i + 1 - cast(array_position(item_shingles, s) as int), null))"
    around = around.withColumn("placed", F.expr(f"array_append(filter({placed}, p -> abs(p - near) <= slack), near)"))
    earliest = "if(first = 0, -slack, array_min(placed))"
    latest = "if(near + length + slack > size(words), near + slack, array_max(placed))"
    start = F.explode(F.expr(f"sequence({earliest}, {latest})")).alias("start")
    starts = around.select("doc_id", "item", "length", "first", "around", start)
    window = F.expr("slice(around, greatest(start, 0) - first + 1, length + least(start, 0))")
    return starts.select("doc_id", "item", "start", "length", window.alias("window"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, start (word), length, similarity.

    One row per pair, for its most similar window. ``docs`` needs doc_id and text, and
    ``benchmark`` item_id and text. Rows with equal doc_id count as one document, and so do
    those without an id; null and empty texts hold nothing. Clean documents have no row.
    Texts are read whole, however long. An item of fewer than ``SHINGLE`` words says too
    little inside a text: it is found where it is the whole text.
    """
    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("words")).withColumn("content", F.xxhash64("words"))
    items = benchmark_items(benchmark)
    windows = propose_windows(hashed, items).withColumn("fingerprint", fingerprint("window")).where("size(window) > 0")
    windows = written(windows.withColumn("own", shingles(F.col("window"))).drop("window").distinct(), "benchmark-windows")
    near = with_blocks(windows).alias("w").join(with_blocks(items).alias("i"), ["item", "block", "block_value"])
    near = near.where(F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= RADIUS)
    # A pair may agree in several blocks; it is verified where it agrees first.
    difference = "shiftright(w.fingerprint ^ i.fingerprint, k * {0}) & {1}L".format(BLOCK_BITS, (1 << BLOCK_BITS) - 1)
    near = near.where(F.expr(f"forall(sequence(0, {RADIUS}), k -> k >= block or ({difference}) <> 0)"))
    compared = near.select("doc_id", "item_id", "start", "w.length", "own", "item_shingles")
    compared = compared.withColumn("similarity", weighted_similarity("own", "item_shingles")).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by(F.struct("start", "length", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, unchanged.

    Each row is judged by its own text, also where several have the same doc_id or none.
    """
    row = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text"))
    found = find_passages(docs.select(row.alias("doc_id"), "text"), benchmark)
    found = written(found.select(F.col("doc_id").alias("_found")).distinct(), "contaminated")
    return docs.join(found, row.eqNullSafe(found["_found"]), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of the folder."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_passages(read_documents(spark, folder, "doc_id", "text"), benchmark)
