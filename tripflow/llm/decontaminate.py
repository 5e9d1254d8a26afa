"""Find benchmark passages in training documents, and remove what holds them.

Both sides become lower-cased words.  Every run of ``WINDOW`` words of a
benchmark item is a window; an item of fewer words is one window.  The windows'
hashes are broadcast, each window of each document is looked up as it is
scanned, and hits are then verified word by word, so a hash never decides.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are lower-cased.  Null, empty or wordless texts have no words and
never match.  An item that occurs twice counts once; an item without an id
marks words but is not listed.  Rows that share a document id are judged
together and get the same result each.  Other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import new_run_dir, read_table, written

WINDOW = 10
#: What stands between words, once A to Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Hashes are broadcast up to this many (16 MB of them); more are joined by a shuffle.
MAX_BROADCAST_HASHES = 2_000_000


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _windows(texts: DataFrame, key: str, length: int) -> DataFrame:
    """Every run of ``length`` words: the text's key, the place of the first
    word, the run and its hash.  ``texts`` has the columns ``key`` and ``words``."""
    names = [f"w{i}" for i in range(length)]
    shifted = [F.slice("words", i + 1, F.size("words")).alias(n) for i, n in enumerate(names)]
    runs = (texts.filter(F.size("words") >= length)
            .select(key, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run"))
            .filter(F.col(f"run.{names[-1]}").isNotNull()))
    each = [F.col(f"run.{n}") for n in names]
    return runs.select(key, "place", F.xxhash64(*each).alias("hash"),
                       F.array(*each).alias("gram"))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items with the ids of the items that hold it."""
    split = items.withColumn("n", F.least(F.size("words"), F.lit(window))).filter("n > 0")
    sizes = [r["n"] for r in split.select("n").distinct().collect()]  # at most `window` numbers
    grams = None
    for n in sorted(sizes):
        found = _windows(split.filter(F.col("n") == n), "item", n)
        grams = found if grams is None else grams.unionByName(found)
    if grams is None:
        grams = _windows(split, "item", window)
    return grams.groupBy("hash", "gram").agg(F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """One row per document that holds a window of an item: ``n_hit``, its
    words inside such windows, and ``items``, the ids found, sorted as strings."""
    run_dir = new_run_dir(docs.sparkSession, "passages")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             words(F.col(item_text_col)).alias("words"))
    grams = written(_item_windows(items, window), f"{run_dir}/grams")
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    hashes = grams.select("hash", F.size("gram").alias("n")).distinct()
    if hashes.count() <= MAX_BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    hits = None
    for (n,) in grams.select(F.size("gram")).distinct().sort(F.size("gram")).collect() or [(window,)]:
        found = _windows(texts, "id", n).join(hashes.filter(F.col("n") == n).drop("n"), "hash")
        hits = found if hits is None else hits.unionByName(found)
    hits = written(hits, f"{run_dir}/hits")

    verified = (hits.join(grams.withColumnRenamed("gram", "held"), "hash")
                .filter(F.col("gram") == F.col("held"))
                .select("id", "place", (F.col("place") + F.size("gram")).alias("end"), "items")
                .distinct())
    # Windows overlap; each adds only the words beyond those before it.
    earlier = (Window.partitionBy("id").orderBy("place", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("place", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return (verified.withColumn("added", F.greatest(F.col("end") - reached, F.lit(0)))
            .groupBy("id").agg(F.sum("added").alias("n_hit"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
                               .alias("items"))
            .withColumnRenamed("id", id_col))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        **options) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item, all columns as they are."""
    found = find_passages(docs, benchmark, id_col=id_col, **options)
    return docs.join(found.select(id_col), id_col, "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it stands in the benchmark, and in which items."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    sized = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(found, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
