"""Benchmark decontamination: training texts that hold passages of test items.

A test item counts as present where 13 of its consecutive words occur in a
text (or all its words, if it has fewer).  Reading every 13-word window of the
training texts would hash each word 13 times.  Instead each text is cut into
blocks of seven words: any 13-word window holds one whole block.  Blocks are
looked up in a broadcast hash table of the items' seven-word runs, and each hit
is verified by comparing the words around it, to the left and right.

Everything runs as DataFrame expressions, in one scan of the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Item runs are broadcast up to this many bytes; beyond it the lookup is a shuffled join.
BROADCAST_BYTES = 100_000_000
RUN_OVERHEAD = 64


def _words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; A-Z still separate from a-z, so capitals must be lowered later."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def _runs(words: str, window: int) -> str:
    """SQL for the runs to look up: position, hash of the run, words around it, words before it among these.

    A run has half the window's words, rounded up, so that runs laid end to
    end always put one whole run into every window.
    """
    run = (window + 1) // 2
    around = window - run
    return f"""
        transform(
            filter(sequence(0, size({words}), {{step}}), s -> s + {run} <= size({words})),
            s -> named_struct(
                'window', {window},
                'pos', s,
                'run', xxhash64({window}, lower(concat_ws(' ', slice({words}, s + 1, {run})))),
                'around', concat_ws(' ', slice({words}, greatest(s - {around}, 0) + 1, least(s, {around}) + {run + around})),
                'before', least(s, {around})))"""


def _same_prefix(left: str, right: str) -> str:
    """SQL for the number of leading elements that two arrays share."""
    same = f"zip_with({left}, {right}, (x, y) -> coalesce(x = y, false))"
    return f"coalesce(nullif(array_position({same}, false), 0) - 1, size({same}))"


def item_runs(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """The items' runs at every offset with their surroundings, and the window lengths that occur (at most 13)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    items = items.where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    parts = [
        items.where(F.col("length") == n).select("item", F.explode(F.expr(_runs("words", n).format(step=1))).alias("r"))
        for n in lengths
    ]
    if not parts:
        return items.select("item"), []
    runs = reduce(DataFrame.union, parts).select("item", "r.run", F.translate("r.around", UPPER, LOWER).alias("i_around"), F.col("r.before").alias("i_before"))
    return runs.groupBy("run", "i_around", "i_before").agg(F.collect_set("item").alias("items")), lengths


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the benchmark items whose passages it holds.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (ids as text, sorted) and ``spans`` (array of start and end word
    positions, end exclusive, which can overlap).  A text or item that is NULL
    or has no word matches nothing; an item on several rows counts once; each
    repeated row of ``docs`` gets its own result; other columns are ignored.
    """
    runs, lengths = item_runs(benchmark)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    texts = texts.withColumn("n_words", F.size("words").cast("long"))
    if not lengths:
        nothing = "array<struct<start:int,end:int>>"
        return texts.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"), F.array().cast(nothing).alias("spans"))
    # One more entry for each text keeps texts without a run; its hash matches no item.
    whole = "array(named_struct('window', 0, 'pos', -1, 'run', xxhash64(0, row), 'around', cast(null as string), 'before', 0))"
    entries = ", ".join([whole, *(_runs("words", n).format(step=(n + 1) // 2) for n in lengths)])
    looked = texts.select("doc_id", "row", "n_words", F.explode(F.expr(f"concat({entries})")).alias("r")).select("doc_id", "row", "n_words", "r.*")
    # A text without spaces is one word, so the number of runs says little about their size.
    width = F.octet_length("i_around") + F.octet_length(F.array_join("items", ",")) + F.lit(RUN_OVERHEAD)
    table = F.broadcast(runs) if runs.agg(F.sum(width)).first()[0] <= BROADCAST_BYTES else runs
    found = looked.join(table, "run", "left").where("pos < 0 or items is not null")
    run = F.expr("(window + 1) div 2")
    found = (
        found.withColumn("run_words", run)
        .withColumn("d", F.split(F.translate("around", UPPER, LOWER), " "))
        .withColumn("i", F.split("i_around", " "))
        .withColumn("left", F.expr(_same_prefix("reverse(slice(d, 1, before))", "reverse(slice(i, 1, i_before))")))
        .withColumn("right", F.expr(_same_prefix("slice(d, before + 1, size(d))", "slice(i, i_before + 1, size(i))")))
        .withColumn("hit", F.expr("pos >= 0 and right >= run_words and left + right >= window"))
    )
    span = F.struct((F.col("pos") - F.col("left")).cast("int").alias("start"), (F.col("pos") + F.col("right")).cast("int").alias("end"))
    by_text = found.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("hit"), F.col("items")))))).alias("items"),
    )
    covered = """
        aggregate(spans, named_struct('n', 0L, 'reach', 0),
            (a, s) -> named_struct('n', a.n + greatest(s.end - greatest(s.start, a.reach), 0), 'reach', greatest(a.reach, s.end)),
            a -> a.n)"""
    return by_text.select("doc_id", "n_words", F.expr(covered).alias("n_hit"), "items", "spans")


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """Whether at least a twentieth of a text's words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose text is contaminated.

    Texts are told apart by a hash, so other texts of the same id stay.
    """
    marked = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    bad = find_contamination(marked, benchmark).where(is_contaminated()).select(F.col("doc_id").alias("_contaminated")).distinct()
    return docs.join(bad, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_contaminated"), "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; texts without a passage stay as they are.

    Rows are matched by ``doc_id``, which must be unique here.
    """
    spans = find_contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id"), F.col("spans").alias("_spans"))
    parts = r"regexp_extract_all(text, '(?s)[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+', 0)"
    rest = F.expr(f"array_join(filter({parts}, (p, k) -> not exists(_spans, s -> k >= s.start and k < s.end)), '')")
    text = F.when(F.col("_spans").isNotNull(), rest).otherwise(F.col("text"))
    return docs.join(spans, "doc_id", "left").withColumn("text", text).select(docs.columns)
