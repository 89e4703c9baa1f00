"""Benchmark decontamination: find documents that repeat passages of evaluation items.

An exact set join between the windows of the items and all documents. A window occurs in a
document only if all its shingles do, so it is enough to join on one shingle of each window:
the one that is rarest in the documents. A shared shingle fixes where the window would have
to lie; if it fits into the document there, its words are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import letter_split, read_documents, text_function
from auditlens.sources.tables import read_table

Words = tuple[bytes, ...]


def shingles(words: list[bytes] | Words, size: int) -> Iterator[Words]:
    """Each run of ``size`` consecutive words."""
    return zip(*(words[k:] for k in range(size)))


def item_windows(items: list[tuple], window: int) -> dict[Words, set[str]]:
    """Each run of ``window`` words of the items, with the ids of its items; a shorter item is one window."""
    found = defaultdict(set)
    for item_id, text in items:
        words = letter_split(text)
        if words:
            for run in shingles(words, min(window, len(words))):
                found[run] |= {item_id} - {None}
    return dict(found)


def count_shingles(docs: DataFrame, text_col: str, wanted: set[Words]) -> Counter:
    """How often each of the wanted shingles occurs in all documents."""
    numbers = docs.sparkSession.sparkContext.broadcast({shingle: k for k, shingle in enumerate(sorted(wanted))})

    def count(batches):
        known = numbers.value
        sizes = {len(shingle) for shingle in known}
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = letter_split(text.as_py())
                for size in sizes:
                    counts.update([s for s in shingles(words, size) if s in known])
        yield pa.RecordBatch.from_pydict({"shingle": pa.array([known[s] for s in counts], pa.int64()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    rows = (docs.select(text_col).mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).collect())
    names = sorted(wanted)
    return Counter({names[row.shingle]: row.n for row in rows})


def _prefix_index(windows: dict[Words, set[str]], counts: Counter, shingle: int) -> dict:
    """For the rarest shingle of each window: its place in the window, the window's words and items."""
    index = defaultdict(list)
    for words, items in windows.items():
        parts = list(shingles(words, min(shingle, len(words))))
        place = min(range(len(parts)), key=lambda k: (counts[parts[k]], parts[k]))
        index[parts[place]].append((place, words, sorted(items)))
    return dict(index)


def _occurrences(words: list[bytes], index: dict, sizes: set[int]) -> tuple[list[dict], list[str]]:
    """The stretches of words that windows cover, merged, and the items of these windows."""
    covered, items = [], set()
    for size in sizes:
        for at, shingle in enumerate(shingles(words, size)):
            for place, window, owners in index.get(shingle, ()):
                start = at - place
                end = start + len(window)
                if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                    covered.append((start, end))
                    items.update(owners)
    merged = []
    for start, end in sorted(covered):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged, sorted(items)


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = 13, shingle: int = 3, into: str = "contamination",
                       block_bytes: int = 32 << 20) -> DataFrame:
    """Add a column that tells which words of each document occur in items.

    Its fields: n_words; spans, the covered stretches of words (end exclusive); items, the ids of the items
    found, as text. Rows and other columns stay as they are; a column named ``into`` is replaced. A null or
    empty text has no words. Items without words are never found; those without an id cover words, but aren't
    listed; repeated items count once. Items are broadcast in blocks of about ``block_bytes`` of text, and each
    block reads the documents once: a large set of items takes more passes, not more memory.
    """
    size = items.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = 1 + size // block_bytes
    rows = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    found = []
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = item_windows([tuple(row) for row in part.collect()], window)
        wanted = {s for words in windows for s in shingles(words, min(shingle, len(words)))}
        counts = count_shingles(docs, text_col, wanted) if wanted else Counter()
        index = docs.sparkSession.sparkContext.broadcast(_prefix_index(windows, counts, shingle))

        def search(index=index):
            known = index.value
            sizes = {len(s) for s in known}

            def per_text(texts):
                result = []
                for text in texts:
                    words = letter_split(text)
                    spans, ids = _occurrences(words, known, sizes)
                    result.append({"n_words": len(words), "spans": spans, "items": ids})
                return result

            return per_text

        ddl = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"
        found.append(text_function(ddl, search)(F.col(text_col)))
    names = [f"{into}__{k}" for k in range(blocks)]
    result = docs.withColumns(dict(zip(names, found)))
    merged = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"),
                      F.array_sort(F.flatten(F.array(*[f"{n}.spans" for n in names]))).alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{n}.items" for n in names])))).alias("items"))
    return result.withColumn(into, merged).drop(*names)


def covered_words(spans: str) -> F.Column:
    """Number of words that lie in at least one of the sorted spans."""
    return F.expr(f"""aggregate({spans}, struct(0L AS n, 0 AS upto),
        (s, x) -> struct(s.n + greatest(0, x.end - greatest(x.start, s.upto)) AS n, greatest(s.upto, x.end) AS upto),
        s -> s.n)""")


def is_contaminated(n_hit: str, n_words: str, share: float = 0.05) -> F.Column:
    """Whether items cover a noteworthy share of a document's words."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * round(1 / share) >= F.col(n_words))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that benchmark items cover, and a digest of the items found."""
    found = find_contamination(read_documents(spark, data_dir).select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    return (found.select("doc_id", F.col("contamination.n_words").alias("n_words"),
                         covered_words("contamination.spans").alias("n_hit"),
                         F.size("contamination.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", is_contaminated("n_hit", "n_words")))
