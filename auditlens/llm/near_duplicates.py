"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets, as connected groups.

Documents with the same words form one class. The classes' signatures are cut into bands, and
classes that agree on a band share a bucket. A bucket's pairs are never all made: first each
member is compared with one representative, and only where a bucket still holds several groups
are its members compared further, until every pair is either checked or known to be connected.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.common import read_documents, space_split, written
from auditlens.llm.components import connected_components


@dataclass(frozen=True)
class MatchSettings:
    """words: of a shingle. percent: least similarity (shared over all distinct shingles) of linked documents.

    bands of rows minima each: with 40 bands of 6, two documents of similarity 0.8 share a bucket with a chance
    of 99.9995 %, and two of similarity 0.3 with one of 3 %. block: members of a bucket compared in one task.
    """

    words: int = 2
    percent: int = 80
    bands: int = 40
    rows: int = 6
    block: int = 1000


def shingle_set(text: str | None, size: int) -> frozenset:
    """The distinct runs of ``size`` words; a shorter text is one run, and one without words has none."""
    words = space_split(text)
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[k:] for k in range(size))))


class MinHasher:
    """Minima of universal hash functions over the shingles of a text, as one number per band."""

    def __init__(self, settings: MatchSettings, seed: int = 11):
        draw = np.random.default_rng(seed)
        n = settings.bands * settings.rows
        self._settings = settings
        self._factors = (draw.integers(0, 1 << 31, (n, 1)) * 2 + 1).astype(np.uint32)
        self._offsets = draw.integers(0, 1 << 32, (n, 1)).astype(np.uint32)
        self._mix = (draw.integers(0, 1 << 62, settings.words) * 2 + 1).astype(np.uint64)
        self._row_mix = (draw.integers(0, 1 << 62, settings.rows) * 2 + 1).astype(np.uint64)

    def bands(self, words: list[bytes]) -> list[int]:
        codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        size = min(self._settings.words, len(words))
        runs = sum(codes[k:len(codes) - size + k + 1] * self._mix[k] for k in range(size))
        runs = ((runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(runs), 4096):
            np.minimum(least, (self._factors * runs[at:at + 4096] + self._offsets).min(1), out=least)
        rows = least.reshape(self._settings.bands, -1).astype(np.uint64)
        keys = ((rows + np.uint64(1)) * self._row_mix).sum(1, dtype=np.uint64)
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(len(rows), dtype=np.uint64)
        return keys.view(np.int64).tolist()


def sketch(docs: DataFrame, settings: MatchSettings) -> DataFrame:
    """Per row of (doc_id, text): the size of its shingle set, a digest of its words, and its bands."""
    def rows(batches):
        hasher = MinHasher(settings)
        for batch in batches:
            table = {"n_shingles": [], "digest": [], "bands": []}
            for text in batch.column(1):
                words = space_split(text.as_py())
                table["n_shingles"].append(len(set(zip(*(words[k:] for k in range(settings.words))))) or bool(words))
                table["digest"].append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
                table["bands"].append(hasher.bands(words) if words else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(int, table["n_shingles"]), pa.int64()), pa.array(table["digest"], pa.binary()),
                 pa.array(table["bands"], pa.list_(pa.int64()))], ["doc_id", *table])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {id_type}, n_shingles long, digest binary, bands array<long>")


def similar(a: frozenset, b: frozenset, percent: int) -> bool:
    shared = len(a & b)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _check_pairs(pairs: DataFrame, texts: DataFrame, settings: MatchSettings) -> DataFrame:
    """Those (a, b) whose texts are similar."""
    def confirmed(firsts, seconds):
        kept = None, None  # many pairs in a row share their first text
        for a, b in zip(firsts, seconds):
            a, b = a.as_py(), b.as_py()
            if a != kept[0]:
                kept = a, shingle_set(a, settings.words)
            yield similar(kept[1], shingle_set(b, settings.words), settings.percent)

    def check(batches):
        for batch in batches:
            found = pa.array(confirmed(batch.column(2), batch.column(3)), pa.bool_())
            yield batch.select(["a", "b"]).filter(found)

    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, pairs.schema)


def link_members(ids: list, groups: list, is_other: list[bool], texts: list[str], settings: MatchSettings) -> list[tuple]:
    """Links that connect whatever similar texts connect, between the others and all members of a bucket.

    Lists of the members that hold a shingle give the sizes of all intersections with one member at once.
    """
    root = {group: group for group in groups}

    def find(group):
        while root[group] != group:
            root[group] = group = root[root[group]]
        return group

    numbers: dict = {}
    sets = [[numbers.setdefault(shingle, len(numbers)) for shingle in shingle_set(text, settings.words)] for text in texts]
    sizes = np.array([len(own) for own in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.array([shingle for own in sets for shingle in own], np.int64)
    holders = np.split(owners[np.argsort(shingles, kind="stable")], np.cumsum(np.bincount(shingles)))
    links = []
    for k in np.flatnonzero(np.array(is_other) & (sizes > 0)).tolist():
        shared = np.bincount(np.concatenate([holders[shingle] for shingle in sets[k]]), minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= settings.percent * (sizes + sizes[k] - shared)).tolist():
            a, b = find(groups[k]), find(groups[j])
            if a != b:
                root[a] = b
                links.append((ids[k], ids[j]))
    return links


def _link_mixed_buckets(members: DataFrame, texts: DataFrame, settings: MatchSettings) -> DataFrame:
    """Links (a, b) missing between members (key, id, component) of buckets that hold several components.

    Within a bucket, everything outside its largest component is compared with all members. Both sides are cut
    into blocks, so a task holds two blocks however large the bucket is.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    buckets = (parts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
               .where("main.n < n AND n > 2")  # the one pair of a bucket of two is already checked
               .select("key", F.col("main.component").alias("main"), F.ceil(F.col("n") / settings.block).alias("blocks"),
                       F.ceil((F.col("n") - F.col("main.n")) / settings.block).alias("other_blocks")))
    mixed = members.join(buckets, "key").withColumn("other", F.col("component") != F.col("main"))

    def placed(rows: DataFrame, own: str, across: str, is_other: bool) -> DataFrame:
        own_number = {"blocks": "i", "other_blocks": "j"}
        return rows.select("key", "id", "component", F.lit(is_other).alias("other"),
                           F.pmod(F.xxhash64("id"), own).alias(own_number[own]),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1)).alias(own_number[across]))

    cells = placed(mixed.where("NOT other"), "blocks", "other_blocks", False)
    others = mixed.where("other")
    cells = cells.unionByName(placed(others, "other_blocks", "blocks", True))
    # Others are compared with each other too: they also stand on the side of all members.
    cells = cells.unionByName(placed(others.where("other_blocks > 1"), "blocks", "other_blocks", False))

    def link(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        links = link_members(rows["id"], rows["component"], rows["other"], rows["text"], settings)
        return pa.table({"a": pa.array([a for a, _ in links], table["id"].type), "b": pa.array([b for _, b in links], table["id"].type)})

    id_type = members.schema["id"].dataType.simpleString()
    return cells.join(texts, "id").groupBy("key", "i", "j").applyInArrow(link, f"a {id_type}, b {id_type}")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          settings: MatchSettings = MatchSettings()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row: the least id of its group, and whether it is that row's.

    Texts are linked if their shingle sets are similar enough, and groups are what links connect. Texts without
    words are linked with nothing. A row without an id is in no group (component_id is null) and is kept;
    repeated rows share their id and so their answer. Other columns play no part.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = written(sketch(docs, settings), "sketches")
    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    in_bands = classes.select("id", F.explode("bands").alias("key"))
    shared = in_bands.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = written(in_bands.join(shared.drop("n"), "key"), "buckets")
    # A class is known by its least id; of repeated ids with several texts, any one stands for them.
    texts = written(docs.withColumnRenamed("doc_id", "id").join(members.select("id").distinct(), "id", "left_semi")
                    .dropDuplicates(["id"]), "candidates")

    stars = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = written(_check_pairs(stars, texts, settings), "links")
    known = connected_components(links).withColumnRenamed("node", "id")
    labelled = members.select("key", "id").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = _link_mixed_buckets(written(labelled, "buckets"), texts, settings)
    groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")

    by_words = (classes.select("digest", "id").join(groups, "id", "left")
                .select("digest", F.coalesce("component", "id").alias("component_id")))
    result = sketches.select("doc_id", "n_shingles", "digest").join(by_words, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (result.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near duplicates, and whether it is the one to keep."""
    return group_near_duplicates(read_documents(spark, data_dir))
