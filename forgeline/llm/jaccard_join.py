"""Exact Jaccard join of word-shingle sets through a token-group matrix.

Texts with equal sets form a class and are compared once.  Tokens (shingle
hashes) are put in one order for all classes, frequent ones last.  Two sets
that are similar enough share a token among the first quarter of either, its
prefix, so only prefixes travel.

Classes are first partitioned into groups of similar ones: each is compared
with the leaders of its tokens, which have the fewest tokens of their own, and
linked classes form a group.  The
token-group matrix then holds which tokens occur in the prefixes of a group.
The tokens before the first common one aren't shared, so a token's place in the
order bounds the size of a similar set.  Only groups with a token within these
bounds are opened, and only members within them are compared exactly.

Before whole sets are fetched, their sketches, which count tokens by hash in
about a third as many bytes as there are tokens, give a second bound.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.llm.components import connected_components
from forgeline.llm.corpus import gives_back_memory, stored
from forgeline.llm.shingles import shingle_set

#: Least similarity in hundredths.
SIMILARITY = 75
#: Sets of one Arrow batch that must share a token to report it as frequent.
REPORTED = 2
#: Parts that the classes of a frequent token are split into.
SALTS = 64
#: Leaders that a class is compared with while groups are formed, and the share
#: of its tokens in hundredths that it must have in common with one.
LEADERS, LEADER_SHARE = 2, 4
#: Bits of the broadcast filters of tokens and classes (8 MB each).
FILTER_BITS = 1 << 26


def prefix_length(n, share: int = SIMILARITY):
    """Tokens of a set of ``n`` of which one is shared with any set similar enough."""
    return n - (share * n + 99) // 100 + 1


def _class_of(tokens: np.ndarray) -> int | None:
    """Key of a set: a 64-bit hash of all its tokens; none for an empty set."""
    if not len(tokens):
        return None
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _filter(values: DataFrame) -> Broadcast:
    """A bit map of fixed size of the values in a table's only column, filled on the executors.

    It may report values that aren't there but misses none.
    """
    spark = values.sparkSession
    place = F.pmod(F.col(values.columns[0]), F.lit(FILTER_BITS)) + 1
    pages = (values.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in pages:
        bits[row["page"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(bits.reshape(-1))


def _passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = (values.view(np.uint64) & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _sketch(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of a power of two of slots."""
    slots = 1 << max(3, (len(tokens) // 3).bit_length())
    counts = np.bincount((tokens & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _most_shared(x: bytes, y: bytes) -> float:
    """Upper bound of the overlap of two sets, from their sketches."""
    x, y = (np.frombuffer(s, np.uint8).astype(np.int64) for s in (x, y))
    if 255 in x or 255 in y:
        return float("inf")
    slots = min(len(x), len(y))
    return np.minimum(x.reshape(-1, slots).sum(0), y.reshape(-1, slots).sum(0)).sum()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _describe(docs: DataFrame) -> DataFrame:
    """A row per document (doc_id, class, n, sketch), and one per token that sets of a batch share."""

    @gives_back_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch["text"]]
            keys = [_class_of(s) for s in sets]
            distinct = dict(zip(keys, sets, strict=True))
            tokens = np.sort(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]))
            same = tokens[REPORTED - 1:] == tokens[:len(tokens) - REPORTED + 1]
            tokens = np.unique(tokens[REPORTED - 1:][same])
            for columns in ({"doc_id": batch["doc_id"], "class": pa.array(keys, pa.int64()),
                             "n": pa.array([len(s) for s in sets], pa.int64()),
                             "sketch": pa.array([_sketch(s) for s in sets], pa.binary())},
                            {"token": pa.array(tokens.view(np.int64))}):
                rows = len(next(iter(columns.values())))
                yield pa.record_batch([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("class", pa.int64()), ("n", pa.int64()),
                        ("sketch", pa.binary()), ("token", pa.int64())])
    return _texts(docs).mapInArrow(read, "doc_id long, class long, n long, sketch binary, token long")


def _prefixes(docs: DataFrame, frequent: DataFrame, share: int) -> DataFrame:
    """Prefix tokens of every class: token, salt (null if the token isn't frequent), own, class, most.

    ``own`` is the share of the class's tokens, in hundredths, that aren't frequent.
    ``most`` is the size of the largest set that can be similar if this is the first common token:
    all other common ones then come later in the order, so they are at most as many as follow.
    """
    shared = _filter(frequent)

    @gives_back_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_class_of(s): s for s in (shingle_set(t.as_py()) for t in batch["text"])}
            sets.pop(None, None)
            tokens, salts, own, keys, most = [], [], [], [], []
            for key, found in sets.items():
                common = _passes(shared.value, found)
                order = np.argsort(common, kind="stable")[:prefix_length(len(found), share)]
                tokens.append(found[order])
                salts.append(np.where(common[order], key % SALTS, -1))
                own.append(np.full(len(order), 100 - 100 * common.sum() // len(found), np.int8))
                keys.append(np.full(len(order), key))
                most.append(((100 + share) * (len(found) - np.arange(len(order))) - share * len(found)) // share)
            if sets:
                salt = np.concatenate(salts).astype(np.int32)
                yield pa.record_batch({"token": pa.array(np.concatenate(tokens).view(np.int64)),
                                       "salt": pa.array(salt, mask=salt < 0), "own": pa.array(np.concatenate(own)),
                                       "class": pa.array(np.concatenate(keys)),
                                       "most": pa.array(np.concatenate(most).astype(np.int32))})

    return _texts(docs).mapInArrow(read, "token long, salt int, own byte, class long, most int")


def _token_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Token sets of the given classes, and perhaps of others: class, tokens (binary)."""
    shared = _filter(classes)

    @gives_back_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {_class_of(s): s for s in (shingle_set(t.as_py()) for t in batch["text"])}
            sets.pop(None, None)
            keys = np.array(list(sets), np.int64)
            kept = keys[_passes(shared.value, keys)]
            yield pa.record_batch({"class": pa.array(kept),
                                   "tokens": pa.array([sets[k].tobytes() for k in kept.tolist()], pa.binary())})

    return (_texts(docs).mapInArrow(read, "class long, tokens binary")
            .groupBy("class").agg(F.any_value("tokens").alias("tokens")))


def _compare(pairs: DataFrame, values: DataFrame, overlap, size, share: int) -> DataFrame:
    """Pairs (a, b) whose ``overlap`` is large enough for their sizes, judged by a binary column of their classes."""
    key, value, *n = values.columns

    @gives_back_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = x.as_py(), y.as_py()
                both = overlap(x[value], y[value])
                kept.append(100 * both >= share * (size(x) + size(y) - both) if both < float("inf") else True)
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(kept, pa.bool_()))

    side = lambda name, to: values.select(F.col(key).alias(name), F.struct(value, *n).alias(to))
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(keep, "a long, b long"))


def _likely(pairs: DataFrame, classes: DataFrame, share: int) -> DataFrame:
    """Those of the pairs (a, b) of classes whose sketches allow a link."""
    return stored(_compare(pairs, classes.select("class", "sketch", "n"), _most_shared,
                           lambda x: x["n"], share), "pairs")


def _similar(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are at hand and similar enough."""
    exact = lambda x, y: len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
    return _compare(pairs, sets, exact, lambda x: len(x["tokens"]) // 8, share)


def _merge(member: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of the classes after links (a, b) between members of different groups."""
    group_of = lambda name, to: member.select(F.col("class").alias(name), F.col("group").alias(to))
    across = (links.join(group_of("a", "from"), "a").join(group_of("b", "to"), "b")
              .select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
    return stored(member.join(connected_components(across), F.col("group") == F.col("node"), "left")
                  .select("class", "n", F.coalesce("root", "group").alias("group")), "groups")


def _join_groups(member: DataFrame, tokens: DataFrame, classes: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """Merge groups while classes are similar to the heads of larger ones.

    Each token has one head, a member of the largest group there, so a round
    compares every class with few others.  Even rounds take the member with
    the fewest tokens of its own: of a text's variants, that is the one least
    changed and so the likeliest to be similar to the others.  Odd rounds take
    another one each time.  This links large sets of variants before any group
    is opened.  It ends when neither kind of round finds a link.
    """
    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    own = tokens.groupBy("class").agg(F.count("*").alias("common"))
    tokens = stored(tokens.join(own, "class"), "tokens")
    idle = 0
    for turn in itertools.count():
        placed = tokens.join(member, "class")
        order = F.struct(-F.col("common") / F.col("n") if turn % 2 == 0 else F.lit(0.0), F.xxhash64("class", F.lit(turn)))
        heads = (placed.groupBy("token", F.col("group").alias("other"))
                 .agg(F.count("*").alias("size"), F.min_by("class", order).alias("b"))
                 .groupBy("token").agg(F.max(F.struct("size", "other", "b")).alias("head")).select("token", "head.*"))
        tried = (placed.join(heads, "token").where("group != other")
                 .groupBy(F.col("class").alias("a"), "b").agg(F.count("*").alias("shared"))
                 .withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS).select("a", "b"))
        links = stored(_similar(_likely(tried, classes, share), sets, share), "links")
        idle = idle + 1 if links.isEmpty() else 0
        if idle == 2:
            return member
        if not idle:
            member = _merge(member, links)


def link_similar(docs: DataFrame, share: int = SIMILARITY) -> DataFrame:
    """Groups of documents chained by similarity: doc_id, n_shingles, component_id.

    Two documents link if the Jaccard similarity of their sets of 5-word
    shingles is at least ``share`` hundredths (over 50); ``component_id`` is
    the smallest doc_id that links lead to.  A text with fewer words is one
    shingle; one without words or a null text links with nothing and keeps its
    own doc_id.  Repeated rows are kept and share a component; a row without a
    doc_id can link others but never names a component.  Other columns are
    ignored.
    """
    described = stored(_describe(docs), "sets")
    documents = described.where("token is null").select("doc_id", "class", "n")
    classes = stored(described.where("class is not null").groupBy("class")
                     .agg(F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch")), "classes")

    same = Window.partitionBy("token", "salt")
    rows = stored(_prefixes(docs, described.where("token is not null").select("token"), share)
                  .withColumns({"leader": F.min(F.struct("own", "class")).over(same),
                                "several": F.min("class").over(same) < F.max("class").over(same)})
                  .where("salt is not null or several").select("token", "class", "leader", "most").distinct(), "prefixes")
    first = rows.groupBy("token").agg(F.min("leader")["class"].alias("first"))

    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    near = (rows.select(F.col("class").alias("a"), F.col("leader.class").alias("b"))
            .unionAll(rows.join(first, "token").select(F.col("class").alias("a"), F.col("first").alias("b")))
            .where("a != b").groupBy("a", "b").agg(F.count("*").alias("shared"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS)
            .join(classes.select(F.col("class").alias("a"), "n"), "a")
            .where(100 * F.col("shared") >= LEADER_SHARE * F.col("n")).select("a", "b"))
    likely = _likely(near, classes, share)
    sets = stored(_token_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("class"))), "token-sets")
    alone = classes.select("class", "n", F.col("class").alias("group"))
    member = _merge(alone, _similar(likely, sets, share))
    member = _join_groups(member, stored(rows.join(sets.select("class"), "class").select("token", "class"), "tokens"),
                          classes, sets, share)

    # The token-group matrix, for tokens that several groups have.
    placed = rows.select("token", "class", "most").join(member, "class")
    several = (placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("token"))
    placed = stored(placed.join(several, "token"), "placed")
    matrix = (placed.groupBy("token", F.col("group").alias("other"))
              .agg(F.min("n").alias("least_n"), F.max("most").alias("most_n")))
    opened = (placed.join(matrix, "token").where("group != other and least_n <= most and n <= most_n")
              .select("token", "other", F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("most").alias("most_a")))
    members = placed.select("token", F.col("group").alias("other"), F.col("class").alias("b"),
                            F.col("n").alias("n_b"), F.col("most").alias("most_b"))
    pairs = (opened.join(members, ["token", "other"]).where("a < b and n_b <= most_a and n_a <= most_b")
             .select("a", "b").distinct())
    likely = _likely(pairs, classes, share)
    if not likely.isEmpty():
        sets = _token_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("class")))
        member = _merge(member, _similar(likely, sets, share))
    whole = member.select("class", F.col("group").alias("part"))

    named = documents.join(whole, "class", "left").withColumn("part", F.coalesce("part", "class"))
    names = named.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return (named.join(names, "part", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, share: int = SIMILARITY) -> DataFrame:
    """One document of each group of :func:`link_similar`, the one with the smallest doc_id.

    Of repeated rows one stays.  Rows without a doc_id all stay.
    """
    extra = (link_similar(docs, share).where("doc_id != component_id").select("doc_id").distinct())
    rest = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    return rest.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionAll(rest.where("doc_id is null"))
