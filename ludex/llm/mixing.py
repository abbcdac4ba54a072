"""Mixing sources to target weights as fixed-length blocks of words.

The documents of a source form one stream of words that is cut into blocks.
A source supplies its target number of words in whole passes over its blocks
and one partial pass.  Multinomial draws decide how many slots of each output
shard every source fills; each slot is mapped to a block through a
pseudorandom permutation of the source's block numbers, and blocks are joined
by number.  Permutations repeat no block within a pass, and the last slot of a
source is trimmed, so that every source gives exactly its target.

Only document ids, sizes and word positions move until texts are asked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.common import read_table, saved
from ludex.operators.indexing import dense_index


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class MixPlan:
    #: Weights of the sources in code-point order, repeated as often as needed.
    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    #: Words of the mix as a multiple of all words.
    size: float = 1.5
    #: No source gives more than this many times its own words.
    max_repeats: float = 2.0
    block_words: int = 512
    #: Mean number of blocks in an output shard.
    shard_blocks: int = 4096
    seed: int = 7


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words are runs of characters other than ASCII white space.

    Rows with one doc_id are one document.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).alias("size")).dropDuplicates(["doc_id"])


def source_targets(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """(source, place, source_size, target): the words each source should give.

    Shares follow the weights; a share above the repeat limit is cut to it and
    the excess shared again by weight until none is above.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    places = dense_index(sizes, "source", "place")
    last = places.count()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in plan.weights]),
                          F.col("place") % len(plan.weights) + 1)
    sources = saved(sizes.join(places, "source", "left")
                    .withColumn("place", F.coalesce("place", F.lit(last)))
                    .withColumn("weight", weight)
                    .withColumn("most", F.col("source_size") * plan.max_repeats), "mix-sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * plan.size
    level, open_weight = 0.0, None
    while True:
        full = F.col("weight") * level >= F.col("most")
        weight_left, given = sources.agg(F.sum(F.when(~full, F.col("weight"))),
                                         F.sum(F.when(full, F.col("most")))).first()
        if not weight_left or weight_left == open_weight:
            break
        open_weight, level = weight_left, (total - (given or 0.0)) / weight_left
    return sources.select("source", "place", "source_size",
                          F.least("most", F.col("weight") * level).alias("target"))


def _shuffled(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1 applied to ``index``: four Feistel rounds,
    repeated for values that fall outside."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            mixed = (right + np.uint64((key + turn * 0x9E3779B9) % (1 << 63))) * np.uint64(
                0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(17) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _shard_counts(targets: DataFrame, plan: MixPlan, shards: int) -> DataFrame:
    """(place, size, words, shard, first, slots): multinomial slot counts of each source."""
    block = plan.block_words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size, words = row["source_size"], int(row["target"])
                per_pass = -(-size // block)
                slots = words // size * per_pass + -(-(words % size) // block)
                rng = np.random.default_rng([plan.seed, row["place"]])
                counts = rng.multinomial(slots, np.full(shards, 1 / shards))
                some = np.flatnonzero(counts)
                first = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_pydict({
                    "place": np.full(len(some), row["place"], np.int32),
                    "size": np.full(len(some), size), "words": np.full(len(some), words),
                    "shard": some, "first": first[some], "slots": counts[some]})

    return targets.where("target >= 1").select("place", "source_size", "target").mapInArrow(
        run, "place int, size long, words long, shard long, first long, slots long")


def _slots(counts: DataFrame, plan: MixPlan) -> DataFrame:
    """(shard, slot, pass, place, block, take): the block that fills each slot."""
    block = plan.block_words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size, whole = row["size"], row["size"] // block
                per_pass = -(-size // block)
                number = np.arange(row["first"], row["first"] + row["slots"])
                turn, at = number // per_pass, number % per_pass
                chosen = at.copy()  # the short last block ends every pass
                for p in np.unique(turn).tolist():
                    mine = (turn == p) & (at < whole)
                    chosen[mine] = _shuffled(at[mine], whole, plan.seed + 1009 * row["place"] + p)
                left = np.where(turn < row["words"] // size, size, row["words"] % size)
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(number), row["shard"]), "slot": number, "pass": turn,
                    "place": np.full(len(number), row["place"], np.int32), "block": chosen,
                    "take": np.minimum(block, left - at * block)})

    return counts.mapInArrow(
        run, "shard long, slot long, pass long, place int, block long, take long")


def _pieces(sized: DataFrame, targets: DataFrame, plan: MixPlan, rows: int) -> DataFrame:
    """(place, block, at, doc_id, from_word, n_words): the parts of documents in each block."""
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(rows // 5000 + 1))
    placed = sized.where("size > 0").join(
        targets.select("source", "place"), sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "place", spread.alias("part"))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("place", "part").agg(F.sum("size").alias("part_size")).select(
        "place", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "part").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    block = plan.block_words
    streamed = placed.withColumn("upto", F.sum("size").over(within)).join(
        parts, ["place", "part"]).withColumn("start", F.expr("offset + upto - size"))
    cut = streamed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block}, (start + size - 1) div {block})")))
    return cut.withColumn("from", F.expr(f"greatest(start, block * {block})")).select(
        "place", "block", F.expr(f"`from` - block * {block}").alias("at"), "doc_id",
        F.expr("`from` - start").alias("from_word"),
        F.expr(f"least(start + size, (block + 1) * {block}) - `from`").alias("n_words"))


def mix_sources(sized: DataFrame, targets: DataFrame, plan: MixPlan) -> DataFrame:
    """The mix as spans: shard, slot, pass, place, block, at, doc_id, from_word, n_words.

    A slot holds up to ``block_words`` words; ``at`` orders the spans inside it.
    Documents without words take no part.
    """
    rows, words = sized.agg(F.count("*"), F.sum("size")).first()
    shards = int((words or 0) * plan.size / plan.block_words / plan.shard_blocks) + 1
    slots = _slots(_shard_counts(targets, plan, shards).repartition("place", "shard"), plan)
    pieces = _pieces(sized, targets, plan, rows)
    return slots.join(pieces, ["place", "block"]).where(F.col("at") < F.col("take")).select(
        "shard", "slot", "pass", "place", "block", "at", "doc_id", "from_word",
        F.least(F.col("n_words"), F.col("take") - F.col("at")).alias("n_words"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The spans of a mix with their text: shard, slot, at, doc_id, source, text.

    A span keeps the white space behind its words, and a document's first span also that before
    them, so that the spans of a document join to its text as it was.
    """
    spans = mix.groupBy("doc_id").agg(
        F.collect_list(F.struct("shard", "slot", "at", "from_word", "n_words")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, source, text, cuts in zip(*batch.columns, strict=True):
                data, cuts = text.as_py().encode(), cuts.as_py()
                starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
                starts[0] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[k] for c in cuts], pa.int64()) for k in ("shard", "slot", "at")]
                    + [pa.array([doc_id.as_py()] * len(cuts), pa.int64()),
                       pa.array([source.as_py()] * len(cuts), pa.string()),
                       pa.array([data[starts[c["from_word"]]:starts[c["from_word"] + c["n_words"]]].decode()
                                 for c in cuts], pa.string())],
                    names=["shard", "slot", "at", "doc_id", "source", "text"])

    return docs.select("doc_id", "source", "text").join(spans, "doc_id").dropDuplicates(["doc_id"]).select(
        "doc_id", "source", "text", "spans").mapInArrow(
        run, "shard long, slot long, at long, doc_id long, source string, text string")


def mixed_corpus(docs: DataFrame, plan: MixPlan | None = None) -> DataFrame:
    """Mix ``docs`` and return the text of every span in its shard and slot.

    Documents without an id appear under a number made from their source and text.
    """
    plan = plan or MixPlan()
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("source", "text")))
    sized = saved(sized_documents(docs), "mix-sizes")
    return mixed_texts(docs, mix_sources(sized, source_targets(sized, plan), plan))


def document_shares(docs: DataFrame, plan: MixPlan | None = None) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and the words taken.

    Null texts have size 0 and are never taken; documents without a source form
    a source of their own, which comes last.  Rows that repeat a doc_id, and all rows without
    one, are one document.  An empty table gives no rows.
    """
    plan = plan or MixPlan()
    sized = saved(sized_documents(docs), "mix-sizes")
    targets = source_targets(sized, plan)
    taken = mix_sources(sized, targets, plan).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "size", "source_size", "target").join(taken, "doc_id", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0))))


def document_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the default mix takes from each document."""
    return document_shares(read_table(spark, tables_dir, "documents"))
