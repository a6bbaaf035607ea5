"""Phrases whose words occur together far more often than apart, with exact counts.

The corpus is coded in portions, each with the numbers of its own words. Frequent words get
ids that hold everywhere, and each portion's phrases are counted in filters over these ids
(see ``quotient_filter``). The filters are cut by ranges of quotients, dealt by range and
merged, in several turns if the corpus is large, until one task can hold a whole range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.hashing import capitals, portions, text_bytes
from wardflow.llm.quotient_filter import Counters, Permutation, restored, stored
from wardflow.llm.stage import map_groups, stage

PORTION = 8 << 20
# Phrases that one task merges at a time, and the bits by which each turn cuts the ranges.
# Every turn writes all filters anew. With 12 bits a portion's filter still holds some hundred
# phrases a range, and corpora of up to 2**33 words need a single turn.
MERGED = 1 << 21
TURN = 12
SIZES = (2, 3)

_FILTER = "size int, range long, origin long, runs binary, remainders binary, counts binary"
_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANKS)] = 1
_KIND[list(_ENDS)] = 2


def phrase_collocations(docs: DataFrame, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words per language that stick together most.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (null counts as ``und``); other columns are
    ignored. Null and empty texts have no words. Texts are lower-cased (A-Z) and cut at
    ``.,;:!?`` and line ends; words are separated by spaces and tabs, and phrases lie within
    one piece. Overlapping occurrences all count.

    A phrase needs ``least`` occurrences. Cut in two, it scores a million times its
    occurrences squared over the product of both parts' occurrences, rounded down; the cut
    with the lowest score counts, the first of several. A phrase within a longer one that
    has at least ``percent`` of its occurrences is left out.

    Returns ``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of its parts ``l`` and
    ``r``, the language's words ``n`` and ``score``, ranked by score, ``a`` and phrase.
    """
    coded = stage(_coded(docs), "coded-texts")
    entries = coded.select(
        "portion", F.posexplode(F.arrays_zip("langs", "words", "times")).alias("place", "entry")
    ).select("portion", "place", "entry.*")
    words = stage(
        entries.groupBy(F.col("langs").alias("lang"), F.col("words").alias("word"))
        .agg(F.sum("times").alias("n")),
        "words",
    )
    known, bits = _numbered(words.where(F.col("n") >= least))
    places = F.collect_list(F.struct("place", "id"))
    ids = entries.join(known, (F.col("langs") == F.col("lang")) & (F.col("words") == F.col("word"))).groupBy("portion").agg(
        places["place"].alias("places"), places["id"].alias("ids")
    )
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = stage(_counted(coded.select("portion", "sequence").join(ids, "portion"), bits, total, least), "phrases")
    return _ranked(phrases, known, words.groupBy("lang").agg(F.sum("n").alias("total")), percent, top)


def _coded(docs: DataFrame) -> DataFrame:
    """Portions of the corpus: the distinct words with their counts, and all words by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch["text"], PORTION):
                found = _portion(batch["text"][part], batch["lang"][part])
                if found is not None:
                    yield found

    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    schema = "langs array<string>, words array<string>, times array<long>, sequence binary"
    return texts.mapInArrow(run, schema).withColumn("portion", F.monotonically_increasing_id())


def _portion(texts: pa.Array, langs: pa.Array) -> pa.RecordBatch | None:
    raw, bounds = text_bytes(texts)
    kind = _KIND[raw]
    solid = kind == 0
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < raw.size)]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    if not starts.size:
        return None
    lengths = np.flatnonzero(last) + 1 - starts
    lowered = (raw + (capitals(raw).astype(np.uint8) << np.uint8(5)))[solid]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    owner = np.searchsorted(bounds, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    breaks = np.flatnonzero((piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])) + 1
    # Several tasks share an executor's memory.
    del kind, solid, first, last, piece, lengths
    words = pa.Array.from_buffers(
        pa.large_string(), starts.size, [None, pa.py_buffer(offsets), pa.py_buffer(lowered)]
    ).dictionary_encode()
    spoken = langs.dictionary_encode()
    keys = spoken.indices.to_numpy()[owner].astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
    del owner
    keys, numbers, times = np.unique(keys, return_inverse=True, return_counts=True)
    # Frequent words get small numbers, which compress well.
    order = np.argsort(-times, kind="stable")
    rank = np.empty(order.size, np.int64)
    rank[order] = np.arange(order.size)
    sequence = np.insert(rank[numbers] + 1, breaks, 0).astype("<u4")
    lang, word = np.divmod(keys[order], len(words.dictionary))
    lists = [spoken.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)).cast(pa.string()), pa.array(times[order])]
    ends = pa.array([0, order.size], pa.int32())
    return pa.RecordBatch.from_arrays(
        [*[pa.ListArray.from_arrays(ends, x) for x in lists], pa.array([_planes(sequence)], pa.binary())],
        names=["langs", "words", "times", "sequence"],
    )


def _planes(sequence: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on; the higher ones are mostly 0."""
    return sequence.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _numbered(words: DataFrame) -> tuple[DataFrame, int]:
    """``words`` with short ids, and the bits that these take.

    Filters have a slot for every possible id, so only the given words are numbered. ``at``
    holds the number of the partition that wrote a word, and its row there in the lower 33 bits.
    """
    words = stage(words.withColumn("at", F.monotonically_increasing_id()), "numbered-words")
    row = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    part = F.shiftright("at", 33)
    most = words.agg(F.max(row), F.max(part)).first()
    low, high = ((m or 0).bit_length() for m in most)
    return words.select("lang", "word", "n", (part * F.lit(1 << low) + row).alias("id")), max(low + high, 1)


def _depths(bits: int, total: int) -> list[int]:
    """Bits by which the ranges are cut after each turn of merging."""
    depth = min(bits, (total // MERGED).bit_length())
    return [*range(TURN, depth, TURN), depth]


def _counted(coded: DataFrame, bits: int, total: int, least: int) -> DataFrame:
    """Phrases with ``least`` occurrences as word ids ``w1``, ``w2``, ``w3`` (null for two) and ``f``.

    ``total`` bounds the phrases of each size; ranges are cut until one holds ``MERGED``.
    """
    depths = _depths(bits, total)
    forms = {size: Permutation(size, bits) for size in SIZES}

    def cut(counters: Counters, size: int, origin: int, depth: int) -> Iterator[tuple]:
        """The filter of every range that holds phrases."""
        slots = 1 << (bits - depth)
        ranges = (counters.quotients >> np.uint64(bits - depth)).astype(np.int64)
        at = np.flatnonzero(np.diff(ranges, prepend=-1))
        for begin, end in zip(at.tolist(), [*at[1:].tolist(), ranges.size]):
            part = Counters(*(x[begin:end] for x in (counters.quotients, counters.remainders, counters.counts)))
            number = int(ranges[begin])
            yield (size, number, origin, *stored(part, number * slots, slots, bits * (size - 1)))

    def table(rows: list[tuple]) -> pa.Table:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        names = ["size", "range", "origin", "runs", "remainders", "counts"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                numbers = _from_planes(batch["sequence"][at].as_buffer())
                ids = np.full(int(numbers.max()) + 1, -1, np.int64)
                ids[batch["places"][at].values.to_numpy() + 1] = batch["ids"][at].values.to_numpy()
                sequence = ids[numbers]
                for size, form in forms.items():
                    spans = [sequence[k : sequence.size - size + 1 + k] for k in range(size)]
                    whole = reduce(np.logical_and, [x >= 0 for x in spans])
                    counters = Counters.summed(*form.quotients([x[whole] for x in spans]))
                    rows = list(cut(counters, size, batch["portion"][at].as_py(), depths[0]))
                    if rows:
                        yield from table(rows).to_batches()

    def merged(group: pa.Table, depth: int) -> tuple[int, Counters]:
        size, number = group["size"][0].as_py(), group["range"][0].as_py()
        slots = 1 << (bits - depth)
        parts = [
            restored(*(group[c][at].as_buffer() for c in ("runs", "remainders", "counts")), number * slots, slots, bits * (size - 1))
            for at in range(group.num_rows)
        ]
        columns = ("quotients", "remainders", "counts")
        return size, Counters.summed(*(np.concatenate([getattr(p, c) for p in parts]) for c in columns))

    def deepened(depth: int, next_depth: int):
        def work(group: pa.Table) -> pa.Table | None:
            size, counters = merged(group, depth)
            return table(list(cut(counters, size, group["block"][0].as_py(), next_depth)))

        return work

    def finished(group: pa.Table) -> pa.Table:
        size, counters = merged(group, depth)
        often = counters.counts >= least
        ids = [pa.array(x) for x in forms[size].ids(counters.quotients[often], counters.remainders[often])]
        n = int(often.sum())
        return pa.table([*ids, *[pa.nulls(n, pa.int64())] * (3 - size), pa.array(counters.counts[often])], ["w1", "w2", "w3", "f"])

    filters = coded.mapInArrow(count, _FILTER)
    for depth, next_depth in zip(depths[:-1], depths[1:]):
        blocks = total // (MERGED << depth) + 1
        dealt = filters.withColumn("block", F.pmod(F.xxhash64("origin", "range"), F.lit(blocks)))
        filters = stage(map_groups(dealt, ["size", "range", "block"], deepened(depth, next_depth), _FILTER), "filters")
    depth = depths[-1]
    return map_groups(filters, ["size", "range"], finished, "w1 long, w2 long, w3 long, f long")


def _score(whole: Column, left: Column, right: Column) -> Column:
    """A million times ``whole`` squared over ``left`` times ``right``, rounded down, in exact arithmetic."""
    a, l, r = (c.cast("decimal(15,0)") for c in (whole, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def _ranked(phrases: DataFrame, known: DataFrame, totals: DataFrame, percent: int, top: int) -> DataFrame:
    named = lambda k: known.select(
        F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"), *(["lang"] if k == 1 else [])
    )
    pairs = phrases.where("w3 is null").select("w1", "w2", "f")
    parts = lambda a, b, name: pairs.select(F.col("w1").alias(a), F.col("w2").alias(b), F.col("f").alias(name))
    triples = stage(
        phrases.where("w3 is not null").join(parts("w1", "w2", "f12"), ["w1", "w2"]).join(parts("w2", "w3", "f23"), ["w2", "w3"]),
        "triples",
    )
    around = (
        triples.select("w1", "w2", "f")
        .unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "f"))
        .groupBy("w1", "w2")
        .agg(F.max("f").alias("longer"))
    )
    free = pairs.join(around, ["w1", "w2"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("f"))
    )
    cut = lambda k, left, right: F.struct(
        _score(F.col("f"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")
    )
    two = free.join(named(1), "w1").join(named(2), "w2").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("f").alias("a"), cut(1, "n1", "n2").alias("cut")
    )
    three = triples.join(named(1), "w1").join(named(2), "w2").join(named(3), "w3").select(
        "lang",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        F.col("f").alias("a"),
        F.least(cut(1, "n1", "f23"), cut(2, "f12", "n3")).alias("cut"),
    )
    scored = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The first of each of many parts are found before a language's phrases meet in one task.
    some = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    some = some.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
    ranked = some.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")
    )
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
