"""Token ids of a corpus in wavelet-matrix files, one per shard, in document order."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from wardflow.llm.hashing import Words, capitals, split_words, text_bytes
from wardflow.llm.wavelet import WaveletMatrix

SHARD_IDS = 1 << 22
MOST_CACHED = 2_000_000

SHARD = "first_doc long, docs binary, counts binary, n_ids long, ids binary"


class WordEncoder:
    """Encodes texts by their distinct words, each passed to the tokenizer once.

    Sound for tokenizers that never join characters across white space or between a
    letter and punctuation. The white space and punctuation at which texts are cut leave
    out the apostrophe, which may begin a contraction, and the bar, which stands in
    special tokens. Capitals count as small letters where the tokenizer lower-cases,
    except before non-ASCII characters, which may combine with them.
    """

    def __init__(self, path: str, end_id: int):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # Words are remembered here, so the library's own cache would only cost time.
        self.tokenizer.model = models.BPE(
            vocab=model["vocab"], merges=merges, cache_capacity=0, end_of_word_suffix=model["end_of_word_suffix"]
        )
        self.bits = int(max(self.tokenizer.get_vocab().values(), default=1)).bit_length()
        self.end = np.array([end_id], np.int32)
        self._forget()

    def _forget(self) -> None:
        """Start with the end id alone, as word 0."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.counts = self.end, np.ones(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and the ids per text."""
        special = b"<|" in text_bytes(texts)[0].tobytes()
        words = split_words(texts, None if special else _foldable, _cuts)
        if self.hashes.size > MOST_CACHED:
            self._forget()
        coded = pa.array(words.hashes).dictionary_encode()
        known = coded.dictionary.to_numpy()
        index = coded.indices.to_numpy()
        self._learn(words, known, index)
        places = self.places[self._found(known)]
        sequence = np.insert(places[index], words.offsets[1:], 0)
        starts = np.cumsum(self.counts) - self.counts
        lengths = self.counts[sequence]
        ends = np.cumsum(lengths)
        ids = self.ids[
            np.repeat(starts[sequence] - (ends - lengths), lengths) + np.arange(ends[-1] if ends.size else 0)
        ]
        closing = words.offsets[1:] + np.arange(len(texts))
        return ids, np.diff(np.concatenate([[0], ends[closing]]))

    def _found(self, known: np.ndarray) -> np.ndarray:
        """Where hashes stand, or would stand, among those remembered; sorted ones are found faster."""
        order = np.argsort(known)
        found = np.empty(known.size, np.int64)
        found[order] = np.searchsorted(self.hashes, known[order])
        return found

    def _learn(self, words: Words, known: np.ndarray, index: np.ndarray) -> None:
        """Encode words not seen before."""
        near = np.minimum(self._found(known), max(self.hashes.size - 1, 0))
        fresh = np.flatnonzero(self.hashes[near] != known) if self.hashes.size else np.arange(known.size)
        if not fresh.size:
            return
        # Words are numbered in the order in which they first stand in the texts.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(index), prepend=-1))
        found = self.tokenizer.encode_batch_fast(_texts(words, first[fresh]), add_special_tokens=False)
        ids = [f.ids for f in found]
        places = np.arange(fresh.size) + self.counts.size
        self.counts = np.concatenate([self.counts, np.fromiter(map(len, ids), np.int64, len(ids))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
        hashes = np.concatenate([self.hashes, known[fresh]])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], np.concatenate([self.places, places])[order]


def _texts(words: Words, chosen: np.ndarray) -> list[str]:
    """The chosen words as strings; none holds a line feed, so all are decoded as one text."""
    lengths = words.lengths[chosen] + 1
    ends = np.cumsum(lengths)
    at = np.repeat(words.starts[chosen] - (ends - lengths), lengths) + np.arange(ends[-1])
    data = words.data[np.minimum(at, words.data.size - 1)]
    data[ends - 1] = 10
    return data[:-1].tobytes().decode().split("\n")


def _foldable(raw: np.ndarray) -> np.ndarray:
    found = capitals(raw)
    found[:-1] &= raw[1:] < 128
    return found


@lru_cache(maxsize=1)
def _encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so that words met in earlier tasks stay known."""
    return WordEncoder(path, end_id)


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "'|"]] = True


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Where an ASCII letter follows punctuation or the reverse."""
    letter, mark = _LETTER[raw], _MARK[raw]
    found = np.zeros(raw.size, bool)
    found[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    return found


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode every text and write its ids, in ascending ``doc_id`` order, under ``path``.

    ``docs`` has ``doc_id`` (integer, unique) and ``text`` (null counts as empty); other
    columns are ignored. Each text's ids are followed by ``end_id``. ``tokenizer_file``
    must be readable at that path on every executor. Each file holds one shard of whole
    documents, about ``SHARD_IDS`` ids or one longer document: the documents' ids, their
    counts, and all token ids as one wavelet matrix.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, end_id)
        docs, counts, ids, held = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                some, lengths = encoder.encode(part["text"])
                docs.append(part["doc_id"].to_numpy().astype(np.int64))
                counts.append(lengths)
                ids.append(some)
                held += some.size
                if held >= SHARD_IDS:
                    yield _shard(docs, counts, ids, encoder.bits)
                    docs, counts, ids, held = [], [], [], 0
        if docs:
            yield _shard(docs, counts, ids, encoder.bits)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _shard(docs: list, counts: list, ids: list, bits: int) -> pa.RecordBatch:
    docs, counts, ids = (np.concatenate(x) for x in (docs, counts, ids))
    columns = [
        pa.array([int(docs[0])], pa.int64()),
        pa.array([docs.tobytes()], pa.binary()),
        pa.array([counts.astype(np.int64).tobytes()], pa.binary()),
        pa.array([ids.size], pa.int64()),
        pa.array([WaveletMatrix.from_ids(ids, bits).to_bytes()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["first_doc", "docs", "counts", "n_ids", "ids"])


def describe_token_shards(shards: DataFrame) -> DataFrame:
    """One row per document of the shards that ``write_token_shards`` wrote.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the unsigned CRC-32 of its ids as little-endian unsigned 32-bit
    integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, counts = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("docs", "counts"))
                ids = memoryview(WaveletMatrix.from_bytes(batch["ids"][row].as_buffer()).ids().astype("<u4")).cast("B")
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[4 * b : 4 * e]) for b, e in zip((ends - counts).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(docs.size, batch["first_doc"][row].as_py())),
                        pa.array(docs),
                        pa.array(ends - counts),
                        pa.array(counts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["first_doc", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    before = F.sum("n_ids").over(Window.orderBy("first_doc")) - F.col("n_ids")
    starts = shards.select("first_doc", before.alias("before"))
    found = shards.mapInArrow(read, "first_doc long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, "first_doc").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
