"""SentencePiece ids of text columns and back, by a finite-state transducer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.piece_transducer import PieceTransducer, compile_transducer

_PORTION = 500


@lru_cache(maxsize=1)
def _machine(model_file: str) -> PieceTransducer:
    """One machine per Python worker, so that words met in earlier tasks stay known."""
    return compile_transducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Null and
    empty texts have no pieces. ``model_file`` must be readable at that path on every
    executor. Returns ``doc_id`` and ``pieces``, the ids that the model's own library gives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _PORTION):
                part = batch.slice(at, _PORTION)
                found = [np.array(machine.encode(text or ""), np.int32) for text in part["text"].to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([f.size for f in found])]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pieces], names=["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, restored from ``pieces``, to the output of ``encode_pieces``.

    Restores every text exactly, but for the character U+2581, which the pieces use for
    spaces and which comes back as a space. A null text comes back empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _PORTION):
                part = batch.slice(at, _PORTION)
                ids = part["pieces"].flatten().to_numpy().tolist()
                ends = np.cumsum(part["pieces"].value_lengths().to_numpy()).tolist()
                texts = [machine.decode(ids[b:e]) for b, e in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["pieces"], pa.array(texts, pa.string())], names=["doc_id", "pieces", "text"]
                )

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, pieces array<int>, text string")
