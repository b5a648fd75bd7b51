"""Encodes documents with a SentencePiece model and checks that decoding gives their texts again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tractkit.llm.transducer import SPACE, PieceTransducer
from tractkit.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SLICE_ROWS = 512


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(doc_id, n_pieces, pieces, round_trip)`` for every document.

    ``model_path`` names a model file that Spark's driver can open; it defaults to MODEL_FILE in the folder named
    by TOKENIZER_DIR. The compiled model is broadcast, and a worker keeps the words it has met for later tasks. ``round_trip`` tells whether decoding gives the text again; letters U+2581 come back as
    spaces, as the model prescribes, and count as equal. A null or empty text has no pieces.
    """
    compiled = PieceTransducer.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    shared = documents.sparkSession.sparkContext.broadcast(vars(compiled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceTransducer.restore(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = part.column(1).to_pylist()
                ids = model.encode(texts)
                sizes = np.array([len(x) for x in ids], np.int64)
                same = [model.decode(x) == (t or "").replace(SPACE, " ") for x, t in zip(ids, texts)]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pieces, pa.array(same)], ["doc_id", "n_pieces", "pieces", "round_trip"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents of a data folder."""
    return encode_documents(read_table(spark, data_dir, "documents"))
