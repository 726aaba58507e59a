"""Encodes documents to token ids and decodes them again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.tables import read_table
from easel.llm.word_bpe import prefix_encoder, vocabulary_path


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """One row (doc_id, ids, decoded) for each row of docs, whose text is encoded whole.

    ids holds little-endian unsigned 32-bit integers; decoded is what they read
    as. A null or blank text has no ids and decodes to ''. Rows that repeat are
    encoded each; a null doc_id stays null; other columns of docs are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(path)
        for batch in batches:
            # Few documents at a time: their ids and decoded text take several times the text's room.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text.as_py()) for text in part.column(1)]
                decoded = pa.array([encoder.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' ids, to compare two encoders or two runs."""
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary_path())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
