"""Byte-level BPE: texts to token ids and back, with a vocabulary given as ranks of byte strings."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for U+0100 onwards.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of lines `base64 rank`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that the tokens of lower rank leave of `token`, if they are two."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= limit:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def model_definition(ranks: dict[bytes, int]) -> str:
    """The vocabulary as a definition that the tokenizers library reads.

    A piece that is itself a token is taken whole, as ranks may hold tokens that no merges reach.
    """
    names = byte_characters()
    name = {token: "".join(names[b] for b in token) for token in ranks}
    merges = [m for token in sorted(ranks, key=ranks.get) if (m := _last_merge(token, ranks))]
    model = {
        "type": "BPE",
        "vocab": {name[token]: rank for token, rank in ranks.items()},
        "merges": [[name[a], name[b]] for a, b in merges],
        "ignore_merges": True,
    }
    return json.dumps({"version": "1.0", "added_tokens": [], "model": model})


class Encoder(dict):
    """Token ids, and the characters after which they end, of each piece of text met so far.

    A piece is mapped byte by byte to the vocabulary's characters and given to the BPE model
    once. The store starts anew when it is full, so its size has a bound.
    """

    def __init__(self, definition: str, pattern: str, limit: int = 100_000):
        super().__init__()
        self.model, self.limit = Tokenizer.from_str(definition).model, limit
        self.pieces, self.names = regex.compile(pattern).findall, byte_characters()
        code = {c: b for b, c in enumerate(self.names)}
        vocab = json.loads(definition)["model"]["vocab"]
        self.table = [b""] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            self.table[i] = bytes(code[c] for c in token)

    def __missing__(self, piece: str) -> tuple[list[int], list[int]]:
        if len(self) >= self.limit:
            self.clear()
        data = piece.encode()
        ids = [t.id for t in self.model.tokenize("".join([self.names[b] for b in data]))]
        started = list(accumulate((b & 0xC0) != 0x80 for b in data))
        self[piece] = found = ids, [started[end - 1] for end in accumulate(len(self.table[i]) for i in ids)]
        return found

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a text, and for each the number of characters begun up to its last byte."""
        ids, ends, at = [], [], 0
        for piece in self.pieces(text):
            found = self[piece]
            ids += found[0]
            ends += [at + e for e in found[1]]
            at += len(piece)
        return ids, ends

    def ids(self, text: str) -> list[int]:
        return list(chain.from_iterable([self[piece][0] for piece in self.pieces(text)]))


@lru_cache(maxsize=2)
def _encoder(definition: str, pattern: str = SPLIT_PATTERN) -> Encoder:
    """Kept for the life of a Python worker."""
    return Encoder(definition, pattern)


def encode(docs: DataFrame, ranks: dict[bytes, int], offsets: bool = False) -> DataFrame:
    """`docs` (text, ...) with a column `ids` (array<int>) in place of text.

    With `offsets`, column `ends` gives for each token how many characters have begun by its last
    byte, so tokens that share a character have the same end. A null
    text counts as empty and has no tokens. All other columns stay as they are. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_definition(ranks))
    others = [f"`{c}`" for c in docs.columns if c not in ("text", "ids", *["ends"] * offsets)]
    rows = docs.select(F.struct(*others).alias("rest") if others else F.struct(F.lit(0)).alias("rest"), F.col("text").cast("string"))
    names = ["ids", "ends"][: 1 + offsets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            found = [[], []]
            for text in batch["text"]:
                columns = encoder.encode(text.as_py() or "") if offsets else [encoder.ids(text.as_py() or "")]
                for kept, column in zip(found, columns):
                    kept.append(pa.array(column, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["rest"], *map(_lists, found[: len(names)])], ["rest", *names])

    schema = T.StructType([rows.schema["rest"], *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in names)])
    return rows.mapInArrow(run, schema).select(*(["rest.*"] if others else []), *names)


def _lists(rows: list[pa.Array]) -> pa.Array:
    ends = pa.array([0, *(len(r) for r in rows)], pa.int64()).to_numpy().cumsum()
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(rows or [pa.array([], pa.int32())]))


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`docs` (ids, ...) with a column `decoded`, the bytes that the ids stand for.

    Bytes are joined before they are read as characters, so those split over tokens come back
    whole. Null ids give null, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_definition(ranks))

    @F.pandas_udf(T.BinaryType())
    def joined(ids):
        table = _encoder(shared.value).table
        return ids.map(lambda row: None if row is None else b"".join([table[i] for i in row.tolist()]))

    return docs.withColumn("decoded", joined("ids"))


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual ranks in `folder`, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def round_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all `documents`, with digests of their ids and of the text decoded from them."""
    ranks = default_ranks()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
