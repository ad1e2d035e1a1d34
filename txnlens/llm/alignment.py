"""How the tokens of two tokenizers line up in the same texts.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut a text at different places. Offsets at
which both cut split the tokens into groups. Each token points to the token that overlaps it and reaches
farthest right; following the pointers twice as far in every round ends at the last token of the group.
How many documents hold a pair of ids linked tells which links are habit and which are chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlens.llm.batches import pieces
from txnlens.session import work_dir
from txnlens.sources.files import write_table

#: How the byte-level tokenizer cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Separators inside a list of groups: of documents (none), groups, the two sides, and ids.
SEPARATORS = ("", ";", "|", ",")
#: Texts that are aligned together; their arrays take some fifty times as much.
PIECE_BYTES = 1 << 20
#: A pair of ids is one number: the id of A, then so many bits for that of B.
ID_BITS = 20
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<int>"


class Tokenizers:
    """Both tokenizers, the bytes of B's tokens, and the length of all tokens in bytes."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_length = np.zeros(max(table.values()) + 1, np.int64)
        self.a_length[list(table.values())] = [len(token) for token in table]
        b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_length = np.array([len(token) for token in b_bytes])
        self.b_start = np.cumsum(self.b_length) - self.b_length
        self.b_bytes = np.frombuffer(b"".join(b_bytes), np.uint8)
        self.n_ids = max(len(self.a_length), len(b_bytes))
        self.spelled = pa.array([f"{separator}{i}" for separator in SEPARATORS for i in range(self.n_ids)])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a space in front; none where a text is empty or B's tokens don't give it back."""
        a, b = [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            ids = np.array(ids, np.int64)
            whole = np.frombuffer(f" {text}".encode(), np.uint8)
            length = self.b_length[ids]
            ends = np.cumsum(length)
            is_whole = text and ends[-1] == len(whole) and np.array_equal(
                self.b_bytes[np.arange(len(whole)) + np.repeat(self.b_start[ids] - ends + length, length)], whole)
            a.append(self.a.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64) if is_whole else ids[:0])
            b.append(ids if is_whole else ids[:0])
        return a, b


@cache
def _tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """The tokenizers, built once for each Python worker."""
    return Tokenizers(ranks, model)


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For all tokens of A and then of B, by their ends: the number of the B token that ends their group.

    Both cover the same bytes without gaps.
    """
    over_b, over_a = np.searchsorted(b_end, a_end), np.searchsorted(a_end, b_end)
    ends_group = a_end[over_a] == b_end if len(b_end) else np.zeros(0, bool)
    farthest = np.concatenate([len(a_end) + over_b, np.where(ends_group, len(a_end) + np.arange(len(b_end)), over_a)])
    while True:
        farther = farthest[farthest]
        if np.array_equal(farther, farthest):
            return farthest - len(a_end)
        farthest = farther


def align_texts(column: pa.Array, tokenizers: Tokenizers) -> pa.Array:
    """The groups and links of each text, as ``ALIGNED``."""
    n = len(column)
    a_ids, b_ids = tokenizers.encode(column.fill_null("").to_pylist())
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
    a, b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in (a_ids, b_ids))
    a_end, b_end = np.cumsum(tokenizers.a_length[a]), np.cumsum(tokenizers.b_length[b])
    text = np.concatenate([np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)])
    last = last_of_group(a_end, b_end)

    order = np.argsort(last, kind="stable")
    side, group, of = order >= len(a), last[order], text[order]
    begins = np.append(True, group[1:] != group[:-1])[:len(order)]
    separator = np.where(begins, 1, np.where(np.append(False, side[1:] != side[:-1])[:len(order)], 2, 3))
    separator[np.append(True, of[1:] != of[:-1])[:len(order)]] = 0
    spelled = tokenizers.spelled.take(pa.array(separator * tokenizers.n_ids + np.concatenate([a, b])[order]))
    offsets = pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)]), pa.int32())
    groups = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled), "")

    # Every stretch between neighbouring cuts of either side lies in just one token of each.
    cuts = np.sort(np.concatenate([a_end, b_end]), kind="stable")
    cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])[:len(cuts)]]
    at_a, at_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
    link, times = np.unique((text[at_a] << ID_BITS | a[at_a]) << ID_BITS | b[at_b], return_counts=True)
    offsets = pa.array(np.searchsorted(link, np.arange(n + 1) << 2 * ID_BITS), pa.int32())
    columns = [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(of[begins], minlength=n)), groups,
               pa.ListArray.from_arrays(offsets, pa.array(link & (1 << 2 * ID_BITS) - 1)), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))]
    return pa.StructArray.from_arrays(columns, names=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])


def align(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """One row per document: doc_id, tokens of each side, and how they line up.

    ``groups`` lists ids as ``a1,a2|b1;a3|b2``. ``pairs`` has each different pair of linked ids as one
    number, ``times`` how often it is linked. Texts that are null, empty or not given back byte for
    byte have no tokens. Repeated rows stay; other columns are not read.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for piece in pieces(batch.column("text"), PIECE_BYTES):
                aligned = align_texts(piece, _tokenizers(ranks, model))
                ids = batch.column("doc_id").slice(start, len(piece))
                yield pa.RecordBatch.from_arrays([ids, *aligned.flatten()], names=["doc_id", *(field.name for field in aligned.type)])
                start += len(piece)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(ALIGNED)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_support(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids: ``n_docs`` that hold it, and whether no other link of its A id has more.

    An A id has at most as many pairs as B has ids.
    """
    n_docs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    of_a_id = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return n_docs.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(of_a_id))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align` with the weight of their links in place of the links.

    ``n_links`` counts them all, ``n_best`` those that more documents hold than any other link of the
    same A id, ties included, and ``count_sum`` adds up how many documents hold each. The rows are
    stored first, since every text is read twice: once for the counts of the whole corpus, once to
    look them up. The pairs grow with the corpus, so the lookup is a shuffled join at every size.
    """
    folder = work_dir(aligned.sparkSession, "alignment")
    rows = write_table(aligned.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/aligned")
    support = write_table(pair_support(rows), f"{folder}/support")
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair").join(support.hint("merge"), "pair")
    weights = links.groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return rows.drop("pairs", "times").join(weights, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
