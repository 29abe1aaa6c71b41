"""Encoding and decoding with a merge-type SentencePiece vocabulary.

Text starts as single characters.  An agenda holds every adjacent pair whose
union is a piece, best score first and leftmost among equals; the best pair is
merged and its new neighbours join the agenda until it is empty.  Characters
that no piece covers become their bytes.  Where two neighbouring characters
stand side by side in no piece at all, no merge can cross, so texts are encoded
in segments, and each worker remembers those it has met.  The ids of every word
met for the first time are compared with the sentencepiece library's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Remembered, ship_package, small_batches

SPACE = "▁"
_WITH_BLANKS = re.compile(" *[^ ]+| +")


class PieceVocabulary:
    """The pieces, and the ids of words met lately."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        normal = [i for i in range(library.get_piece_size()) if not any(kind(i) for kind in special)]
        self.pieces = {library.id_to_piece(i): i for i in normal}
        self.cost = {piece: -library.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.inner = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        self.segments, self.words = Remembered(self.merge), Remembered(self._word)
        self.unchecked: list[tuple[str, tuple[int, ...]]] = []

    def merge(self, text: str) -> tuple[int, ...]:
        """Ids of ``text`` by the agenda; blanks are already marked."""
        symbols: list[str] = list(text)
        n, cost = len(symbols), self.cost
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(cost[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, left, union = heappop(agenda)
            right = after[left]
            # Skip pairs of which a side has been merged since.
            if not symbols[left] or right >= n or symbols[left] + symbols[right] != union:
                continue
            symbols[left], symbols[right] = union, ""
            after[left] = far = after[right]
            if far < n:
                before[far] = left
                if (pair := union + symbols[far]) in cost:
                    heappush(agenda, (cost[pair], left, pair))
            if (near := before[left]) >= 0 and (pair := symbols[near] + union) in cost:
                heappush(agenda, (cost[pair], near, pair))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            else:
                ids.extend(self.bytes[byte] for byte in symbol.encode())
        return tuple(ids)

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a word after one blank; it starts with any further blanks."""
        text, inner, ids, start = SPACE + word.replace(" ", SPACE), self.inner, (), 0
        for i in range(1, len(text)):
            if text[i - 1:i + 1] not in inner:
                ids += self.segments[text[start:i]]
                start = i
        ids += self.segments[text[start:]]
        if word:  # a blank alone; the library has none before an empty text
            self.unchecked.append((word, ids))
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of one text, which gets a blank in front as in the library."""
        if not text:
            return []
        text = text.replace(SPACE, " ")  # the same to the vocabulary
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [word[1:] for word in _WITH_BLANKS.findall(" " + text)]
        else:
            words = text.split(" ")
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def check(self) -> None:
        """Compare all words met since the last call with the library."""
        met, self.unchecked = self.unchecked, []
        for (word, ids), expected in zip(met, self.library.encode([word for word, _ in met], num_threads=1)):
            if list(ids) != expected:
                raise ValueError(f"the ids of {word!r} differ from the sentencepiece library's: {ids}, {expected}")


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = piece_vocabulary(path)
    for batch in small_batches(batches, 2 << 20):
        ids = [vocabulary.encode(text or "") for text in batch.column(1).to_pylist()]
        vocabulary.check()
        decoded = [vocabulary.library.decode(x) for x in ids]
        yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id_col, ids: array<int>, decoded: string), one for each row.

    ``model`` is the path of a merge-type vocabulary with byte fallback that
    leaves text as it is.  Null texts count as empty and have no ids; repeated
    rows are encoded each; other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(partial(_encode_batches, path=model), f"id {kind}, ids array<int>, decoded string")
    return coded.withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
