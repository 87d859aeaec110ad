"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text is encoded by an agenda of adjacent symbol pairs: the pair whose merged piece has
the highest score is merged first (the leftmost on ties), its neighbours' pairs join the
agenda, and symbols left without a piece fall back to bytes. Merges never cross a place
that no piece spans, so texts are cut there and the pieces of recurring words are kept in
a bounded cache. Every batch of words that the agenda encodes is checked against the
sentencepiece library before it is used.

Null texts count as empty and have no ids; empty tables give empty results; repeated rows
are encoded alike; extra columns pass through, but for those named like a result column,
which are overwritten.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from operator import add

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import small_batches
from tessera.session import ship_package
from tessera.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
LETTER = r"[^\W\d_²³¹¼½¾]"
UNKNOWN_SURFACE = " ⁇ "
REPLACEMENT = "�"
CACHED_WORDS = 400_000  # about 90 MB in a Python worker
CACHED_LENGTH = 64
TEXT_AT_ONCE = 1 << 19  # bytes; its words and their ids take about 50 MB while they are encoded


class MergeVocabulary:
    """Encoder and decoder for one BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        names = [lib.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self.ids = {names[i]: i for i in range(size) if i not in special}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not lib.is_byte(i) for i in self.bytes):
            raise ValueError("the vocabulary has no byte pieces to fall back to")
        # What each id adds to a decoded text; None marks a byte, whose neighbours decide.
        self.surface = [names[i].replace(SPACE, " ").encode() for i in range(size)]
        for i in special:
            self.surface[i] = UNKNOWN_SURFACE.encode() if lib.is_unknown(i) else b""
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.silent = {i for i in special if lib.is_control(i)}
        self.byte_ids = set(self.bytes)
        self.words = re.compile(self._word_pattern())
        self.cache: dict[str, bytes] = {}  # the ids of a word as the bytes of an array
        self.older: dict[str, bytes] = {}  # the cache before it was last full: words met again move back

    def _word_pattern(self) -> str:
        """Cut where no piece spans the cut: before space marks, around line breaks and behind letters."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return r"(?s).+"
        if any("\n" in piece and len(piece) > 1 for piece in self.ids):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        if any(re.search(f"{LETTER}(?!{LETTER}).", piece) for piece in self.ids):
            return f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        return f"\n+|{SPACE}*(?:(?!{LETTER})[^{SPACE}\n])*{LETTER}+|{SPACE}*[^{SPACE}\n]+|{SPACE}+"

    def merge(self, word: str) -> list[int]:
        """Ids of one word whose spaces are already marked, by the agenda."""
        scores, push, pop = self.scores, heapq.heappush, heapq.heappop
        symbols = list(word)
        last = len(symbols) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        agenda = [(-scores[pair], i, i + 1, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged = pop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != merged:
                continue  # one of the two was merged with another symbol meanwhile
            symbols[left], symbols[right] = merged, ""
            beyond = after[left] = after[right]
            if beyond <= last:
                before[beyond] = left
                pair = merged + symbols[beyond]
                if pair in scores:
                    push(agenda, (-scores[pair], left, beyond, pair))
            previous = before[left]
            if previous >= 0:
                pair = symbols[previous] + merged
                if pair in scores:
                    push(agenda, (-scores[pair], previous, left, pair))
        out: list[int] = []
        for symbol in filter(None, symbols):
            i = self.ids.get(symbol)
            out.extend([i] if i is not None else [self.bytes[b] for b in symbol.encode()])
        return out

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words by the agenda and hold each against the library's own ids."""
        ids = [self.merge(w) for w in words]
        # The library puts a space mark before a text, so a word is checked behind one more mark
        # or, where it starts with marks already, with one of them left to the library.
        marked = [w.startswith(SPACE) for w in words]
        asked = [w[1:] if m else "\n" + w for w, m in zip(words, marked, strict=True)]
        lead = len(self.library.encode("\n"))
        for word, got, m, expected in zip(words, ids, marked, self.library.encode(asked, num_threads=1), strict=True):
            if word != SPACE and got != (expected if m else expected[lead:]):
                raise ValueError(f"the merged pieces of {word!r} differ from the library's")
        return {w: array("i", i).tobytes() for w, i in zip(words, ids, strict=True)}

    def encode(self, texts: list[str | None]) -> list[array]:
        """Ids of each text, as the library's ``encode`` gives them."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        missing = {w for words in split for w in words if w not in self.cache}
        new = missing - self.older.keys()
        self.cache.update({w: self.older[w] for w in missing - new})
        if new:
            self.cache.update(self._learn(sorted(new)))
        out = [array("i", b"".join(map(self.cache.__getitem__, words))) for words in split]
        for w in new:
            if len(w) > CACHED_LENGTH:
                del self.cache[w]
        if len(self.cache) > CACHED_WORDS // 2:
            self.cache, self.older = {}, self.cache
        return out

    def decode(self, ids: array | list[int]) -> str:
        """The text of ``ids``, as the library's ``decode`` gives it."""
        data = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if i not in self.silent), None)
        if first is not None and first not in self.byte_ids and not self.library.is_unknown(first) \
                and data.startswith(b" "):
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return self._decode_broken(data)

    @staticmethod
    def _decode_broken(data: bytes) -> str:
        """UTF-8 in which each byte that starts no whole character becomes a replacement mark."""
        out, at = [], 0
        while at < len(data):
            for n in (1, 2, 3, 4):
                try:
                    out.append(data[at:at + n].decode())
                    break
                except UnicodeDecodeError:
                    n = 0
            else:
                out.append(REPLACEMENT)
                n = 1
            at += n
        return "".join(out)


_LOADED: dict[int, MergeVocabulary] = {}


def _vocabulary(model: bytes) -> MergeVocabulary:
    """One vocabulary for each Python worker, kept from task to task with its cache."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = MergeVocabulary(model)
    return _LOADED[key]


def read_model(path: str) -> bytes:
    """The bytes of a vocabulary file (about half a megabyte), to be sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids",
                  decoded: str | None = None) -> DataFrame:
    """``df`` with the piece ids of ``text`` and, if named, the text decoded from them again."""
    added = [c for c in (ids, decoded) if c]
    ship_package(df.sparkSession)
    df = df.drop(*[c for c in df.columns if c.lower() in {a.lower() for a in added}])
    at = df.columns.index(text)
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    if decoded:
        schema = schema.add(decoded, T.StringType(), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in small_batches(batches, at, TEXT_AT_ONCE):
            found = vocabulary.encode(batch.column(at).to_pylist())
            flat, ends = array("i"), array("i", [0])
            for x in found:
                flat.extend(x)
                ends.append(len(flat))
            lists = pa.ListArray.from_arrays(pa.array(memoryview(ends), pa.int32()),
                                             pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)]))
            out = [*batch.columns, lists]
            if decoded:
                out.append(pa.array([vocabulary.decode(x) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=[*batch.schema.names, *added])

    return df.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids and back: token count and digests of ids and decoded text.

    ``model_path`` defaults to the BPE model in the folder that ``TOKENIZER_DIR`` names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, model, decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
