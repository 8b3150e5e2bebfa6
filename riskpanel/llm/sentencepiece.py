"""SentencePiece encoding and decoding through the tokenizers library.

The model file is parsed, and its normaliser, space marker, pieces (unigram
scores or the merges that byte-pair scores imply) and byte fallback are rebuilt
as a fast tokenizer.  No piece of a usual model reaches across a space, so texts
are cut at spaces and each distinct word is encoded once, in multithreaded
batches.  Every such word is also encoded by the original library, and a text
with a word on which the two differ is marked.

* Null texts have no ids; empty texts have an empty list.
* Texts that the model's normaliser changes do not come back unchanged.
* Repeated rows are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, normalizers

from riskpanel.llm.columns import with_text_columns

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN, CONTROL, BYTE = 2, 3, 6
KNOWN_WORDS = 300_000  # of each worker, about 60 MB; a word that is no longer known is encoded again, by both libraries
TEXTS_AT_ONCE = 64  # encoded words take far more memory than their text until their ids are copied
THREADS = 2  # of each worker; more of them cost memory and gain nothing, as every core has a worker
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


def read_message(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at : at + size]
        at += size


class PieceModel:
    """Vocabulary and settings of a SentencePiece model file."""

    def __init__(self, data: bytes):
        self.data = data
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normaliser: dict = {}
        for field, value in read_message(data):
            if field == 1:
                piece = dict(read_message(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif field in (2, 3):
                (trainer if field == 2 else normaliser).update(read_message(value))
        self.unigram = trainer.get(3, 1) == 1
        self.byte_fallback = bool(trainer.get(35, 0))
        self.character_map = normaliser.get(2, b"")
        self.prefix = bool(normaliser.get(3, 1))
        self.squeeze = bool(normaliser.get(4, 1))
        self.cut_at_spaces = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in self.pieces)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces in the order in which byte-pair encoding joins them."""
        number = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        found = []
        for piece, score, kind in self.pieces:
            if kind not in (UNKNOWN, CONTROL, BYTE):
                for k in range(1, len(piece)):
                    if piece[:k] in number and piece[k:] in number:
                        found.append((-score, number[piece[:k]], number[piece[k:]], piece[:k], piece[k:]))
        return [(a, b) for *_, a, b in sorted(found)]

    def normaliser(self) -> normalizers.Normalizer:
        """The model's text normalisation, with spaces turned into the marker."""
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.squeeze:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] if self.prefix else []
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])

    def tokenizer(self) -> Tokenizer:
        """The model for the tokenizers library; its input is normalised text."""
        unknown = next((i for i, x in enumerate(self.pieces) if x[2] == UNKNOWN), None)
        if self.unigram:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        else:
            model = models.BPE(
                vocab={piece: i for i, (piece, _, _) in enumerate(self.pieces)}, merges=self.merges(),
                unk_token=None if unknown is None else self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback,
            )
        built = Tokenizer(model)
        return built


class PieceCodec:
    """Encodes and decodes texts, remembering the words it has seen."""

    def __init__(self, data: bytes):
        import sentencepiece

        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))  # read when the first batch is encoded
        self.model = PieceModel(data)
        self.backend = self.model.tokenizer()
        self.normaliser = self.model.normaliser()
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.plain = not self.model.character_map and not self.model.squeeze and self.model.prefix
        self.texts = [self._text(piece, kind) for piece, _, kind in self.model.pieces]
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def segments(self, text: str) -> list[str]:
        """Normalised text cut where no piece can reach across."""
        if not text:
            return []
        normal = SPACE + text.replace(" ", SPACE) if self.plain else self.normaliser.normalize_str(text)
        return SEGMENT.findall(normal) if self.model.cut_at_spaces else [normal]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Ids of each text, and whether both libraries agree on all its words."""
        cut = [self.segments(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            self.differing.clear()
            new = list(set().union(*cut))
        ids = [x.ids for x in self.backend.encode_batch_fast(new, add_special_tokens=False)]
        if self.plain:  # the original adds the first marker by itself
            expected = self.original.encode([x[1:].replace(SPACE, " ") for x in new], num_threads=THREADS) if new else []
            self.differing.update(x for x, a, b in zip(new, ids, expected, strict=True) if a != b and x != SPACE)
        self.known.update((x, array("i", i).tobytes()) for x, i in zip(new, ids, strict=True))
        found = []
        for text, words in zip(texts, cut, strict=True):
            same = self.differing.isdisjoint(words) if self.plain else None
            joined = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
            found.append((joined, bool(len(joined) == 0 or same) if same is not None else self.original.encode(text) == joined.tolist()))
        return found

    @staticmethod
    def _text(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {UNKNOWN: " \u2047 ", CONTROL: ""}.get(kind, piece.replace(SPACE, " ")).encode()

    def decode(self, ids: list) -> list[str]:
        """Texts of lists of ids; bytes that are no valid text become replacement characters."""
        texts = [b"".join(map(self.texts.__getitem__, x)).decode("utf-8", "replace") for x in ids]
        return [x.removeprefix(" ") for x in texts] if self.model.prefix else texts


_codecs: dict[int, PieceCodec] = {}


def codec(data: bytes) -> PieceCodec:
    """This process's codec for a model file."""
    return _codecs.get(hash(data)) or _codecs.setdefault(hash(data), PieceCodec(data))


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``parity`` (both libraries agree) and ``round_trip`` (decoding gives the text)."""
    with open(model_path, "rb") as file:
        data = file.read()

    def compute(texts: pa.Array) -> list[pa.Array]:
        pieces, ids, counts, parity, round_trip = codec(data), [np.empty(0, np.int32)], [], [], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            some = [x or "" for x in texts.slice(first, TEXTS_AT_ONCE).to_pylist()]
            found = pieces.encode(some)
            ids += [x for x, _ in found]
            counts += [len(x) for x, _ in found]
            parity += [same for _, same in found]
            round_trip += [a == b for a, b in zip(pieces.decode([x.tolist() for x, _ in found]), some, strict=True)]
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), mask=np.append(texts.is_null().to_numpy(False), False))
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
        return [lists, pa.array(counts, pa.int32()), pa.array(parity, pa.bool_()), pa.array(round_trip, pa.bool_())]

    added = "token_ids array<int>, n_tokens int, parity boolean, round_trip boolean"
    return with_text_columns(docs, text, compute, added, keep_text)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids; null where the list is null."""
    with open(model_path, "rb") as file:
        data = file.read()
    kept = encoded.drop("decoded")
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at).to_pylist()
            texts = codec(data).decode([x or [] for x in lists])
            texts = [None if x is None else t for x, t in zip(lists, texts, strict=True)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", StringType())]))


def default_model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into pieces: ``doc_id``, ``token_ids``, ``n_tokens``, ``parity``, ``round_trip``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, default_model_path(), keep_text=False)
