"""Subword pieces: encode texts by the best path over a vocabulary, and decode.

The vocabulary is a SentencePiece model file.  Its pieces stand in a
double-array trie over UTF-8 bytes; the encoding of a text is the sequence of
pieces with the highest sum of log scores (Viterbi).  A character that no piece
covers becomes byte pieces.  A space stands for the vocabulary's white-space
marker, and a marker character in a text itself becomes bytes, so that decoding
gives every text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from lakeward._executor import ship_module

ship_module(__name__)

MARKER = "▁"
CACHED_WORDS, CACHED_LENGTH = 200_000, 64
# Log score below the rarest piece's at which a character is spelled in bytes.
BYTES_PENALTY = 10.0


class PieceCodec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, scores: dict[bytes, tuple[int, float]], byte_ids: list[int], spelled: dict[int, bytes]):
        """``scores``: id and log score by piece, spaces for markers; ``spelled``: bytes by id."""
        self.byte_ids, self.spelled = byte_ids, spelled
        self.unknown = min((s for _, s in scores.values()), default=0.0) - BYTES_PENALTY
        # Where no piece holds a space after another character, words can be encoded one by one.
        self.words = re.compile(rb" *[^ ]+| +") if not any(b" " in p.lstrip(b" ") for p in scores) else re.compile(rb"(?s).+")
        self._build(scores)
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read a model file.  Merge ranks, which byte-pair models hold, become log scores by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in ids if not model.is_byte(i)}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -log(2 - s) for i, s in scores.items()}
        byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary has no piece for every byte")
        spelled = {i: model.id_to_piece(i).replace(MARKER, " ").encode() for i in scores}
        pieces = {spelled[i]: (i, s) for i, s in sorted(scores.items(), reverse=True)}
        return cls(pieces, [byte_ids[b] for b in range(256)], spelled | {i: bytes([b]) for b, i in byte_ids.items()})

    def _build(self, scores: dict[bytes, tuple[int, float]]) -> None:
        """Lay the trie into two arrays: the child of ``node`` by ``byte`` is ``base[node] + byte`` if ``check`` there is ``node``."""
        tree: dict = {}
        for piece, found in scores.items():
            at = tree
            for byte in piece:
                at = at.setdefault(byte, {})
            at[-1] = found
        base, check, value, taken = [0], [-1], [None], bytearray(b"\1")
        waiting, first = [(0, tree)], 1
        while waiting:
            node, children = waiting.pop()
            value[node] = children.pop(-1, None)
            if not children:
                base[node] = -1
                continue
            low, high = min(children), max(children)
            place = first = self._free(taken, first)
            while place <= low or any(taken[place - low + b:place - low + b + 1] == b"\1" for b in children):
                place = self._free(taken, place + 1)
            base[node] = place - low
            if grow := base[node] + high + 1 - len(taken):
                if grow > 0:
                    for array, empty in ((base, -1), (check, -1), (value, None)):
                        array.extend([empty] * grow)
                    taken.extend(bytes(grow))
            for byte, below in children.items():
                taken[base[node] + byte], check[base[node] + byte] = 1, node
                waiting.append((base[node] + byte, below))
        self.base, self.check, self.value = base, check + [-1] * 256, value

    @staticmethod
    def _free(taken: bytearray, start: int) -> int:
        found = taken.find(0, start)
        return found if found >= 0 else max(start, len(taken))

    def best_path(self, word: bytes) -> list[int]:
        """Ids of the pieces with the highest total score; of equal paths, the one with the longest last piece."""
        base, check, value = self.base, self.check, self.value
        best, back = [0.0] + [-inf] * len(word), [None] * (len(word) + 1)
        for start, lead in enumerate(word):
            so_far = best[start]
            if so_far == -inf:
                continue
            end = start + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            if so_far + self.unknown > best[end]:
                best[end], back[end] = so_far + self.unknown, (start, -1)
            node, at = 0, start
            while at < len(word) and base[node] >= 0 and check[base[node] + word[at]] == node:
                node = base[node] + word[at]
                at += 1
                if value[node] and so_far + value[node][1] > best[at]:
                    best[at], back[at] = so_far + value[node][1], (start, value[node][0])
        ids, at = [], len(word)
        while at:
            start, piece = back[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[start:at])]
            at = start
        return ids[::-1]

    def _encode_word(self, word: bytes) -> bytes:
        found = np.array(self.best_path(word), np.int32).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; an empty text has none."""
        known, encode = self._known, self._encode_word
        words = self.words.findall(b" " + text.encode()) if text else []
        return np.frombuffer(b"".join([known.get(w) or encode(w) for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space put before its first word."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_documents(docs: DataFrame, codec: PieceCodec, decoded: bool = False) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` of every document.

    ``restored`` says whether decoding gives the text back; ``decoded`` adds
    that text as ``decoded_text``.  Null texts count as empty and have no pieces.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, n_pieces int, restored boolean"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, 1000):
                part = rows.slice(start, 1000)
                texts = [t or "" for t in part["text"].to_pylist()]
                found = [codec.encode(t) for t in texts]
                back = [codec.decode(ids) for ids in found]
                sizes = np.array([len(ids) for ids in found], np.int32)
                pieces = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(found))
                columns = {"doc_id": part["doc_id"], "pieces": pieces, "n_pieces": pa.array(sizes),
                           "restored": pa.array([a == b for a, b in zip(texts, back)], pa.bool_())}
                yield pa.RecordBatch.from_pydict(columns | ({"decoded_text": pa.array(back, pa.string())} if decoded else {}))

    return docs.select("doc_id", "text").mapInArrow(encode, schema + ", decoded_text string" * decoded)
