"""SentencePiece BPE encoding by vectorised merge rounds.

A text is cut into words that no piece spans. Words not met before are merged
together in flat arrays (see ``merge_rounds``); the ids of a text are those of
its words in order.

Characters that no piece covers become byte pieces, as the library writes them.

Defined results: a null text counts as empty, has no ids and decodes to the
empty text; repeated or null ids give one row per input row.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.memo import UnitMemo, in_groups
from rollbook.llm.merge_rounds import MergeTable
from rollbook.llm.store import read_corpus

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space


class PieceEncoder:
    """The merge table of a SentencePiece BPE model, and batch encoding with it."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = sp = SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        normal = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): i for i in normal}
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span a space cannot be encoded word by word")
        # Words end before a space; a line break that no piece contains ends them too.
        stop = "" if any("\n" in p for p in pieces) else "\n"
        self.units = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + (f"|{stop}+" if stop else ""))

        # Symbols are piece ids, then characters that occur only inside pieces.
        symbols = dict(pieces)
        for piece in pieces:
            for char in piece:
                symbols.setdefault(char, sp.get_piece_size() + len(symbols))
        self.n_pieces = sp.get_piece_size()
        self.of_char = np.full(0x110000, -1, dtype=np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        order = sorted(pieces, key=lambda p: (-sp.get_score(pieces[p]), pieces[p]))
        self.table = MergeTable(
            ((symbols[p[:cut]], symbols[p[cut:]], rank) for rank, p in enumerate(order)
             for cut in range(1, len(p)) if p[:cut] in symbols and p[cut:] in symbols),
            [pieces[p] for p in order], max(symbols.values()) + 1)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each (non-empty) word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        word, at, symbol = self.table.merge(self.of_char[chars], lengths)
        plain = (symbol >= 0) & (symbol < self.n_pieces)
        if not plain.all():
            word, symbol = self._with_bytes(word, symbol, chars[at], plain)
        ends = np.searchsorted(word, np.arange(1, len(words)))
        return np.split(symbol, ends)

    def _with_bytes(self, word, symbol, chars, plain):
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        other = np.flatnonzero(~plain)
        utf8 = [chr(c).encode("utf-8") for c in chars[other]]
        repeats = np.ones(len(symbol), dtype=np.int64)
        repeats[other] = [len(b) for b in utf8]
        filled = np.repeat(symbol, repeats)
        filled[np.repeat(~plain, repeats)] = self.byte_ids[np.frombuffer(b"".join(utf8), dtype=np.uint8)]
        return np.repeat(word, repeats), filled


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceEncoder, UnitMemo]:
    encoder = PieceEncoder(path)

    def encode(words: list[str]):
        for at in range(0, len(words), 20_000):
            for ids in encoder.encode_words(words[at:at + 20_000]):
                yield ids.tobytes()

    return encoder, UnitMemo(encode)


def encode_texts(path: str, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text, as the library encodes it."""
    encoder, memo = _encoder(path)
    units = [encoder.units.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    return [np.frombuffer(b"".join(v), dtype=np.int32) for v in memo.values(units)]


def _digests(path: str):
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        decode = _encoder(path)[0].processor.decode
        rows = []
        for group in in_groups(texts):
            for ids in encode_texts(path, group):
                ids = ids.tolist()
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], dtype=object)

    return digest


def encode_column(path: str):
    """A column function: the ids of a text column as ``array<int>``."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for group in in_groups(texts) for ids in encode_texts(path, group)])

    return encode


def decode_column(path: str):
    """A column function: the text of an ``array<int>`` column of ids."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        processor = _encoder(path)[0].processor
        return pd.Series([processor.decode(i.tolist()) for i in ids], dtype=object)

    return decode


def encoded_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the decoded text."""
    return docs.select("doc_id", _digests(model_path)(F.coalesce("text", F.lit(""))).alias("e")
                       ).select("doc_id", "e.*")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k piece model."""
    return encoded_digests(read_corpus(spark, sf_dir, "documents"),
                           os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
