"""Token ids of whole text columns for a tokenizer with word ends.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are those of its white-space separated words in order. Each
distinct word of a batch is encoded once, all of them in one call, and the ids
are dealt back to the texts with NumPy.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from billrun.llm.words import split_words

# Characters that mark the end of a word and the gap between two; words that hold them are encoded apart.
_END, _GAP = "\x01", "\x02"
_WORD_END = "</w>"


class WordBpe:
    """Encoder for a ``tokenizers`` file of lower-casing BPE whose last symbol of a word ends in ``</w>``.

    Words of ASCII and Latin letters go through a rank table made from the
    file's merges, with a byte standing for the word end; all others, and texts
    that may hold special tokens, through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(pattern.replace(r"[^\s", rf"[^{_GAP}\s"))
        vocabulary = spec["model"]["vocab"]
        # Byte-level vocabularies write bytes that don't print as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        byte = {c: b for b, c in letter.items()}
        end, gap = _END.encode(), _GAP.encode()
        ranks = {bytes([b]): b for b in range(256)}
        ids = [vocabulary[letter[b]] for b in range(256)]
        symbols = [(bytes([b]) + end, letter[b] + _WORD_END) for b in range(256) if bytes([b]) not in (end, gap)]
        for merge in spec["model"]["merges"]:
            token = "".join(merge if isinstance(merge, list) else merge.split(" "))
            whole = token.removesuffix(_WORD_END)
            symbols.append((bytes(byte[c] for c in whole) + end * (whole != token), token))
        for key, token in symbols:
            ranks[key] = len(ranks)
            ids.append(vocabulary[token])
        self.ids = np.array(ids, dtype="<u4")
        self.gap = _GAP.encode()[0]
        self.ranks = tiktoken.Encoding("words", pat_str=f"[^{_END}{_GAP}]+{_END}|{_GAP}",
                                       mergeable_ranks=ranks, special_tokens={})

    def _by_library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, joined, and how many each has."""
        if not len(starts):
            return np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
        size = ends - starts + 1
        stops = np.cumsum(size)
        joined = np.append(data, np.uint8(0))[np.repeat(starts - (stops - size), size) + np.arange(stops[-1])]
        joined[stops - 1] = self.gap
        # Control characters, other scripts, and 0xC2: signs and white space beyond ASCII.
        unusual = (joined < 0x20) | (joined == 0x7F) | (joined == 0xC2) | (joined >= 0xC9)
        unusual[stops - 1] = False
        odd = np.unique(np.searchsorted(stops, np.flatnonzero(unusual), side="right"))
        text = joined[:-1].tobytes()
        words = text.split(_GAP.encode()) if not len(odd) else [data[s:e].tobytes() for s, e in zip(starts, ends)]
        apart = self._by_library([words[i].decode("utf-8") for i in odd])
        if len(odd):
            for i in odd:
                words[i] = b""
            text = _GAP.encode().join(words)
        text = unicodedata.normalize("NFC", text.decode("utf-8")).lower()
        ranks = np.array(self.ranks.encode_ordinary(self.parts.sub(rf"\g<0>{_END}", text)), dtype=np.int64)
        gaps = np.flatnonzero(ranks == self.gap)
        counts = np.diff(gaps, prepend=-1, append=len(ranks)) - 1
        ids = self.ids[np.delete(ranks, gaps)]
        if len(odd):
            at = np.cumsum(counts)[odd]
            ids = np.insert(ids, np.repeat(at, [len(a) for a in apart]), np.concatenate(apart))
            counts[odd] = [len(a) for a in apart]
        return ids, counts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: none) in one array, and the offset of each text's first id."""
        special = np.flatnonzero(pc.fill_null(pc.match_substring(column, "<|"), False).to_numpy(zero_copy_only=False))
        if len(special):
            column = pc.fill_null(column, "")
            whole = self._by_library([column[int(i)].as_py() for i in special])
            keep = np.ones(len(column), dtype=bool)
            keep[special] = False
            column = pc.if_else(pa.array(keep), column, "")
        words = split_words(column, alphanumeric=False)
        _, index, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        ids, counts = self._distinct(words.data, words.starts[index], words.ends[index])
        sizes = counts[inverse]
        stops = np.cumsum(sizes)
        begin = (np.cumsum(counts) - counts)[inverse]
        total = int(stops[-1]) if len(stops) else 0
        out = ids[np.repeat(begin - (stops - sizes), sizes) + np.arange(total)]
        offsets = np.concatenate(([0], stops))[words.first]
        if len(special):
            lengths = np.array([len(w) for w in whole])
            out = np.insert(out, np.repeat(offsets[special], lengths), np.concatenate(whole))
            grown = np.zeros(len(column), dtype=np.int64)
            grown[special] = lengths
            offsets = offsets + np.concatenate(([0], np.cumsum(grown)))
        return out, offsets
