"""Token counts from a subword vocabulary compiled to a finite-state machine.

The encoder joins neighbouring symbols in the order of their scores. The last
token of an encoded text and the encoding before it depend on a bounded tail
only, so a machine that reads one character at a time can tell by how much the
count changes: its states are such tails, and its transitions carry the change.
States are compiled when a text first reaches them.

Texts are read in chunks side by side. A chunk's effect is a map from the state
it is entered in to the state it ends in. All chunks start from one guessed
state; then the chunks' ends are composed: a chunk entered in another state is
read again only until it falls into the states it has been through before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from billrun.llm.words import slices, text_bytes

CHUNK = 256
#: Cells in use of the transition table from which it is compiled anew; bounds a task's memory.
MAX_CELLS = 32_000_000
_SPACE = "▁"
_RESET = 0
_machines: dict[str, TokenCounter] = {}


class TokenCounter:
    """Counts tokens as a ``sentencepiece`` BPE model without normalisation gives them."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.score = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.open = {piece[:n] for piece in self.score for n in range(1, len(piece))}
        self.joined = set("".join(piece for piece in self.score if len(piece) > 1))
        self.apart: dict[tuple[str, str], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.symbols = np.full(0x110000, -1, dtype=np.int32)
        self.characters = [""]
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.target = np.full((1024, 128), -1, dtype=np.int32)
        self.change = np.zeros((1024, 128), dtype=np.int8)
        self.shared: dict[int, int] = {}
        self.start = self._number("", (None,), (0,))

    def _number(self, tail: str, last: tuple, counts: tuple) -> int:
        """The state with this tail, and the last token and relative count at each place in it."""
        key = (tail, last, counts)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            if len(self.states) > len(self.target):
                self.target = np.concatenate((self.target, np.full_like(self.target, -1)))
                self.change = np.concatenate((self.change, np.zeros_like(self.change)))
        return self.numbers[key]

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Whether two tokens side by side are encoded as just these."""
        if left is None:
            return True
        if (left, right) not in self.apart:
            parts, cut = list(left + right), len(left)
            while True:
                best, at = None, -1
                for i in range(len(parts) - 1):
                    score = self.score.get(parts[i] + parts[i + 1])
                    if score is not None and (best is None or score > best):
                        best, at = score, i
                if best is None:
                    break
                if sum(map(len, parts[:at + 1])) == cut:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.apart[left, right] = best is None and parts == [left, right]
        return self.apart[left, right]

    def _alone(self, character: str) -> int:
        """Tokens of a single character: those missing in the vocabulary are written as bytes."""
        return 1 if character in self.score else len(character.encode("utf-8"))

    def _compile(self, state: int, symbol: int) -> None:
        tail, last, counts = self.states[state]
        character = self.characters[symbol]
        if symbol == _RESET:
            self.target[state, symbol] = self.start
            return
        if character not in self.joined:
            self.target[state, symbol] = self.start
            self.change[state, symbol] = self._alone(character)
            return
        text = tail + character
        for at in range(len(text)):
            token = text[at:]
            if (token in self.score or len(token) == 1) and self._stay_apart(last[at], token):
                break
        total = counts[at] + (1 if len(token) > 1 else self._alone(token))
        last, counts = (*last, token), (*counts, total)
        at = next((i for i in range(len(text)) if text[i:] in self.open), len(text))
        # No token holds a space after another character, so what stands before one doesn't matter.
        last = tuple(None if text[i:i + 1] == _SPACE and last[i] and last[i][-1] != _SPACE else last[i]
                     for i in range(at, len(text) + 1))
        target = self._number(text[at:], last, tuple(c - total for c in counts[at:]))
        self.target[state, symbol] = target
        self.change[state, symbol] = total

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = self.target[state, symbol]
        if after.min() < 0:
            new = np.flatnonzero(after < 0)
            width = self.target.shape[1]
            for cell in np.unique(state[new].astype(np.int64) * width + symbol[new]):
                self._compile(int(cell // width), int(cell % width))
            after = self.target[state, symbol]
        return after, self.change[state, symbol]

    def _symbols(self, codes: np.ndarray) -> np.ndarray:
        found = self.symbols[codes]
        if len(found) and found.min() < 0:
            for code in np.unique(codes[found < 0]):
                character = chr(code)
                if character in self.joined:
                    self.symbols[code] = len(self.characters)
                else:  # characters that no token joins to others differ in their count only
                    self.symbols[code] = self.shared.setdefault(self._alone(character), len(self.characters))
                if self.symbols[code] == len(self.characters):
                    self.characters.append(character)
            while len(self.characters) > self.target.shape[1]:
                self.target = np.concatenate((self.target, np.full_like(self.target, -1)), axis=1)
                self.change = np.concatenate((self.change, np.zeros_like(self.change)), axis=1)
            found = self.symbols[codes]
        return found

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        if len(self.states) * self.target.shape[1] > MAX_CELLS:
            self._clear()
        data, offsets = text_bytes(column)
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype="<u4").astype(np.int64)
        first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        codes[codes == 32] = ord(_SPACE)
        symbols = self._symbols(codes)
        # Every text starts anew, and one that isn't empty with a space.
        space = self._symbols(np.array([ord(_SPACE)]))[0]
        some = np.diff(first) > 0
        lead = np.column_stack((np.full(len(some), _RESET), np.where(some, space, _RESET))).ravel()
        symbols = np.insert(symbols, np.repeat(first[:-1], 2), lead)
        begin = first + 2 * np.arange(len(first))

        chunks = -(-len(symbols) // CHUNK)
        by_step = np.zeros(chunks * CHUNK, dtype=np.int32)
        by_step[:len(symbols)] = symbols
        by_step = np.ascontiguousarray(by_step.reshape(chunks, CHUNK).T)
        passed, change = np.empty_like(by_step), np.empty(by_step.shape, dtype=np.int8)
        entered = np.full(chunks, self.start, dtype=np.int32)
        state = entered
        for i in range(CHUNK):
            state, change[i] = self._step(state, by_step[i])
            passed[i] = state
        while True:
            wanted = np.concatenate(([self.start], passed[-1, :-1])).astype(np.int32)
            lanes = np.flatnonzero(wanted != entered)
            if not len(lanes):
                break
            entered, state = wanted, wanted[lanes]
            for i in range(CHUNK):
                state, change[i, lanes] = self._step(state, by_step[i, lanes])
                differ = passed[i, lanes] != state
                passed[i, lanes] = state
                lanes, state = lanes[differ], state[differ]
                if not len(lanes):
                    break
        total = np.concatenate(([0], np.cumsum(change.T.ravel(), dtype=np.int64)))
        return total[begin[1:]] - total[begin[:-1]]


def counter(model_file: str) -> TokenCounter:
    """The compiled machine of this Python process for a model file."""
    if model_file not in _machines:
        _machines[model_file] = TokenCounter(model_file)
    return _machines[model_file]


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    A null text counts as empty and has no tokens. Repeated rows are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = counter(model_file)
        for batch in slices(batches):
            tokens = machine.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(text_bytes(batch.column("text"))[1])),
                 pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
