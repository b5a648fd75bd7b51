"""SentencePiece encoding as a shortest path through a weighted transducer, for many words at once."""

from __future__ import annotations

import re

import numpy as np

SPACE = "▁"
#: Words of which the pieces are kept in a worker; the store starts anew beyond that.
KEPT_WORDS = 400_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FAR = np.float32(np.inf)


class PieceTransducer:
    """Normaliser, pieces and byte fallback of a SentencePiece model, compiled for composition with texts.

    The normaliser puts a space in front and writes spaces as U+2581. An arc of the piece transducer reads the
    letters of a piece and writes its id; letters without a piece become the ids of their bytes. Path weights add
    up and the least one wins. In a unigram model an arc weighs its negative score. In a merge model (BPE) an arc
    may only follow another if merging the letters of both would end in just these two pieces; that leaves one
    path, the one that merging by priority gives. No piece has a space after another letter, so a text falls
    apart into words that are composed on their own.
    """

    def __init__(self, pieces: list[str], scores: list[float], special: set[int], byte_ids: list[int], merges: bool):
        self.pieces, self.byte_ids, self.merges = pieces, byte_ids, merges
        self.score = np.array(scores, np.float32)
        plain = [i for i in range(len(pieces)) if i not in special and i not in set(byte_ids)]
        self.number = {pieces[i]: i for i in plain}
        letters = "".join(re.escape(p) for p in self.number if len(p) == 1 and p != SPACE)
        self.words = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|(?s:.)")
        self.longest = max(map(len, self.number))
        self.lengths = np.array([len(p) for p in pieces])
        hashes = np.array([self._hash(p) for p in self.number], np.uint64)
        self._index(hashes, np.array(plain))
        self.runs = [n for n in range(self.longest, 0, -1) if SPACE * n in self.number]
        self.text = [p.replace(SPACE, " ").encode() for p in pieces]
        for value, i in enumerate(byte_ids):
            self.text[i] = bytes([value])
        for i in special:
            self.text[i] = b""
        self.known: dict[str, bytes] = {}
        if merges:
            self._merge_trees()
        self.settled: np.ndarray | None = None

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Read the pieces of a model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        pieces, scores = [model.id_to_piece(i) for i in size], [model.get_score(i) for i in size]
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        merges = all(s == round(s) for s in scores)
        return cls(pieces, scores, special, byte_ids, merges)

    @classmethod
    def restore(cls, state: dict) -> PieceTransducer:
        """A compiled model over its attributes as ``vars`` gives them; words learned stay in that dictionary."""
        model = cls.__new__(cls)
        model.__dict__ = state
        return model

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for letter in text:
            value = (value * int(MULTIPLIER) + ord(letter) + 1) % 2**64
        return value

    def _index(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        """Two tables addressed by different bits of a hash; what finds its place taken in one goes to the next."""
        self.tables = []
        for shift in (46, 28, 10):
            slot = (hashes * MULTIPLIER >> np.uint64(shift) & np.uint64(0x3FFFF)).astype(np.int64)
            _, first = np.unique(slot, return_index=True)
            keys, values = np.zeros(1 << 18, np.uint64), np.full(1 << 18, -1, np.int32)
            keys[slot[first]], values[slot[first]] = hashes[first], ids[first]
            self.tables.append((np.uint64(shift), keys, values))
            hashes, ids = np.delete(hashes, first), np.delete(ids, first)
            if not len(hashes):
                return
        raise ValueError("two pieces have the same hash")

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of hashed strings, -1 where there is none."""
        shift, keys, values = self.tables[0]
        slot = (hashes * MULTIPLIER >> shift).astype(np.int64)
        out = values[slot]
        other = np.flatnonzero((out >= 0) & (keys[slot] != hashes))
        out[other] = -1
        for shift, keys, values in self.tables[1:]:
            slot = (hashes[other] * MULTIPLIER >> shift & np.uint64(0x3FFFF)).astype(np.int64)
            here = keys[slot] == hashes[other]
            out[other[here]] = values[slot[here]]
        return out

    def _merge_trees(self) -> None:
        """For every piece, the symbols at its left and right edge while it is merged, and when each is used up."""
        size = len(self.pieces)
        edges: dict[str, list[list[tuple[int, float]]]] = {"left": [[] for _ in range(size)], "right": [[] for _ in range(size)]}
        self.hash_of, self.power_of = np.zeros(size, np.uint64), np.ones(size, np.uint64)
        self.whole = np.zeros(size, bool)
        for piece, i in self.number.items():
            self.hash_of[i], self.power_of[i] = self._hash(piece), pow(int(MULTIPLIER), len(piece), 2**64)
            symbols = list(piece)
            left, right = [symbols[0]], [symbols[-1]]
            used = {"left": [], "right": []}
            while len(symbols) > 1:
                options = [(self.score[self.number[a + b]], -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.number]
                if not options:
                    break
                score, k = max(options)
                k = -k
                if k == 0:
                    used["left"].append(score)
                    left.append(symbols[0] + symbols[1])
                if k == len(symbols) - 2:
                    used["right"].append(score)
                    right.append(symbols[-2] + symbols[-1])
                symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            self.whole[i] = len(symbols) == 1
            if self.whole[i]:
                edges["left"][i] = list(zip((self.number[s] for s in left), [*used["left"], -np.inf]))
                edges["right"][i] = list(zip((self.number[s] for s in right), [*used["right"], -np.inf]))
        deep = max(len(x) for side in edges.values() for x in side)
        self.edge, self.until = {}, {}
        for side, rows in edges.items():
            self.edge[side], self.until[side] = np.zeros((size, deep), np.int32), np.full((size, deep), -np.inf, np.float32)
            for i, row in enumerate(rows):
                for k, (symbol, score) in enumerate(row):
                    self.edge[side][i, k], self.until[side][i, k] = symbol, score

    def _may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the letters of both pieces leaves just these two; settled pairs are looked up."""
        key = first.astype(np.int64) * len(self.pieces) + second
        slot = (key.astype(np.uint64) * MULTIPLIER >> np.uint64(44)).astype(np.int64)
        if self.settled is None:
            self.settled = np.full(1 << 20, -1, np.int64)
        stored = self.settled[slot]
        out = (stored & 1).astype(bool)
        new = np.flatnonzero(stored >> 1 != key)
        if len(new):
            out[new] = self._merge_apart(first[new], second[new])
            self.settled[slot[new]] = key[new] << 1 | out[new]
        return out

    def _merge_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Follow the symbols on both sides of the border; a merge across it that comes first joins the pieces."""
        out = np.ones(len(first), bool)
        left, right = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        going = np.arange(len(first))
        while len(going):
            a, b = first[going], second[going]
            x, y = self.edge["right"][a, left[going]], self.edge["left"][b, right[going]]
            end_x, end_y = self.until["right"][a, left[going]], self.until["left"][b, right[going]]
            joint = self._find(self.hash_of[x] * self.power_of[y] + self.hash_of[y])
            score = np.where(joint >= 0, self.score[joint], -np.inf)
            across = (score >= end_y) & (score > end_x) & (joint >= 0)
            out[going[across]] = False
            done = across | np.isneginf(end_x) & np.isneginf(end_y)
            step_left = end_x >= end_y
            left[going] += step_left
            right[going] += ~step_left
            going = going[~done]
        return out

    def _compose(self, words: list[str]) -> list[bytes]:
        """Least-weight paths of words, longest word first, as the bytes of their int32 piece ids."""
        sizes = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        longest = int(sizes[0])
        having = np.searchsorted(-sizes, -np.arange(longest + 1), "right")  # words of at least this length come first
        prefix = [np.zeros(len(words), np.uint64)]
        cost = [np.zeros(len(words), np.float32)]
        last = np.full((longest + 1, len(words)), -1, np.int32)
        power = [np.uint64(pow(int(MULTIPLIER), n, 2**64)) for n in range(self.longest + 1)]
        for end in range(1, longest + 1):
            many = having[end]
            prefix.append(prefix[-1][:many] * MULTIPLIER + codes[starts[:many] + end - 1])
            cost.append(np.full(many, FAR))
            for n in range(1, min(end, self.longest) + 1):
                piece = self._find(prefix[end] - prefix[end - n][:many] * power[n])
                row = np.flatnonzero(piece >= 0)
                row = row[cost[end - n][row] < FAR]
                piece = piece[row]
                if self.merges:
                    fits = self.whole[piece]
                    if end > n:
                        fits &= self._may_follow(last[end - n][row], piece)
                    row, piece = row[fits], piece[fits]
                weight = cost[end - n][row] + (1 if self.merges else -self.score[piece])
                better = weight < cost[end][row]
                cost[end][row[better]], last[end][row[better]] = weight[better], piece[better]
        path, at = np.full((longest, len(words)), -1, np.int32), sizes.copy()
        rows, column = np.arange(len(words)), longest
        while len(rows := rows[at[rows] > 0]):
            column -= 1
            path[column][rows] = pieces = last[at[rows], rows]
            at[rows] -= self.lengths[pieces]
        path = np.ascontiguousarray(path.T)
        ids, ends = path[path >= 0].tobytes(), np.cumsum((path >= 0).sum(1)) * 4
        return [ids[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        """Compose words that are not known yet, in groups of similar length."""
        plain = []
        words |= {SPACE + w.lstrip(SPACE) for w in words if self.merges and w.startswith(SPACE * 2)} - self.known.keys()
        for word in words:
            body = word.lstrip(SPACE)
            if body and len(body) == 1 and len(word) == 1 and word not in self.number:
                self.known[word] = np.array([self.byte_ids[b] for b in word.encode("utf-8", "surrogatepass")], np.int32).tobytes()
            elif not (self.merges and word.startswith(SPACE * 2)):
                plain.append(word)
        plain.sort(key=len, reverse=True)
        start = 0
        while start < len(plain):
            end = start + 1
            while end < len(plain) and end - start < 20_000 and len(plain[start]) <= len(plain[end]) * 1.3 + 1:
                end += 1
            self.known.update(zip(plain[start:end], self._compose(plain[start:end])))
            start = end
        for word in words:
            if word not in self.known:
                self.known[word] = self._space_run(word)

    def _space_run(self, word: str) -> bytes:
        """Several spaces, merged from the left after all other merges; the last one may belong to the word."""
        body = word.lstrip(SPACE)
        spaces, rest = len(word) - len(body), b""
        if body:
            rest = self.known[SPACE + body]
            alone = rest[:4] == np.int32(self.number[SPACE]).tobytes()
            rest, spaces = (rest[4:], spaces) if alone else (rest, spaces - 1)
        ids = []
        while spaces:
            size = next(n for n in self.runs if n <= spaces)
            ids.append(self.number[SPACE * size])
            spaces -= size
        return np.array(ids, np.int32).tobytes() + rest

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of whole texts; a null or empty text has none."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if new:
            if len(self.known) + len(new) > KEPT_WORDS:
                self.known.clear()
                new = set().union(*split)
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that the normaliser has put in front."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text
