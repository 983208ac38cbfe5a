"""Token ids of whole texts, with each distinct run of characters encoded once per task.

Tokenizers that never join characters across a single space give a text the ids
of its parts between such spaces. The parts of many texts repeat, so only the
distinct ones are encoded. Parts that touch other white space stay together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are encoded at once; a longer text is encoded alone.
SLICE = 4_000_000
_REMEMBERED = 800_000
_LONGEST = 64
#: How the byte-level vocabulary splits texts into words, numbers, signs and white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of consecutive rows with about ``size`` bytes together."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1 .. of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def parts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct parts, part number of each part in order, parts per text). Null texts have none."""
    pieces = pc.split_pattern(texts.cast(pa.large_string()), " ")
    counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = pc.list_flatten(pieces).dictionary_encode()
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    distinct, codes = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    opens = pc.match_substring_regex(encoded.dictionary, f"^({_SPACE}|$)").to_numpy(zero_copy_only=False)
    closes = pc.match_substring_regex(encoded.dictionary, f"(^|{_SPACE})$").to_numpy(zero_copy_only=False)
    if not len(codes) or not (opens | closes).any():
        return distinct, codes, counts
    owner = np.repeat(np.arange(len(counts)), counts)
    joined = (owner[1:] == owner[:-1]) & (closes[codes[:-1]] | opens[codes[1:]])
    if not joined.any():
        return distinct, codes, counts
    first = np.flatnonzero(np.r_[True, ~joined])
    length = np.diff(np.r_[first, len(codes)])
    number = {p: i for i, p in enumerate(distinct)}
    new = codes[first]
    for k in np.flatnonzero(length > 1):
        text = " ".join(distinct[c] for c in codes[first[k] : first[k] + length[k]])
        new[k] = number.setdefault(text, len(number))
    return list(number), new, np.bincount(owner[first], minlength=len(counts))


class PartEncoder:
    """Encodes parts with ``encode`` (list of parts -> all their ids, number of ids of each) and remembers the short ones.

    If the bytes of all ``tokens`` are given, ``changed`` collects the parts
    whose ids do not stand for a space and the part itself.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], tokens: list[bytes] | None = None) -> None:
        self.encode = encode
        self.tokens = tokens
        self.known: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def ids(self, distinct: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all parts in order, number of ids of each part)."""
        if len(self.known) > _REMEMBERED:
            self.known, self.changed = {}, set()
        known = self.known
        if new := [p for p in distinct if p not in known]:
            ids, sizes = self.encode(new)
            if self.tokens is not None:
                self._compare(new, ids, sizes)
            data, ends = ids.astype(np.uint32).tobytes(), np.cumsum(4 * sizes)
            known.update(zip(new, [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))
        own = [known[p] for p in distinct]
        for part in new:
            if len(part) > _LONGEST:
                del known[part]
        flat = np.frombuffer(b"".join(own), np.uint32)
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        starts = np.cumsum(sizes) - sizes
        return flat[spans(starts[codes], sizes[codes])], sizes[codes]


    def _compare(self, new: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        found = [self.tokens[i] for i in ids.tolist()]
        if b"".join(found) != "".join([" " + p for p in new]).encode():
            ends = np.cumsum(sizes).tolist()
            for part, start, end in zip(new, [0, *ends], ends):
                if b"".join(found[start:end]) != b" " + part.encode():
                    self.changed.add(part)


def per_text(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``sizes`` over ``counts`` consecutive entries each."""
    upto = np.r_[0, np.cumsum(sizes)]
    ends = np.cumsum(counts)
    return upto[ends] - upto[ends - counts]


def word_encoder(path: str) -> PartEncoder:
    """Encoder for a tokenizer file that drops white space; special tokens are not added."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # one call for many parts, told apart by the offsets of their ids
        ids, sizes = [], []
        for s in range(0, len(new), 1000):
            some = new[s : s + 1000]
            encoding = tokenizer.encode(" ".join(some), add_special_tokens=False)
            at = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
            ends = np.cumsum([len(p) + 1 for p in some])
            ids += encoding.ids
            sizes.append(np.diff(np.searchsorted(at, np.r_[0, ends])))
        return np.array(ids, np.uint32), np.concatenate(sizes)

    return PartEncoder(encode)


def byte_encoder(path: str) -> tuple[PartEncoder, list[bytes]]:
    """Encoder for a byte-level rank file, each part led by a space, and the bytes of every id."""
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = sorted(ranks, key=ranks.__getitem__)
    lengths = np.array([len(t) for t in tokens])

    def some(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(not p or p[0].isspace() or p[-1].isspace() for p in new):
            return _joined([encoding.encode_ordinary(" " + p) for p in new])
        # one call for all parts, told apart by the bytes of their tokens
        ids = np.array(encoding.encode_ordinary("".join([" " + p for p in new])), np.uint32)
        ends = np.cumsum([len(p.encode()) + 1 for p in new])
        return ids, np.diff(np.searchsorted(np.cumsum(lengths[ids]), np.r_[0, ends], side="right"))

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = zip(*(some(new[s : s + 1000]) for s in range(0, len(new), 1000)))
        return np.concatenate(ids), np.concatenate(sizes)

    return PartEncoder(encode, tokens), tokens


def piece_encoder(path: str) -> tuple[PartEncoder, list[bytes]]:
    """Encoder for a sentence-piece model, which leads each part by a space itself, and the bytes of every id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return PartEncoder(lambda new: _joined(model.encode(new, num_threads=1)), pieces), pieces


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes
