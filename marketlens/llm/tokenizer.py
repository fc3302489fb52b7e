"""SentencePiece encoding and decoding with a bounded window.

:class:`StreamingEncoder` reads normalised text one character at a time. For
every boundary it keeps the one backpointer by which the best segmentation
of the text so far ends there, and only as many boundaries as the longest
piece can reach back. Ids are committed as soon as the paths of all those
boundaries run through one common boundary, so memory does not grow with the
text.

In a byte-pair vocabulary the best segmentation is the one that merging by
piece rank produces. It ends in piece ``t`` exactly when the best
segmentation up to the start of ``t`` ends in a piece that ``t`` can follow
without a merge across the two, so the ids equal the SentencePiece library's.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
#: Words a task remembers before it starts anew.
MEMORY = 200_000
#: Texts whose new words are encoded together.
RUN = 500


def model_bytes(model_path: str | None = None) -> bytes:
    """The model file; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    with open(path, "rb") as f:
        return f.read()


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def marked_words(text: str) -> list[str]:
    """Splits text before each run of spaces; no piece reaches across these cuts.

    A word keeps its spaces but the last, which the model adds itself.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def shared_starts(texts: list[str], most: int) -> list[int]:
    """How many characters, up to ``most``, each text has in common with the one before."""
    if not texts:
        return []
    letters = np.array(["", *texts], f"U{most}").view(np.uint32).reshape(-1, most)
    differ = letters[1:] != letters[:-1]
    same = np.where(differ.any(axis=1), differ.argmax(axis=1), most)
    lengths = np.fromiter(map(len, ["", *texts]), np.int64)
    return np.minimum(same, np.minimum(lengths[1:], lengths[:-1])).tolist()


class StreamingEncoder:
    """Encodes with a byte-pair piece vocabulary; see the module's docstring."""

    def __init__(self, model: bytes):
        sp = load(model)
        count = sp.get_piece_size()
        self.byte_ids = {}
        self.rank: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        for i in range(count):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.rank[piece] = sp.get_score(i)
                self.ids[piece] = i
        self.unknown = sp.unk_id()
        self.longest = max(map(len, self.rank))
        #: The two parts of which merging makes a piece.
        self.halves: dict[str, list[str]] = {}
        #: For each piece of several characters, whether it can follow the pieces met before it so far.
        # A piece that merging does not produce from its own characters never occurs.
        self.ends: dict[str, dict[str, bool]] = {p: {"": True} for p in self.rank if len(p) > 1 and self.merged(p) == [p]}
        self.pairs = 0
        #: By the last four characters: lengths of the longer pieces that end in them.
        self.long_sizes: dict[str, tuple[int, ...]] = {}
        for size in range(4, self.longest + 1):
            for tail in {p[-4:] for p in self.ends if len(p) == size}:
                self.long_sizes[tail] = (size, *self.long_sizes.get(tail, ()))
        self.sizes: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Merges neighbours, best rank first and leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = self.rank.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if at < 0:
                return parts
            if len(parts) == 2:
                self.halves[text] = parts[:]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def can_follow(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces."""
        if self.pairs >= MEMORY:
            for known in self.ends.values():
                known.clear()
                known[""] = True
            self.pairs = 0
        found = not self.merge_across(left, right)
        if right in self.ends:
            self.ends[right][left] = found
            self.pairs += 1
        return found

    def merge_across(self, left: str, right: str) -> bool:
        """Whether some merge would have joined the two pieces' neighbouring parts before both were made.

        Takes the pieces apart in the reverse order of merging.
        """
        rank, halves, latest = self.rank, self.halves, -math.inf
        while True:
            if rank.get(left + right, -math.inf) > latest:
                return True
            made_left = rank[left] if len(left) > 1 else math.inf
            made_right = rank[right] if len(right) > 1 else math.inf
            if made_left < made_right:
                latest, left = made_left, halves[left][1]
            elif made_right < math.inf:
                # Among equals the leftmost is merged first, so here the one across.
                latest, right = math.nextafter(made_right, -math.inf), halves[right][0]
            else:
                return False

    def sizes_at(self, tail: str) -> tuple[int, ...]:
        """Lengths, longest first, of the pieces that may end where the text ends in these (up to four) characters."""
        if len(self.sizes) >= MEMORY:
            self.sizes.clear()
        short = (n for n in (3, 2) if n <= len(tail) and tail[-n:] in self.ends)
        known = self.sizes[tail] = (*self.long_sizes.get(tail, ()), *short)
        return known

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of a character that the vocabulary lacks."""
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]

    def pieces(self, text: str) -> Iterator[list[str]]:
        """Yields runs of pieces of a normalised text as they become certain."""
        start, last = 0, [""]
        while start + len(last) <= len(text):
            # last[i]: the piece by which the path to boundary start + i ends
            self.extend(text, start, last, min(len(text), start + 2 * self.longest))
            if start + len(last) <= len(text):
                done, last = self.commit(last)
                start += sum(map(len, done))
                yield done
        yield self.path(last, len(last) - 1)

    def extend(self, text: str, start: int, last: list[str], stop: int) -> None:
        """Follows the text up to ``stop``, one backpointer for each boundary."""
        sizes, ends = self.sizes, self.ends
        for end in range(start + len(last), stop + 1):
            found = text[end - 1]
            tail = text[end - 4 if end > 4 else 0:end]
            possible = sizes.get(tail)
            for size in self.sizes_at(tail) if possible is None else possible:
                if size <= end - start and (follows := ends.get(piece := text[end - size:end])):
                    possible = follows.get(before := last[-size])
                    if possible or possible is None and self.can_follow(before, piece):
                        found = piece
                        break
            last.append(found)

    @staticmethod
    def path(last: list[str], end: int) -> list[str]:
        out = []
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def commit(self, last: list[str]) -> tuple[list[str], list[str]]:
        """The pieces up to the last boundary that all surviving paths share, and the rest."""
        end = len(last) - 1
        # A later piece can start at any of the last `longest` boundaries.
        paths = set(range(end - self.longest + 1, end + 1))
        while len(paths) > 1:
            far = max(paths)
            paths.remove(far)
            paths.add(far - len(last[far]))
        cut = paths.pop()
        # The piece before the cut still decides which pieces may follow it.
        return (self.path(last, cut), last[cut:]) if cut else ([], last)

    def ids_of(self, pieces: list[str]) -> list[int]:
        try:
            return [*map(self.ids.__getitem__, pieces)]
        except KeyError:  # characters that the vocabulary lacks
            ids = []
        for piece in pieces:
            known = self.ids.get(piece)
            if known is None:
                ids += self.piece_ids(piece)
            else:
                ids.append(known)
        return ids

    def encode(self, normalised: str) -> list[int]:
        return [i for run in self.pieces(normalised) for i in self.ids_of(run)]

    def encode_sorted(self, texts: list[str]) -> Iterator[list[int]]:
        """Encodes sorted texts; what a text has in common with the one before is not read again."""
        most, last = 2 * self.longest, [""]
        for text, same in zip(texts, shared_starts(texts, most)):
            if len(text) > most:
                last = [""]
                yield self.encode(text)
                continue
            del last[same + 1:]
            self.extend(text, 0, last, len(text))
            yield self.ids_of(self.path(last, len(text)))


class WordMemory(dict):
    """Ids (as 32-bit integers in bytes) of words met before; at ``MEMORY`` words, those not met again are forgotten."""

    def __init__(self, encoder: StreamingEncoder, normalise: Callable[[str], str]):
        super().__init__()
        self.encoder, self.normalise = encoder, normalise
        self.again: set[str] = set()

    def normalised(self, words: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Pairs of a normalised word and the word; plain ones are normalised together, as no rule reaches across a space."""
        plain, others = [], []
        for word in words:
            together = word.isprintable() and word and " " not in word and (word[0].isascii() or word[0].isalpha())
            (plain if together else others).append(word)
        yield from self.normalised_together(plain)
        for word in others:
            yield self.normalise(word) if word else SPACE, word

    def normalised_together(self, words: list[str]) -> Iterator[tuple[str, str]]:
        if len(words) < 2:
            yield from ((self.normalise(word), word) for word in words)
            return
        found = self.normalise(" ".join(words)).split(SPACE)[1:]
        if len(found) == len(words):
            yield from zip([SPACE + word for word in found], words)
        else:  # some character stands for several words
            half = len(words) // 2
            yield from self.normalised_together(words[:half])
            yield from self.normalised_together(words[half:])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) >= MEMORY:
            kept = {word: self[word] for word in self.again} if len(self.again) < MEMORY // 2 else {}
            self.clear()
            self.update(kept)
            self.again.clear()
        words = [marked_words(text) for text in texts]
        different = set().union(*words)
        known = different & self.keys()
        self.again |= known
        missing = sorted(self.normalised(different - known))
        for (_, word), ids in zip(missing, self.encoder.encode_sorted([m for m, _ in missing]), strict=True):
            self[word] = array("i", ids).tobytes()
        encoded = [b"".join(map(self.__getitem__, ws)) for ws in words]
        for _, word in missing:
            if len(word) > 64:
                del self[word]
        return encoded


def encode(spark: SparkSession, text, model_path: str | None = None):
    """A column of the piece ids of a text column, without begin or end ids.

    NULL gives NULL and an empty text an empty list. Every text is encoded
    whole; ids equal those of the SentencePiece library for the same model.
    """
    model = spark.sparkContext.broadcast(model_bytes(model_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordMemory(StreamingEncoder(model.value), load(model.value).normalize)
        for texts in batches:
            encoded = []
            for start in range(0, len(texts), RUN):
                encoded += words.encode([t or "" for t in texts.slice(start, RUN).to_pylist()])
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)),
                mask=texts.is_null() if texts.null_count else None,
            )

    return F.arrow_udf(run, "array<int>")(text)


def joined_pieces(lists: pa.ListArray, table: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of piece ids; ``table`` has the bytes of every id, then an empty entry for all others."""
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = table.take(pa.array(np.where((ids < 0) | (ids >= len(table)), len(table) - 1, ids)))
    ends = np.frombuffer(pieces.buffers()[1], np.int32)[:len(pieces) + 1]
    offsets = ends[np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))]
    data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    # The model puts a space before every text.
    spaced = (offsets[:-1] < offsets[1:]) & (np.append(data, np.uint8(0))[offsets[:-1]] == ord(" "))
    data = np.delete(data, offsets[:-1][spaced])
    offsets = (offsets - np.append(0, np.cumsum(spaced))).astype(np.int32)
    raw = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        texts = raw.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([text.decode("utf-8", "replace") for text in raw.to_pylist()], pa.string())
    return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string())) if lists.null_count else texts


def decode(spark: SparkSession, ids, model_path: str | None = None):
    """A column of the texts that a column of piece id lists stands for; NULL gives NULL.

    Bytes that do not form a character become U+FFFD; ids outside the
    vocabulary and control ids stand for no text.
    """
    model = spark.sparkContext.broadcast(model_bytes(model_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sp = load(model.value)
        table = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            table[i] = (
                bytes([int(piece[3:5], 16)]) if sp.is_byte(i)
                else " ⁇ ".encode() if sp.is_unknown(i)
                else b"" if sp.is_control(i)
                else piece.replace(SPACE, " ").encode()
            )
        table = pa.array([*table.values(), b""], pa.binary())
        for lists in batches:
            texts = [joined_pieces(lists.slice(start, RUN), table) for start in range(0, len(lists), RUN)]
            yield pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_documents(documents: DataFrame, model_path: str | None = None, verify: bool = True) -> DataFrame:
    """Every document's ids, their number, and whether decoding gives its text back.

    Columns: doc_id, token_ids, n_tokens, and restored if ``verify`` is set. A
    NULL text has NULL ids, no tokens and counts as restored. A text with a
    literal U+2581, which the model does not tell from a space, is not
    restored. Other columns are not read.
    """
    spark = documents.sparkSession
    encoded = documents.select("doc_id", "text", encode(spark, F.col("text"), model_path).alias("token_ids"))
    found = ["doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).cast("long").alias("n_tokens")]
    if verify:
        found.append(decode(spark, F.col("token_ids"), model_path).eqNullSafe(F.col("text")).alias("restored"))
    return encoded.select(*found)


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every text of the documents table and checks the way back."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
