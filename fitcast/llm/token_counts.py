"""Token counts of texts under a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a text; dynamic
programming over their ends keeps, for each position, the best score and the
number of pieces on the path to it. Of equally good paths the one with the
longer last piece wins, as in the tokenizer itself.

Pieces hold the mark of a blank only at their start, so no piece spans the
beginning of a word: texts are cut there and a word's count is kept for its
next occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitcast.session import ship_package

BLANK = "▁"
#: Below the lowest score of the vocabulary, for characters it lacks.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task keeps, and the longest of them.
KEPT_WORDS, KEPT_LENGTH = 500_000, 64


def read_pieces(model_file: str) -> tuple[list[tuple[str, float]], float]:
    """Ordinary pieces with their scores, and the lowest score, of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return pieces, min(map(model.get_score, ids))


def piece_counter(pieces: Iterable[tuple[str, float]], lowest: float) -> Callable[[str], int]:
    """Function that counts the pieces of a string; an unknown character counts its UTF-8 bytes."""
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = lowest - UNKNOWN_PENALTY

    def count(text: str) -> int:
        best: list = [(0.0, 0)] + [None] * len(text)
        matches = iter(automaton.iter(text))
        following = next(matches, None)
        for end in range(1, len(text) + 1):
            score, pieces, longest, single = 0.0, -1, 0, False
            while following is not None and following[0] == end - 1:
                length, gain = following[1]
                before = best[end - length]
                total = before[0] + gain
                if pieces < 0 or total > score or total == score and length > longest:
                    score, pieces, longest = total, before[1] + 1, length
                single |= length == 1
                following = next(matches, None)
            if not single:
                before = best[end - 1]
                total = before[0] + unknown
                if pieces < 0 or total > score:
                    score, pieces = total, before[1] + len(text[end - 1].encode("utf-8", "surrogatepass"))
            best[end] = (score, pieces)
        return best[-1][1]

    return count


def text_counter(pieces: list[tuple[str, float]], lowest: float) -> Callable[[str | None], int]:
    """Function that counts the tokens of a text: 0 for null and empty ones."""
    count = piece_counter(pieces, lowest)
    if any(BLANK in piece.lstrip(BLANK) for piece, _ in pieces):
        return lambda text: count(BLANK + text.replace(" ", BLANK)) if text else 0
    words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall

    class Kept(dict):
        def __missing__(self, word: str) -> int:
            found = count(word)
            if len(word) <= KEPT_LENGTH:
                if len(self) >= KEPT_WORDS:
                    self.clear()
                self[word] = found
            return found

    kept = Kept()
    return lambda text: sum(map(kept.__getitem__, words(BLANK + text.replace(" ", BLANK)))) if text else 0


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row, with the pieces and scores of a SentencePiece model file.

    The file is read where the job is started; its vocabulary is sent to the
    tasks. Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_pieces(model_file))

    def run(batches):
        count = text_counter(*vocabulary.value)
        for batch in batches:
            counts = [count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long")
