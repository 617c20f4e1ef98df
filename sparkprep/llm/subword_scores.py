"""Log-probabilities of texts under a subword model that sums over segmentations.

A text is a sequence of pieces, drawn independently from an existing
vocabulary to which a corpus adds each word that recurs. Its probability adds
up all ways to cut it into pieces, by the forward recursion over the lattice of
each word. In the corpus, the first occurrence of a word counts as spelled out
and all others as whole, so what the spelling learns stands for new words. The
vocabulary's own scores are where piece probabilities start; expectation
maximisation fits them to the distinct words.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import hash_words, mix, saved, texts_of
from sparkprep.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
MOST_PIECE_CHARS = 16
FITTING_ROUNDS = 2
#: Words whose counts and probabilities every task holds; those of all others are joined, with the same result.
FREQUENT_WORDS = 100_000
#: Lattice cells that are worked on at once.
CELLS = 1_000_000
START, END = "▁", "</s>"


@dataclass
class Pieces:
    """Pieces as sorted hashes of their characters, with natural log-probabilities.

    ``end`` ends a text and ``byte`` stands for each byte of a character that is
    no piece. ``total`` is the number of pieces that the probabilities come from.
    """

    hashes: np.ndarray
    logs: np.ndarray
    end: float
    byte: float
    total: float = 1.0

    @classmethod
    def load(cls, path: str) -> Pieces:
        """The pieces of a vocabulary file, with probabilities that fall with their scores.

        Scores that are logs are taken as they are; scores that only give an
        order (whole numbers) become shares in proportion to 1 / rank.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        found = {model.id_to_piece(i): model.get_score(i) for i in usable}
        found = {p: s for p, s in found.items() if len(p) <= MOST_PIECE_CHARS and START not in p[1:]}
        scores = np.array(list(found.values()))
        if (scores == np.round(scores)).all():
            scores = -np.log(scores.max() - scores + 10)
        logs = scores - np.log(np.exp(scores).sum()) + np.log(0.98)
        hashes = np.array([_piece_hash(p) for p in found], np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], logs[order], np.log(0.01), np.log(0.01 / 256))


def _piece_hash(piece: str) -> np.uint64:
    codes = np.array([[ord(c) for c in piece]], np.uint64)
    return _substrings(codes, len(piece))[-1][0, 0]


def _substrings(codes: np.ndarray, most: int) -> list[np.ndarray]:
    """Hashes of all substrings of 1, 2, ... characters of equally long words (rows)."""
    out = [mix(np.zeros_like(codes), codes)]
    while len(out) < min(most, codes.shape[1]):
        out.append(mix(out[-1][:, :-1], codes[:, len(out):]))
    return out


def _lattices(words: list[str], pieces: Pieces):
    """For blocks of equally long words: their indexes and the edges, as (piece or -1, log-probability) by length."""
    sizes = np.array([len(w) for w in words]) + 1
    order = np.argsort(sizes, kind="stable")
    start = 0
    while start < len(words):
        size = int(sizes[order[start]])
        same = int(np.searchsorted(sizes[order], size, side="right"))
        stop = min(same, start + max(1, CELLS // (size * MOST_PIECE_CHARS)))
        own = order[start:stop]
        codes = np.frombuffer("".join(START + words[i] for i in own).encode("utf-32-le"), "<u4").reshape(len(own), size).astype(np.uint64)
        edges = []
        for n, hashes in enumerate(_substrings(codes, MOST_PIECE_CHARS)):
            at = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
            hit = pieces.hashes[at] == hashes
            other = -np.inf if n else pieces.byte * (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
            edges.append((np.where(hit, at, -1), np.where(hit, pieces.logs[at], other)))
        yield own, edges
        start = stop


def _sums(edges, size: int, rows: int, forward: bool) -> np.ndarray:
    """Log-probability of all paths to each position from the start, or from it to the end."""
    out = np.full((rows, size + 1), -np.inf)
    out[:, 0 if forward else size] = 0
    for j in range(1, size + 1) if forward else range(size - 1, -1, -1):
        lengths = range(1, min(len(edges), j if forward else size - j) + 1)
        terms = np.stack([out[:, j - n] + edges[n - 1][1][:, j - n] if forward else out[:, j + n] + edges[n - 1][1][:, j] for n in lengths])
        top = terms.max(0)
        out[:, j] = top + np.log(np.exp(terms - top).sum(0))
    return out


def word_logs(words: list[str], pieces: Pieces) -> np.ndarray:
    """The natural log-probability of each word, over all its segmentations."""
    out = np.empty(len(words))
    for own, edges in _lattices(words, pieces):
        out[own] = _sums(edges, len(words[own[0]]) + 1, len(own), True)[:, -1]
    return out


def expected_pieces(words: list[str], times: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, float]:
    """How often each piece, and any byte, is expected in words that occur ``times``."""
    found, byte_chars = np.zeros(len(pieces.hashes)), 0.0
    for own, edges in _lattices(words, pieces):
        size = len(words[own[0]]) + 1
        before, after = (_sums(edges, size, len(own), x) for x in (True, False))
        for n, (piece, logs) in enumerate(edges, 1):
            chance = np.exp(before[:, :size - n + 1] + logs + after[:, n:] - before[:, -1:]) * times[own][:, None]
            known = piece >= 0
            found += np.bincount(piece[known], chance[known], len(found))
            byte_chars += chance[~known].sum()
    return found, byte_chars


def _flat(texts: list[bytes | None]):
    """Lower-case words of a batch: number in each text, distinct words, and the word at each place."""
    split = [(t or b"").lower().split() for t in texts]
    coded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    return np.array([len(w) for w in split], np.int64), coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


def _slices(batch, rows: int = 1000):
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def _counted(batches):
    for batch in batches:
        for part in _slices(batch):
            sizes, words, at = _flat(texts_of(part.column(0)))
            learn = np.repeat(part.column(1).to_numpy(zero_copy_only=False), sizes)
            yield pa.record_batch({"word": pa.array(words, pa.binary()).cast(pa.string()),
                                   "n": pa.array(np.bincount(at[learn], minlength=len(words)), pa.int64())})


def word_counts(docs: DataFrame, learn: str) -> DataFrame:
    """Each distinct word (A-Z in lower case) of the texts with its count in those where ``learn`` is true."""
    return docs.select("text", learn).mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fitted(pieces: Pieces, counts: DataFrame, texts: int, whole: int = 0,
           rounds: int = FITTING_ROUNDS) -> Pieces:
    """The pieces with probabilities fitted to a table of word counts, each round a pass over all of it.

    ``texts`` ends and ``whole`` whole words are pieces besides. A half is added to each expected count, so that no piece becomes impossible.
    """
    for _ in range(rounds):
        def expect(batches, now=pieces):
            total, chars = np.zeros(len(now.hashes)), 0.0
            for batch in batches:
                more, other = expected_pieces(batch.column(0).to_pylist(), batch.column(1).to_numpy(), now)
                total, chars = total + more, chars + other
            at = np.flatnonzero(total)
            yield pa.record_batch({"piece": pa.array(np.append(at, -1), pa.int32()), "n": pa.array(np.append(total[at], chars), pa.float64())})

        rows = counts.select("word", "n").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n")).collect()
        found, chars = np.full(len(pieces.hashes), 0.5), 1.0
        for piece, n in rows:
            if piece < 0:
                chars += n
            else:
                found[piece] += n
        total = found.sum() + chars + texts + 1 + whole
        pieces = Pieces(pieces.hashes, np.log(found / total), np.log((texts + 1) / total), np.log(chars / total) - np.log(256), total)
    return pieces


def _word_scores(pieces: Pieces):
    """For words and their counts: hash, count and log-probability, spelled out or, for those that recur, as a whole."""
    def score(batches):
        for batch in batches:
            logs, n = word_logs(batch.column(0).to_pylist(), pieces), batch.column(1).to_numpy()
            recurs = n > 1
            logs[recurs] = np.logaddexp(logs[recurs], np.log((n[recurs] - 1) / pieces.total))
            yield pa.record_batch({"word": pa.array(hash_words(texts_of(batch.column(0)), len(n)).view(np.int64), pa.int64()),
                                   "n": batch.column(1), "log": pa.array(logs, pa.float64())})
    return score


def _scorer(hashes: np.ndarray, counts: np.ndarray, word_scores: np.ndarray):
    """Sums for each text over the words that are given (by hash, in order), and the hashes of its other words."""
    def score(batches):
        for batch in batches:
            for part in _slices(batch):
                sizes, words, at = _flat(texts_of(part.column(1)))
                own = hash_words(words, len(words)).view(np.int64)
                place = np.searchsorted(hashes, own)
                held = place < len(hashes)
                held[held] = hashes[place[held]] == own[held]
                values = np.zeros((3, len(own)))
                values[:, held] = word_scores[place[held]], np.log10(counts[place[held]] + 1.0), np.ones(held.sum())
                doc = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.bincount(doc, x[at], len(sizes)) for x in values]
                rare = ~held[at]
                ends = np.concatenate(([0], np.cumsum(np.bincount(doc[rare], minlength=len(sizes)))))
                yield pa.record_batch({
                    "row": part.column(0), "n_words": pa.array(sizes, pa.int64()), "logs": pa.array(sums[0], pa.float64()),
                    "log_counts": pa.array(sums[1], pa.float64()), "known": pa.array(sums[2].astype(np.int64), pa.int64()),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own[at][rare], pa.int64()))})
    return score


def text_scores(docs: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """Each document with its log10 probability under a subword and a word model.

    ``docs`` has doc_id and text; both models learn from the rows where
    ``learn`` is true. ``vocabulary`` is a sentencepiece model file. Returns
    document (a struct of doc_id and learn), n_tokens (words and one end),
    n_known (tokens that the learning texts have), train_tokens, base_score
    (word counts with one added) and score (the subword model). Null and empty
    texts consist of their end. Every row is returned; with nothing to learn
    from, the vocabulary's own scores decide.

    Each distinct word is scored once; words are compared by 64-bit hashes.
    Scores of the most frequent words are at hand in each task, all others are
    joined.
    """
    base = docs.select(F.struct("doc_id", F.coalesce(learn, F.lit(False)).alias("learn")).alias("document"), "text")
    counts = saved(word_counts(base.select("text", "document.learn"), "learn"), "word-counts")
    learned = counts.where("n > 0")
    seen, distinct = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = base.where("document.learn").count()
    pieces = Pieces.load(vocabulary)
    if seen:
        pieces = fitted(pieces, learned.select("word", F.lit(1.0).alias("n")), texts, seen - distinct)
    tokens, distinct = seen + texts, distinct + (texts > 0)
    words = saved(counts.mapInArrow(_word_scores(pieces), "word long, n long, log double"), "word-scores")
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top.column("word").to_numpy())
    hashes, times, logs = (top.column(c).to_numpy()[order] for c in ("word", "n", "log"))

    rows = saved(base.select("document", F.monotonically_increasing_id().alias("row"), "text").select("row", "document", "text")
                 .select(F.struct("row", "document").alias("row"), "text")
                 .mapInArrow(_scorer(hashes, times, logs), "row struct<row:long,document:struct<doc_id:" + docs.schema["doc_id"].dataType.simpleString()
                             + ",learn:boolean>>, n_words long, logs double, log_counts double, known long, rare array<long>"), "text-scores")
    rare = (rows.select(F.col("row.row").alias("row"), F.explode("rare").alias("word")).join(words, "word").groupBy("row")
            .agg(F.sum("log").alias("more_logs"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_counts"), F.count_if(F.col("n") > 0).alias("more_known")))
    ends = F.lit(float(np.log10(texts + 1)))
    n_tokens = F.col("n_words") + 1
    return (rows.select("row.*", "n_words", "logs", "log_counts", "known").join(rare, "row", "left")
            .select("document", n_tokens.alias("n_tokens"),
                    (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0)) + ends
                     - n_tokens * float(np.log10(tokens + distinct + 1))).alias("base_score"),
                    ((F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(pieces.end)) / float(np.log(10))).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents of a folder: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    A seventh of the documents, by checksum of doc_id, is held out from
    learning. The vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = text_scores(read_table(spark, folder, "documents"), ~held_out, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return scores.select("document.doc_id", (~F.col("document.learn")).alias("held_out"),
                         *(c for c in scores.columns if c != "document"))
