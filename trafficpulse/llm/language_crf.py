"""Language of texts by a linear-chain conditional random field over their words.

Each word gets evidence for each language from its beginning and ending, its letter n-grams and
word lists; learned transitions tie neighbouring words together.  Forward-backward gives every
word's probability per language, which also labels words in texts that switch language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.wordhash import mix, text_slices

_LETTERS = 16
# Longer words, and text in scripts without spaces, are read in pieces of this many letters.
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,%d}\p{M}*" % (_LETTERS - 1)).findall
_SLOTS = 1 << 15
_LIST_SLOTS = 1 << 12
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, word feature weights (slots x languages), transitions and word lists."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lists: dict[str, int]


def word_features(words: list[str], lists: dict[str, int]) -> np.ndarray:
    """Feature slots of each word: 2 affixes, a word list entry and the letter trigrams.

    Words have at most 16 letters; only accents may follow and are left out.  Unused places hold slot 0, whose weight stays zero.
    """
    codes = np.array(words, dtype=f"<U{_LETTERS}").view(np.uint32).reshape(len(words), _LETTERS).astype(np.uint64)
    length = (codes > 0).sum(axis=1)
    edged = np.zeros((len(words), _LETTERS + 2), dtype=np.uint64)      # zero marks both word edges
    edged[:, 1:-1] = codes
    grams = (edged[:, :-2] * np.uint64(1 << 42)) ^ (edged[:, 1:-1] * np.uint64(1 << 21)) ^ edged[:, 2:]
    last = np.take_along_axis(grams, np.maximum(length - 2, 0)[:, None], axis=1)[:, 0]
    out = np.zeros((len(words), _LETTERS + 3), dtype=np.int32)
    slots = np.uint64(_SLOTS - 1 - _LIST_SLOTS)
    trigrams = (mix(grams + np.uint64(7)) % slots).astype(np.int32) + 1
    out[:, :_LETTERS] = np.where(np.arange(_LETTERS) < length[:, None], trigrams, 0)
    out[:, _LETTERS] = (mix(grams[:, 1] ^ np.uint64(1 << 63)) % slots).astype(np.int32) + 1
    out[:, _LETTERS + 1] = (mix(last ^ np.uint64(3 << 62)) % slots).astype(np.int32) + 1
    out[:, _LETTERS + 2] = [lists.get(w, 0) for w in words]
    return out


def _evidence(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = weights[features[:, 0]]
    for column in features.T[1:]:
        out += weights[column]
    return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, given all words and given those up to it.

    ``scores`` holds the words of all texts one after the other; ``moves`` are log-weights from
    one word's language to the next one's.  All texts advance together, a word at a time.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    starts = (np.cumsum(np.r_[0, lengths[np.argsort(order, kind="stable")]])[:-1])[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    forward = np.empty_like(local)
    longest = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(longest), side="left")     # texts longer than t
    for t in range(longest):
        at = starts[:alive[t]] + t
        now = local[at] if t == 0 else (state[:alive[t]] @ step) * local[at]
        state = now / now.sum(axis=1, keepdims=True)
        forward[at] = state
    back, both = np.ones((len(lengths), local.shape[1])), forward.copy()
    for t in range(longest - 1, -1, -1):
        at = starts[:alive[t]] + t
        own = back[:alive[t]]
        seen = local[at] * own
        both[at] *= own
        ahead = seen @ step.T
        back[:alive[t]] = ahead / ahead.sum(axis=1, keepdims=True)
    return both / both.sum(axis=1, keepdims=True), forward


def fit(spans: list[tuple[str, list[str]]], rounds: int = 6, length: int = 24, list_words: int = 1000) -> LanguageModel:
    """Learn weights and transitions by gradient steps on the likelihood of labelled words.

    ``spans`` are (language, words).  Spans of different texts are strung together, so that the
    transitions are learned from text that does switch language.
    """
    rnd = np.random.default_rng(1)
    languages = sorted({lang for lang, _ in spans})
    spans = [spans[i] for i in rnd.permutation(len(spans))]
    words = [w for _, span in spans for w in span]
    labels = np.repeat([languages.index(lang) for lang, _ in spans], [len(span) for _, span in spans])
    kinds, place, count = np.unique(np.array(words, dtype=object).astype(str), return_inverse=True, return_counts=True)
    common = [str(kinds[i]) for i in np.argsort(-count, kind="stable")[:list_words] if count[i] > 2]
    lists = {w: _SLOTS - _LIST_SLOTS + i for i, w in enumerate(common[:_LIST_SLOTS])}
    features = word_features([str(k) for k in kinds], lists)
    n = len(words) // length * length
    if not n:
        length, n = len(words), len(words)
    place, labels = place[:n].reshape(-1, length), labels[:n].reshape(-1, length)
    k = len(languages)
    weights, moves = np.zeros((_SLOTS, k)), np.zeros((k, k))
    seen_w, seen_m = np.full((_SLOTS, 1), 1e-6), np.full((k, k), 1e-6)
    truth = np.eye(k)
    for _ in range(rounds):
        for rows in np.array_split(rnd.permutation(len(place)), max(1, len(place) // 64)):
            used = features[place[rows].ravel()]
            scores = _evidence(used, weights)
            chance, so_far = forward_backward(scores, np.full(len(rows), length), moves)
            missed = truth[labels[rows].ravel()] - chance
            grad = np.stack([np.bincount(used.ravel(), np.repeat(missed[:, j], used.shape[1]), _SLOTS) for j in range(k)], axis=1)
            grad = grad / len(rows) - 1e-4 * weights
            grad[0] = 0
            # Moves in the labels, less those the model expects.
            before, after = so_far.reshape(-1, length, k)[:, :-1], chance.reshape(-1, length, k)[:, 1:]
            step = np.exp(moves)
            expected = np.einsum("nti,ij,ntj->ij", before, step, after / (before @ step))
            real = truth[labels[rows]]
            turn = (np.einsum("nti,ntj->ij", real[:, :-1], real[:, 1:]) - expected) / len(rows)
            seen_w += (grad ** 2).sum(axis=1, keepdims=True)
            seen_m += turn ** 2
            weights += 0.3 * grad / np.sqrt(seen_w)
            moves += 0.1 * turn / np.sqrt(seen_m)
    return LanguageModel(languages, weights, moves, lists)


def learn_languages(docs: DataFrame, sample_docs: int = 6000, span_words: int = 48) -> LanguageModel | None:
    """Fit a model on at most about ``sample_docs`` documents, as many of each language.

    Every language is learned, from about one document at least; the driver holds a row for each.
    docs: doc_id, text, lang; rows with a null are ignored.  Documents are chosen by a hash of
    their id, and each gives one run of up to ``span_words`` words from a place set by that hash.
    Returns None if no document has words.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    each = max(1, sample_docs // len(sizes))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, each / n))])[F.col("lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = _WORDS(text.lower())
                start = doc_id * 7919 % max(1, len(words) - span_words + 1)
                spans.append(words[start:start + span_words])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(spans, pa.list_(pa.string()))], ["lang", "words"])

    rows = known.where(draw < share).mapInArrow(run, "lang string, words array<string>").where(F.size("words") > 0)
    spans = sorted((r.lang, list(r.words)) for r in rows.collect())
    return fit(spans) if spans else None


def _judge(texts: list[str | None], model: LanguageModel) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """Words of each text, their number, and the probabilities of all words."""
    words = [_WORDS(t.lower()) if t else [] for t in texts]
    kinds: dict[str, int] = {}
    place = np.array([kinds.setdefault(w, len(kinds)) for own in words for w in own], dtype=np.int64)
    lengths = np.array([len(own) for own in words], dtype=np.int64)
    if not len(place):
        return words, lengths, np.zeros((0, len(model.languages)))
    scores = _evidence(word_features(list(kinds), model.lists), model.weights)[place]
    return words, lengths, forward_backward(scores, lengths, model.moves)[0]


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Main language of each text: doc_id, lang_pred and score, one row per input row.

    The score is the mean probability of that language over all words.  Texts that are null or
    have no letter get ``und`` with score 0, as do all texts without a model; ties go to the
    first language in alphabetical order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if model:
                    _, lengths, chance = _judge(part.column("text").to_pylist(), model)
                    total = np.r_[np.zeros((1, len(model.languages))), np.cumsum(chance, axis=0)]
                    ends = np.cumsum(lengths)
                    mean = (total[ends] - total[ends - lengths]) / np.maximum(lengths, 1)[:, None]
                    score = np.clip(mean.max(axis=1), 0, 1)
                    found = [model.languages[j] if n else UNKNOWN for j, n in zip(mean.argmax(axis=1), lengths)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, lang_pred string, score double"))


def label_words(texts: list[str | None], model: LanguageModel) -> list[list[tuple[str, str]]]:
    """The words of each text in lower case, each with its likeliest language.

    Words of more than 16 letters come in pieces.
    """
    words, lengths, chance = _judge(texts, model)
    best = [model.languages[j] for j in chance.argmax(axis=1)]
    ends = np.cumsum(lengths)
    return [list(zip(own, best[end - len(own):end])) for own, end in zip(words, ends)]
