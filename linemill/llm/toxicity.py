"""Toxicity scores from a subsequence-kernel support vector machine.

Two pieces of text are alike under the gap-weighted subsequence kernel when
they share letters in the same order, also with other letters in between:
``idiot`` is close to ``id-iot`` and ``idxiot``.  Each shared subsequence of
``ORDER`` letters counts by the spans it covers in both.  The blanks before and
after a word count as letters, so short words have subsequences too.

Landmarks.  The Nystroem method describes a piece by its kernel values with a
few landmark pieces, whitened by the kernel among the landmarks, and a linear
support vector machine is trained on that.  Its decision is then a weighted
sum of kernels with the landmarks, which is a weighted sum over subsequences.
Those weights are one table of fixed size, so a text of any length is scored
by table look-ups over its letters, without a kernel per landmark.

Training.  Labels belong to whole documents, but an insult is one word in
thousands.  The pieces are words.  Each toxic document first puts forward the
words that most other toxic documents share and clean ones lack; after a round
of training it puts forward the words that score highest, and so on.  Words of
clean documents are the other class, those that score too high first.  A
document scores as its worst word, put on a scale from 0 to 1 by a logistic fit
on documents that the words were not learned from.  Both steps also see toxic
words with a foreign letter put in.

Training takes the distinct words of a bounded sample of labelled rows to the
driver; scoring maps over all rows with the weight table broadcast.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrow import add_columns
from linemill.llm.columns import by_position, only, with_names
from linemill.llm.shingles import shingle_counts

#: Letters per subsequence, the longest span of one, and the weight of a gap.
ORDER, SPAN, DECAY = 3, 7, 0.9
#: Letter codes are below this; 0 is white space.
CODES = 32
#: Letters scored at once: bounds the memory of a task.
AT_ONCE = 1 << 17
#: Size of the machine: landmarks, rounds, clean words in each, words that a toxic document puts
#: forward, and the most toxic words, lasting ones and disguised ones learned.
LANDMARKS, ROUNDS, CLEAN_WORDS, PUT_FORWARD = 800, 4, 6000, 2
BAD_WORDS, LASTING_WORDS, DISGUISED_WORDS = 3000, 200, 300


def letter_codes() -> np.ndarray:
    """Code of each of the first 65,536 characters: a-z without case or accents.

    Other letters share a few codes; what is no letter has none.
    """
    codes = np.zeros(1 << 16, np.int32)
    for point in range(1 << 16):
        char = chr(point)
        base = unicodedata.normalize("NFKD", char.lower())[:1]
        if "a" <= base <= "z":
            codes[point] = ord(base) - 96
        elif char.isalpha():
            codes[point] = 27 + point % 5
        elif char.isspace():
            codes[point] = -1
    return codes


CODE = letter_codes()


def letters(text: str) -> np.ndarray:
    """Letter codes of a text, words apart by 0, with a 0 at the end.

    Characters that are neither letters nor white space are left out, and so
    are blanks between single letters: ``i.d.i.o.t`` and ``i d i o t`` read as
    ``idiot``.  Of a letter drawn out over more than two places, two stay.
    """
    codes = CODE[np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2")]
    codes = np.maximum(np.concatenate([[-1], codes[codes != 0], [-1, -1]]), 0)
    blank = codes == 0
    single = ~blank[1:-1] & blank[:-2] & blank[2:]
    between = np.zeros(len(codes), bool)
    between[2:-2] = single[:-2] & single[2:]
    codes = codes[~(between & blank)]
    longer = np.zeros(len(codes), bool)
    longer[2:] = (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]) & (codes[2:] > 0)
    return codes[~longer][1:].astype(np.int32)


class Words:
    """The words of a run of letter codes and where their subsequences lie."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([np.zeros(1, np.int32), codes])
        blanks = np.flatnonzero(self.codes == 0)
        full = np.diff(blanks) > 1
        #: The blanks before and after each word.
        self.begins, self.ends = blanks[:-1][full], blanks[1:][full]
        self.norms = norms(self.ends - self.begins - 1)
        #: Places from each position to the blank after its word, both included.
        self.room = np.append(np.repeat(blanks[1:] + 1, np.diff(blanks)) - np.arange(len(codes)), 0)

    def subsequences(self):
        """Start positions, indices and weight of the subsequences, shape by shape."""
        codes = self.codes
        for last in range(ORDER - 1, SPAN):
            at = np.flatnonzero(self.room > last)
            outer = codes[at] * CODES ** (ORDER - 1) + codes[at + last]
            for inner in combinations(range(1, last), ORDER - 2):
                index = outer.copy()
                for k, step in enumerate(inner):
                    index += codes[at + step] * CODES ** (ORDER - 2 - k)
                yield at, index, DECAY ** (last + 1 - ORDER)

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Weighted sum over each word's subsequences, by the norm of a word of its length."""
        total = np.zeros(len(self.codes) + 1, np.float32)
        for at, index, weight in self.subsequences():
            total[at] += table[index] * np.float32(weight)
        if not len(self.begins):
            return np.zeros(0, np.float32)
        return np.add.reduceat(total, self.begins) / self.norms


def norms(lengths: np.ndarray) -> np.ndarray:
    """Kernel norms of words of distinct letters, by their lengths."""
    shapes = np.zeros(len(lengths))
    for last in range(ORDER - 1, SPAN):
        count = len(list(combinations(range(1, last), ORDER - 2)))
        shapes += np.maximum(lengths + 2 - last, 0) * count * DECAY ** (2 * (last + 1 - ORDER))
    return np.sqrt(shapes).astype(np.float32)


def words_of(text: str) -> set[str]:
    """Distinct words of a text, in letter codes as characters."""
    codes = letters(text)
    return set(np.where(codes > 0, codes + 96, 32).astype("u1").tobytes().decode("latin-1").split())


def joined(words: list[str]) -> Words:
    """Words as ``words_of`` spells them, as one run of codes."""
    codes = np.frombuffer((" ".join(words) + " ").encode("latin-1"), "u1").astype(np.int32)
    return Words(np.maximum(codes - 96, 0))


def with_letter(word: str) -> list[str]:
    """Spellings of a word with one letter put in: at each place inside it one, chosen by a hash."""
    return [word[:k] + chr(97 + zlib.crc32(f"{word}{k}".encode()) % 26) + word[k:] for k in range(1, len(word))]


def in_blocks(words: list[str], size: int) -> Iterator[list[str]]:
    return (words[i:i + size] for i in range(0, len(words), size))


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """Score of each word without the bias."""
    return np.concatenate([joined(part).scores(table) for part in in_blocks(words, 20_000)] or [np.zeros(0)])


def train_words(bad: list[str], hidden: list[str], good: list[str], landmarks: int,
                cost: float = 10.0) -> np.ndarray:
    """Weight table of a machine that tells ``bad`` words from ``good`` ones; the last entry is the bias.

    ``hidden`` are disguised bad words, which are learned but make no landmarks.
    """
    marks = bad[:landmarks // 2]
    marks = marks + good[:landmarks - len(marks)]
    bad = bad + hidden

    def entries(words: list[str]):
        """Word, index and weight of all subsequences."""
        run = joined(words)
        owner = np.repeat(np.arange(len(words)), run.ends - run.begins)
        parts = [(owner[at], index, weight / run.norms[owner[at]]) for at, index, weight in run.subsequences()]
        return [np.concatenate(part) for part in zip(*parts)]

    word, index, weight = entries(marks)
    known = np.unique(index)
    features = np.zeros((len(known), len(marks)), np.float32)
    np.add.at(features, (np.searchsorted(known, index), word), weight)

    def kernel(words: list[str]) -> np.ndarray:
        word, index, weight = entries(words)
        place = np.minimum(np.searchsorted(known, index), len(known) - 1)
        hit = known[place] == index
        found = np.bincount(word[hit] * len(known) + place[hit], weight[hit], len(words) * len(known))
        return found.astype(np.float32).reshape(len(words), -1) @ features

    values, vectors = np.linalg.eigh((features.T @ features).astype(np.float64))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    x = np.ones((len(bad) + len(good), int(solid.sum()) + 1))
    at = 0
    for part in in_blocks(bad + good, 100):
        x[at:at + len(part), :-1] = kernel(part) @ whiten
        at += len(part)
    y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
    share = np.where(y > 0, 0.5 / len(bad), 0.5 / len(good)) * len(y) * cost

    # Squared hinge loss by Newton steps: each solves for the rows inside the margin.
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = np.where(y * (x @ w) < 1, share, 0)
        square = np.eye(len(w))
        for i in range(0, len(x), 1000):
            square += (x[i:i + 1000] * inside[i:i + 1000, None]).T @ x[i:i + 1000]
        new = np.linalg.solve(square, x.T @ (inside * y))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(CODES ** ORDER + 1, np.float32)
    table[known] = features @ (whiten @ w[:-1])
    table[-1] = w[-1]
    return table


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the line that maps a worst word to a log-odds."""

    table: np.ndarray
    slope: float
    shift: float

    def worst_words(self, texts: list[str]) -> np.ndarray:
        """The highest word score of each text; a text without words has the bias."""
        worst = np.full(len(texts), self.table[-1], np.float64)
        codes, owners, size = [], [], 0
        for i, text in enumerate(texts):
            codes.append(letters(text))
            owners.append(i)
            size += len(codes[-1])
            if size >= AT_ONCE or i + 1 == len(texts):
                run = Words(np.concatenate(codes))
                scores = run.scores(self.table) + self.table[-1]
                ends = np.cumsum([len(c) for c in codes])
                np.maximum.at(worst, np.array(owners)[np.searchsorted(ends, run.begins, "right")], scores)
                codes, owners, size = [], [], 0
        return worst

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxicity of each text from 0 to 1."""
        odds = np.clip(self.slope * self.worst_words(texts) + self.shift, -30, 30)
        return 1 / (1 + np.exp(-odds))


def constant_model(toxic: bool) -> ToxicityModel:
    """Scores every text as close to 1 or to 0 as it gets."""
    return ToxicityModel(np.zeros(CODES ** ORDER + 1, np.float32), 0.0, 30.0 if toxic else -30.0)


@dataclass
class Sample:
    """What training needs of a labelled text: its distinct words, and its least shingle hashes."""

    words: str
    prints: list[int]
    toxic: bool

    @classmethod
    def of(cls, text: str, toxic: int | None) -> Sample:
        return cls(" ".join(sorted(words_of(text))), shingle_counts([text])[0][:4].view(np.int64).tolist(), bool(toxic))


def without_copies(samples: list[Sample]) -> list[int]:
    """Indices of samples that are no near copies of earlier ones.

    A group of copies would pass its chance words off as shared by many.  Near
    copies agree in most of their least shingle hashes.
    """
    seen, kept = set(), []
    for i, sample in enumerate(samples):
        prints = set(sample.prints)
        if 2 * len(prints & seen) <= len(prints):
            kept.append(i)
        seen |= prints
    return kept


def fit(samples: list[Sample], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on labelled texts, in the order given.

    If one label is absent, or nothing tells the two apart, the model is
    constant: 1 if all samples are toxic, otherwise 0.
    """
    y = np.array([s.toxic for s in samples], bool)
    if not len(y) or y.all() or not y.any():
        return constant_model(bool(len(y)) and bool(y.all()))
    numbers: dict[str, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for w in s.words.split()], np.int32) for s in samples]
    names = list(numbers)

    def count(documents: Iterable[int]) -> np.ndarray:
        """In how many of the documents each word stands."""
        return np.bincount(np.concatenate([np.zeros(0, np.int32), *[words[i] for i in documents]]), minlength=len(names))

    learn = [i for k, i in enumerate(without_copies(samples)) if k % 4]
    clean = count(i for i in learn if not y[i])
    # Labels err: a word may stand in a clean document for every twenty toxic ones.
    clean = 20 * clean > count(i for i in learn if y[i])
    suspects = [words[i][~clean[words[i]]] for i in learn if y[i]]
    suspects = [found for found in suspects if len(found)]
    if not suspects:
        return constant_model(False)
    shared = np.bincount(np.concatenate(suspects), minlength=len(names))
    chance = np.array([zlib.crc32(w.encode()) for w in names]) / 2**32
    by_count = np.lexsort([chance, -shared])
    # Words that many toxic documents share and no clean one has stay in throughout.
    lasting = [i for i in by_count[:LASTING_WORDS] if shared[i] >= max(5, 0.03 * len(suspects))]
    common = np.flatnonzero(clean)
    common = common[np.argsort(chance[common], kind="stable")]
    value, good = shared - chance, common[:CLEAN_WORDS]
    for _ in range(ROUNDS):
        chosen = np.bincount(np.concatenate([
            found[np.argsort(-value[found], kind="stable")[:PUT_FORWARD]] for found in suspects]), minlength=len(names))
        # A word that only one or two documents put forward is there by chance.
        support = min(max(2, len(suspects) // 150), chosen.max())
        often = np.argsort(-chosen, kind="stable")[:BAD_WORDS]
        bad = list(dict.fromkeys([*lasting, *often[chosen[often] >= support]]))
        hidden = [v for i in [i for i in bad if shared[i] > support][:DISGUISED_WORDS] for v in with_letter(names[i])]
        table = train_words([names[i] for i in bad], hidden, [names[i] for i in good], landmarks)
        score = word_scores(names, table)
        value = score + 0.05 * np.minimum(shared, 10)
        worst = common[np.argsort(-score[common], kind="stable")[:CLEAN_WORDS // 2]]
        good = list(dict.fromkeys([*worst, *common[:CLEAN_WORDS]]))

    rest = sorted(set(range(len(samples))) - set(learn))
    if len(set(y[rest])) < 2:
        rest = range(len(samples))
    x = np.array([score[words[i]].max() if len(words[i]) else 0.0 for i in rest]) + table[-1]
    t = y[rest].astype(np.int64)
    # Toxic documents count a second time, with the worst word disguised as well as one letter can.
    worst = [names[words[i][score[words[i]].argmax()]] for i in rest if y[i] and len(words[i])]
    hidden = [word_scores(with_letter(w), table).min() + table[-1] for w in worst if len(w) > 1]
    x, t = np.append(x, hidden), np.append(t, np.ones(len(hidden), t.dtype))
    up, down = t.sum(), len(t) - t.sum()
    goal = np.where(t > 0, (up + 1) / (up + 2), 1 / (down + 2))
    design, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(
            design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + 1e-3 * np.eye(2),
            design.T @ (goal - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(table, max(float(w[0]), 1e-3), float(w[1]))


def held_out(doc_id) -> F.Column:
    """Documents whose labels are kept from training: one in five by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000, max_words: int = 20_000) -> ToxicityModel:
    """Fit on at most about ``max_rows`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  Up to half of the rows are toxic ones, the others clean.
    Held-out documents are never used, nor are those with more than ``max_words``
    different words; so the two limits bound what comes to the driver.  See
    ``fit`` for labels of one kind only.
    """
    usable = only(labels, "doc_id", "toxic").where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    toxic = F.col("toxic") != 0
    seen, bad = usable.agg(F.count(F.lit(1)), F.count_if(toxic)).first()
    wanted = min(bad, max_rows // 2)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = usable.where(place < F.when(toxic, wanted / max(bad, 1)).otherwise((max_rows - wanted) / max(seen - bad, 1)))
    # max_rows ids: the broadcast is bounded by the parameter.
    texts = only(docs, "doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")

    def samples(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [Sample.of(text, 0) for text in batch.column("text").to_pylist()]
        return [pa.array([s.words for s in found]), pa.array([s.prints for s in found], pa.list_(pa.int64()))]

    rows = add_columns(texts, "words string, prints array<bigint>", samples).where(
        F.char_length("words") - F.char_length(F.replace("words", F.lit(" "), F.lit(""))) < max_words)
    found = rows.select("doc_id", "toxic", "words", "prints").toArrow().sort_by("doc_id").to_pylist()
    return fit([Sample(r["words"], r["prints"], r["toxic"] != 0) for r in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are read.  A null or empty text scores as one without words.
    """
    frame, at = by_position(docs, "text")
    shared, name = docs.sparkSession.sparkContext.broadcast(model), at["text"]

    def of_batch(batch: pa.RecordBatch) -> Iterable[pa.Array]:
        texts = [x.as_py() or "" for x in batch.column(name)]
        yield pa.array(shared.value.scores(texts), pa.float64())

    scored = add_columns(frame, "made double", of_batch)
    return with_names(scored, docs.columns, score=F.col("made"),
                      predicted=(F.col("made") >= 0.5).cast("int"))
